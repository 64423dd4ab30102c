"""Streaming laws: every record once across restarts, changed-class counts, one feed row per user."""

import os
import tempfile

from pyspark.sql import functions as F

from moodstream import schemas
from moodstream.plans import models
from moodstream.sources import topic
from moodstream.sources.tables import stream_files
from moodstream.streaming import consumer, jobs, sinks

SCORED = ("partition int, offset bigint, created_at string, text string, tweet_id string, "
          "username string, profile_image_url string, prediction double")


def _write_parts(df, folder, parts):
    """Write ``df`` as one Parquet file per part (a list of filters), oldest first."""
    for i, cond in enumerate(parts):
        df.where(cond).coalesce(1).write.parquet(f"{folder}/part{i}")
        os.utime(f"{folder}/part{i}", None)


def test_topic_stream_survives_restart(spark, small):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    env = spark.read.parquet(f"{small}/envelopes.parquet")
    cuts = env.selectExpr("percentile(offset, array(0.33, 0.66)) AS c").first()["c"]
    src = f"{scratch}/topic"
    parts = [F.col("offset") <= cuts[0], (F.col("offset") > cuts[0]) & (F.col("offset") <= cuts[1]),
             F.col("offset") > cuts[1]]
    _write_parts(env, src, parts[:2])
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        stream = topic.stream_topic(spark, src + "/*/*.parquet", max_files_per_trigger=1)
        q = (stream.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    first = spark.read.parquet(out).count()
    _write_parts(env, src + "_more", parts[2:])
    os.rename(f"{src}_more/part0", f"{src}/part2")
    run()
    got = spark.read.parquet(out)
    assert first < env.count()
    assert got.count() == env.count()
    assert got.select("partition", "offset").distinct().count() == env.count()
    assert got.exceptAll(env).count() == 0


def _scored_batches(spark, folder):
    # Made-up scored messages for the test: three micro-batches of (username, class).
    batches = [[("a", 0.0), ("b", 2.0)], [("b", 2.0), ("a", 2.0)], [("c", 1.0)]]
    offset = 0
    for i, rows in enumerate(batches):
        data = []
        for user, pred in rows:
            data.append((0, offset, "2024-03-01 00:00:00+00:00", "t", str(offset), user, None, pred))
            offset += 1
        spark.createDataFrame(data, SCORED).coalesce(1).write.parquet(f"{folder}/b{i}")
    return batches


def test_counts_summary_and_feed_follow_the_batches(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    _scored_batches(spark, f"{scratch}/in")

    def scored():
        return stream_files(spark, f"{scratch}/in/*/*.parquet",
                            spark.createDataFrame([], SCORED).schema, max_files_per_trigger=1)

    outbox = sinks.OutboxTable(f"{scratch}/outbox")
    counts = consumer.Delivery(f"{scratch}/counts", outbox, "http://dashboard/update")
    consumer.start_counts(scored(), f"{scratch}/c1", counts).awaitTermination()
    stored = spark.read.parquet(counts.table)
    per_batch = {b: sorted((r["prediction"], r["count"]) for r in stored.where(f"batch_id = {b}").collect())
                 for b in range(3)}
    assert per_batch == {0: [(0.0, 1), (2.0, 1)], 1: [(0.0, 1), (2.0, 3)],
                         2: [(0.0, 1), (1.0, 1), (2.0, 3)]}
    sent = sinks.read_outbox(spark, outbox, "form")
    assert sent[-1] == {"totalTweet": "5", "posetiveTweet": "1", "negativeTweet": "3",
                        "neutralTweet": "1"}
    assert len(sent) == 3

    consumer.start_summary(scored(), f"{scratch}/c2", f"{scratch}/summary").awaitTermination()
    snaps = spark.read.parquet(f"{scratch}/summary").orderBy("batch_id").collect()
    assert [(r["total"], r["positive"], r["negative"], r["neutral"]) for r in snaps] == \
        [(2, 0, 1, 1), (4, 0, 3, 1), (5, 1, 3, 1)]

    for start in (consumer.start_negative_feed, consumer.start_ordered_negative_feed):
        feed_outbox = sinks.OutboxTable(f"{scratch}/outbox-{start.__name__}")
        feed = consumer.Delivery(f"{scratch}/feed-{start.__name__}", feed_outbox,
                                 "http://dashboard/add")
        start(scored(), f"{scratch}/c-{start.__name__}", feed).awaitTermination()
        rows = spark.read.parquet(feed.table).collect()
        assert sorted((r["batch_id"], r["username"]) for r in rows) == [(0, "b"), (1, "a")]
        sent_feed = sinks.read_outbox(spark, feed_outbox, "json")
        assert [m["username"] for m in sent_feed] == ["b", "a"]


def test_stream_scores_equal_batch_scores(spark, small):
    streamed = jobs.stream_score_posts(spark, small)
    model, _ = models.bow_model(spark, small)
    batch = consumer.score_stream(spark.read.schema(schemas.ENVELOPE)
                                  .parquet(f"{small}/envelopes.parquet"), model)
    assert streamed.count() == batch.count() == spark.read.parquet(f"{small}/envelopes.parquet").count()
    assert streamed.exceptAll(batch).count() == 0
    assert set(r["prediction"] for r in streamed.select("prediction").distinct().collect()) <= {0.0, 1.0, 2.0}


def test_consumer_counts_match_summary(spark, small):
    counts = jobs.stream_sentiment_counts(spark, small)
    summary = jobs.stream_sentiment_summary(spark, small).first()
    total = spark.read.parquet(f"{small}/envelopes.parquet").count()
    assert sum(r["count"] for r in counts.collect()) == total == summary["total"]
    assert summary["positive"] + summary["negative"] + summary["neutral"] == total
    feed = jobs.stream_negative_feed(spark, small)
    assert feed.count() == feed.select("username").distinct().count()


def test_progress_records_one_row_per_batch(spark, small):
    recorded = jobs.record_stream_progress(spark, small)
    assert recorded.count() >= 2
    assert recorded.select("query_name", "batch_id").distinct().count() == recorded.count()


def test_shared_scoring_gives_the_same_results(spark, small):
    from moodstream.session import run_path

    results = {}
    for shared in (True, False):
        run = run_path(spark, small, f"consumer-{shared}")
        jobs._consume(spark, small, run, shared_scoring=shared)
        counts = sorted(tuple(r) for r in consumer.read_counts(spark, f"{run}/counts").collect())
        users = sorted(r["username"] for r in consumer.read_feed(spark, f"{run}/feed").collect())
        results[shared] = (counts, users)
    assert results[True] == results[False]


def test_bounded_feed_state_gives_the_same_feed_within_the_delay(spark, small):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    model, _ = models.bow_model(spark, small)
    records = topic.stream_topic(spark, f"{small}/envelopes.parquet")
    results = {}
    for forget in (None, "3650 days"):
        scored = consumer.score_stream(records, model, extra=("timestamp",))
        feed = consumer.Delivery(f"{scratch}/feed-{forget}")
        consumer.start_negative_feed(scored, f"{scratch}/ck-{forget}", feed,
                                     forget_after=forget).awaitTermination()
        results[forget] = sorted(r["username"] for r in consumer.read_feed(spark, feed.table).collect())
    assert results[None] == results["3650 days"] and results[None]


def test_producer_streams_resume_without_loss(spark, small):
    from moodstream.plans import ingest as ingest_jobs

    scratch = tempfile.mkdtemp(prefix="stream-test-")
    posts = spark.read.parquet(f"{small}/raw_posts.parquet")
    cuts = posts.selectExpr("percentile(post_id, array(0.5)) AS c").first()["c"]
    src = f"{scratch}/posts"
    _write_parts(posts, src, [F.col("post_id") <= cuts[0]])
    current = jobs.current_authors(spark, small)

    def stream():
        return stream_files(spark, src + "/*/*.parquet", posts.schema, max_files_per_trigger=1)

    jobs.attach_authors_stream(stream(), current, f"{scratch}/attach")
    jobs.publish_stream(stream(), current, f"{scratch}/publish")
    _write_parts(posts, src + "_more", [F.col("post_id") > cuts[0]])
    os.rename(f"{src}_more/part0", f"{src}/part1")
    attached = jobs.attach_authors_stream(stream(), current, f"{scratch}/attach")
    published = jobs.publish_stream(stream(), current, f"{scratch}/publish")

    assert attached.exceptAll(ingest_jobs.attach_authors(spark, small)).count() == 0
    assert ingest_jobs.attach_authors(spark, small).exceptAll(attached).count() == 0
    batch = ingest_jobs.publish_posts(spark, small)
    assert published.exceptAll(batch).count() == 0 and batch.exceptAll(published).count() == 0


def test_progress_flushes_while_running(spark, small):
    from moodstream.streaming import progress

    scratch = tempfile.mkdtemp(prefix="stream-test-")
    recorder = progress.record_progress(spark)
    path = f"{scratch}/progress"
    try:
        stream = stream_files(spark, f"{small}/envelopes.parquet", schemas.ENVELOPE)
        q = (stream.writeStream.format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
        consumer.run_side_by_side([q], poll_s=0.5, on_poll=lambda: recorder.flush(spark, path))
        recorder.wait_for([q])
        table = recorder.write(spark, path)
    finally:
        spark.streams.removeListener(recorder)
    assert table.count() == len(q.recentProgress) and recorder.records == []


def test_recorded_progress_feeds_the_progress_analytics(spark, small):
    from moodstream.operators import progress as progress_ops

    recorded = jobs.record_stream_progress(spark, small)
    metrics = progress_ops.progress_metrics(recorded)
    names = {r["metric"] for r in metrics.collect()}
    assert {"process_rate", "batch_duration"} <= names
    summary = progress_ops.steady_state_summary(metrics, first_batch=0)
    assert summary.where("metric = 'batch_duration' AND mean > 0").count() >= 1


def test_ordered_feed_picks_each_users_earliest_negative(spark, small):
    import datetime as dt
    from decimal import Decimal, InvalidOperation

    scored = jobs.stream_score_posts(spark, small).toPandas()
    feed = {r["username"]: r for r in jobs.stream_negative_feed_ordered(spark, small).collect()}
    neg = scored[(scored["prediction"] == 2.0) & scored["username"].notna()]

    def key(row):
        head = (row["created_at"] or "")[:19].replace("T", " ")
        try:
            ts = dt.datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            ts = None
        try:
            tid = Decimal(row["tweet_id"]) if row["tweet_id"] is not None else None
        except InvalidOperation:
            tid = None
        return (ts is None, ts or dt.datetime.min, tid is None, tid or Decimal(0),
                row["partition"], row["offset"])

    want = {}
    for _, row in neg.iterrows():
        best = want.get(row["username"])
        if best is None or key(row) < key(best):
            want[row["username"]] = row
    assert set(feed) == set(want)
    for user, row in want.items():
        assert (feed[user]["created_at"], feed[user]["text"]) == (row["created_at"], row["text"])


def test_feeds_remember_users_across_restarts(spark):
    scratch = tempfile.mkdtemp(prefix="stream-test-")
    _scored_batches(spark, f"{scratch}/in")

    def scored():
        return stream_files(spark, f"{scratch}/in/*/*.parquet",
                            spark.createDataFrame([], SCORED).schema, max_files_per_trigger=1)

    starts = (consumer.start_negative_feed, consumer.start_ordered_negative_feed)
    for start in starts:
        feed = consumer.Delivery(f"{scratch}/feed-{start.__name__}")
        start(scored(), f"{scratch}/ck-{start.__name__}", feed).awaitTermination()
    # Made-up later messages: 'a' is negative again, 'd' is new.
    later = [(1, 100, "2024-03-01 00:00:00+00:00", "again", "100", "a", None, 2.0),
             (1, 101, "2024-03-01 00:00:00+00:00", "new", "101", "d", None, 2.0)]
    spark.createDataFrame(later, SCORED).coalesce(1).write.parquet(f"{scratch}/in/b3")
    for start in starts:
        feed = consumer.Delivery(f"{scratch}/feed-{start.__name__}")
        start(scored(), f"{scratch}/ck-{start.__name__}", feed).awaitTermination()
        rows = consumer.read_feed(spark, feed.table).collect()
        assert sorted(r["username"] for r in rows) == ["a", "b", "d"]
        assert {r["username"]: r["text"] for r in rows}["a"] == "t"


def test_dropping_invalid_records_scores_only_valid_ones(spark, small):
    from moodstream.plans import ingest as ingest_jobs

    model, _ = models.bow_model(spark, small)
    records = spark.read.schema(schemas.ENVELOPE).parquet(f"{small}/envelopes.parquet")
    kept = consumer.score_stream(records, model, drop_invalid=True)
    invalid = ingest_jobs.invalid_messages(spark, small).count()
    assert kept.count() == records.count() - invalid
    assert kept.where("text IS NULL").count() == 0
