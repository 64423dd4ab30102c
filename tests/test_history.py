"""Tables that grow with the topic: same rows whatever the batches, restarts and replays."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from moodstream import schemas
from moodstream.functions import messages
from moodstream.plans import models
from moodstream.sources import topic
from moodstream.streaming import history, jobs
from moodstream.streaming.merged import MergedTable


def as_rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def in_parts(spark, tables, folder, parts=3):
    """The topic of ``tables`` as a folder of several files, out of order."""
    records = spark.read.parquet(f"{tables}/envelopes.parquet").select(*schemas.ENVELOPE.fieldNames())
    for k in range(parts):
        records.where(F.pmod(F.xxhash64("offset"), F.lit(parts)) == k).coalesce(1).write.mode("append").parquet(folder)
    return topic.stream_topic(spark, folder, max_files_per_trigger=1)


def test_archive_equals_plain_python(spark, small, tmp_path):
    run = str(tmp_path / "run")
    history.start_archive(in_parts(spark, small, str(tmp_path / "topic")), run).awaitTermination()
    first = as_rows(history.read_archive(spark, run))
    # Nothing new, and the last batch once more: nothing changes.
    history.start_archive(topic.stream_topic(spark, str(tmp_path / "topic")), run).awaitTermination()
    assert as_rows(history.read_archive(spark, run)) == first
    assert as_rows(jobs.archive_messages(spark, small)) == first

    valid = defaultdict(list)
    for r in spark.read.parquet(f"{small}/envelopes.parquet").collect():
        try:
            message = json.loads(bytes(r.value or b"").decode())
        except ValueError:
            continue
        if isinstance(message, dict) and message.get("text") is not None and message.get("tweet_id") is not None:
            valid[str(message["tweet_id"])].append((r.timestamp, r.partition, r.offset, message))
    got = {r[0]: r for r in first}
    assert set(got) == set(valid)
    for key, sent in valid.items():
        sent.sort(key=lambda m: m[:3])
        message = sent[0][3]
        assert got[key][2:] == (message["text"], message["username"], message["profile_image_url"], sent[0][0], sent[-1][0], len(sent))


def test_replayed_batch_starts_from_the_state_before(spark, tmp_path):
    table = MergedTable(str(tmp_path / "t"), ["k"], lambda df: df.groupBy("k").agg(F.sum("n").alias("n")), buckets=3)
    batches = [[("a", 1), ("b", 2)], [("a", 10), (None, 5)], [("c", 7), ("a", 100)]]
    for i in (0, 1, 1, 0, 2, 2):
        table.merge(spark.createDataFrame(batches[i], "k string, n long"), i)
    assert {r.k: r.n for r in table.read(spark).collect()} == {"a": 111, "b": 2, None: 5, "c": 7}
    table.merge(spark.createDataFrame([], "k string, n long"), 3)
    assert table.read(spark).count() == 4


def test_written_instant(spark):
    good = {"2024-03-05 14:03:22+00:00": dt.datetime(2024, 3, 5, 14, 3, 22), "2024-03-05T14:03:22.5Z": dt.datetime(2024, 3, 5, 14, 3, 22, 500000),
            "2024-03-05 23:30:00-05:00": dt.datetime(2024, 3, 6, 4, 30), "2024-03-05 00:00:00+18:00": dt.datetime(2024, 3, 4, 6)}
    bad = ["2024-03-05 14:03:22", "2024-02-30 14:03:22Z", "2024-03-05 25:03:22Z", "2024-03-05 14:03:22+18:01", "yesterday", None, "2024-03-05 14:03:22Z\n"]
    rows = spark.createDataFrame([(t,) for t in [*good, *bad]], "t string").select("t", messages.written_instant("t").alias("at"))
    assert {r.t: r["at"] for r in rows.collect() if r["at"] is not None} == good


def test_hours_authors_and_backlog(spark, small, tmp_path):
    model = models.ops.load_model(models.bow_model(spark, small)[1])
    parts = in_parts(spark, small, str(tmp_path / "topic"))
    whole = spark.read.parquet(f"{small}/envelopes.parquet")
    from moodstream.streaming.consumer import score_stream
    scored = score_stream(whole, model, extra=["timestamp"]).select("*", messages.written_instant("created_at").alias("at")).collect()

    run = str(tmp_path / "hours")
    history.start_by_hour(score_stream(parts, model), run).awaitTermination()
    hours = Counter((r["at"].replace(minute=0, second=0, microsecond=0) if r["at"] else None, int(r.prediction)) for r in scored)
    got = {r.hour: tuple(r)[1:] for r in history.read_by_hour(spark, run).collect()}
    assert got == {h: (sum(hours[h, c] for c in range(3)), hours[h, 0], hours[h, 1], hours[h, 2]) for h, _ in hours}

    run = str(tmp_path / "authors")
    history.start_authors(score_stream(parts, model, extra=["timestamp"]), run).awaitTermination()
    users = {(r.timestamp.date(), r.prediction, r.username) for r in scored if r.username is not None}
    for r in history.read_authors(spark, run).collect():
        that_day = len({u for d, p, u in users if d == r.day and p == r.prediction})
        so_far = len({u for d, p, u in users if d <= r.day and p == r.prediction})
        assert abs(r.authors - that_day) <= max(2, 0.05 * that_day) and abs(r.authors_so_far - so_far) <= max(2, 0.05 * so_far)

    run = str(tmp_path / "backlog")
    history.start_backlog(score_stream(parts, model), run).awaitTermination()
    ledger = sorted(history.read_backlog(spark, run).collect())
    negative = [r.username for r in scored if r.prediction == 2.0 and r.username is not None]
    assert len(ledger) == 3 and sum(r.messages for r in ledger) == len(scored)
    assert sum(r.negative_messages for r in ledger) == len(negative) and ledger[-1].usernames_held == len(set(negative))
    held = [0, *[r.usernames_held for r in ledger]]
    assert all(r.negative_messages - r.repeats == after - before for r, before, after in zip(ledger, held, held[1:]))


def test_live_service(spark, small, tmp_path):
    (row,) = jobs.live_sentiment_service(spark, small).collect()
    from moodstream.plans import ingest
    assert row.published == row.total == ingest.publish_posts(spark, small).count() == row.positive + row.negative + row.neutral
    assert 0 < row.feed_authors <= row.negative and not spark.streams.active


def test_live_service_stops_with_the_error(spark, small, tmp_path):
    posts = spark.readStream.schema(schemas.RAW_POSTS).parquet(f"{small}/raw_posts.parque[t]")
    broken = posts.withColumn("text", F.raise_error(F.lit("no more posts")).cast("string"))
    model = models.ops.load_model(models.bow_model(spark, small)[1])
    with pytest.raises(Exception, match="no more posts"):
        jobs.serve(broken, jobs.current_authors(spark, small), model, str(tmp_path), None)
    assert not spark.streams.active


def test_live_producer_takes_small_files_together(spark, small, tmp_path):
    spark.read.parquet(f"{small}/raw_posts.parquet").repartition(6).write.parquet(str(tmp_path / "raw_posts.parquet"))
    sizes = []
    posts = jobs.arriving_posts(spark, str(tmp_path)).writeStream.foreachBatch(lambda batch, _: sizes.append(batch.count()))
    posts.option("checkpointLocation", str(tmp_path / "run")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [spark.read.parquet(f"{small}/raw_posts.parquet").count()]
