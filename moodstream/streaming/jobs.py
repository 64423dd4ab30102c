"""Streaming jobs over a tables folder, run until the available input is consumed.

Each job reads its input table as a file stream (the offline form of the
topic), checkpoints under the shared folder and writes its results to a
table there; the returned DataFrame is that table read back.  Against a live
topic the same queries run with a processing-time trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodstream import schemas
from moodstream.operators import ingest as ingest_ops
from moodstream.operators import scores, skew
from moodstream.operators.training import stable
from moodstream.plans import ingest as ingest_jobs
from moodstream.plans import models
from moodstream.session import run_path
from moodstream.sources.tables import read_table, stream_table
from moodstream.sources.topic import KafkaTopic, stream_topic, write_topic
from moodstream.sources.topic import read_topic as topic_records
from moodstream.streaming import consumer, history, progress, sinks

AVAILABLE_NOW = {"availableNow": True}
DASHBOARD_URL = "http://localhost:5000"
# What the live producer takes at a time: each micro-batch has a fixed cost, so its size must not depend on how small the files are.
LIVE_BATCH_BYTES = 128 << 20

READ_TOPIC_SQL = ('SELECT key, value, topic, partition, "offset", timestamp, timestampType '
                  "FROM envelopes")


def envelope_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records as a stream, from the earliest offsets."""
    return stream_topic(spark, f"{tables_dir.rstrip('/')}/envelopes.parquet")


def _run_to_table(df: DataFrame, run: str, name: str) -> DataFrame:
    q = (df.writeStream.queryName(name).format("parquet").outputMode("append")
         .option("checkpointLocation", f"{run}/checkpoint").option("path", f"{run}/table")
         .trigger(**AVAILABLE_NOW).start())
    q.awaitTermination()
    return df.sparkSession.read.parquet(f"{run}/table")


def current_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current record of each author, materialized once per run in the shared folder.

    Every micro-batch of a stream-static join reads this reduced table
    instead of re-reducing all author snapshots.
    """
    return stable(ingest_ops.dedupe_authors(read_table(spark, tables_dir, "authors")))


def read_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic read as a stream from its earliest offsets, every record once."""
    run = run_path(spark, tables_dir, "read_topic")
    return _run_to_table(envelope_stream(spark, tables_dir), run, "read_topic")


def attach_authors_stream(posts: DataFrame, current: DataFrame, run: str,
                          hot_authors: DataFrame | None = None) -> DataFrame:
    """Join a post stream to the current-author table into ``run``/table; resumes from ``run``.

    Micro-batches get no adaptive skew handling, so known hot authors (from
    the posts seen so far) are spread over several tasks explicitly.
    """
    joined = ingest_ops.join_current_authors(posts, current, hot_authors)
    return _run_to_table(joined, run, "stream_attach_authors")


def hot_authors(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Authors holding at least ``min_share`` of the stored posts (a bounded set), kept once."""
    posts = read_table(spark, tables_dir, "raw_posts").select("author_id")
    return stable(skew.hot_keys(posts, "author_id", min_share))


def stream_attach_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts joined to the static current-author table as they arrive."""
    run = run_path(spark, tables_dir, "stream_attach_authors")
    posts = stream_table(spark, tables_dir, "raw_posts", schemas.RAW_POSTS)
    return attach_authors_stream(posts, current_authors(spark, tables_dir), run,
                                 hot_authors(spark, tables_dir))


def start_publishing(posts: DataFrame, current: DataFrame, run: str, target: str | KafkaTopic,
                     trigger: dict | None = None) -> StreamingQuery:
    """Publish each micro-batch of new posts to ``target``, a topic folder or Kafka topic; resumes from ``run``.

    A batch replayed after a crash is published again (at-least-once), as
    with a broker; its posts without an author replace those set aside before.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        found = ingest_ops.search_posts(batch, ingest_jobs.SEARCH_TERMS, ingest_jobs.SEARCH_LANG)
        sinks.write_batch(ingest_ops.posts_without_author(found, current), f"{run}/quarantine", batch_id)
        ingest_jobs.publish(batch, current, target, None, authors_are_current=True)

    return (posts.writeStream.queryName("publish_posts").option("checkpointLocation", f"{run}/checkpoint")
            .foreachBatch(process).trigger(**(trigger or AVAILABLE_NOW)).start())


def publish_stream(posts: DataFrame, current: DataFrame, run: str) -> DataFrame:
    """Publish the posts available now to the topic folder in ``run`` and read it back."""
    target = f"{run}/{ingest_jobs.PUBLISH_TOPIC}"
    start_publishing(posts, current, run, target).awaitTermination()
    return ingest_jobs.read_back_messages(posts.sparkSession, target)


def stream_publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The producer as a stream: each batch of new search results is published to the topic."""
    run = run_path(spark, tables_dir, "stream_publish_posts")
    posts = stream_table(spark, tables_dir, "raw_posts", schemas.RAW_POSTS)
    return publish_stream(posts, current_authors(spark, tables_dir), run)


def scored_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, path = models.bow_model(spark, tables_dir)
    return consumer.score_stream(envelope_stream(spark, tables_dir),
                                 models.ops.load_model(path))


def stream_score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic record decoded, parsed, cleaned and scored by the saved model."""
    run = run_path(spark, tables_dir, "stream_score_posts")
    return _run_to_table(scored_stream(spark, tables_dir), run, "stream_score_posts")


def _outbox(run: str) -> sinks.OutboxTable:
    return sinks.OutboxTable(run + "/outbox")


def stream_sentiment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running per-class counts, upserted into the stored summary after every batch."""
    run = run_path(spark, tables_dir, "stream_sentiment_counts")
    delivery = consumer.Delivery(f"{run}/counts", _outbox(run), DASHBOARD_URL + "/updatedata")
    q = consumer.start_counts(scored_stream(spark, tables_dir), f"{run}/checkpoint", delivery)
    q.awaitTermination()
    return consumer.read_counts(spark, delivery.table)


def stream_sentiment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last complete snapshot of the running summary."""
    run = run_path(spark, tables_dir, "stream_sentiment_summary")
    q = consumer.start_summary(scored_stream(spark, tables_dir), f"{run}/checkpoint", f"{run}/summary")
    q.awaitTermination()
    return consumer.read_summary(spark, f"{run}/summary")


def stream_sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percentages of the running summary's classes."""
    return scores.sentiment_shares(stream_sentiment_summary(spark, tables_dir))


def stream_negative_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed of negative messages, each username at most once across batches."""
    run = run_path(spark, tables_dir, "stream_negative_feed")
    delivery = consumer.Delivery(f"{run}/feed", _outbox(run), DASHBOARD_URL + "/add_negative_tweet")
    q = consumer.start_negative_feed(scored_stream(spark, tables_dir), f"{run}/checkpoint", delivery)
    q.awaitTermination()
    return consumer.read_feed(spark, delivery.table)


def stream_negative_feed_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed whose entry per username is its earliest negative message in the deciding batch."""
    run = run_path(spark, tables_dir, "stream_negative_feed_ordered")
    delivery = consumer.Delivery(f"{run}/feed", _outbox(run), DASHBOARD_URL + "/add_negative_tweet")
    q = consumer.start_ordered_negative_feed(scored_stream(spark, tables_dir), f"{run}/checkpoint",
                                             delivery)
    q.awaitTermination()
    return consumer.read_feed(spark, delivery.table)


def _consume(spark: SparkSession, tables_dir: str, run: str, recorder=None,
             shared_scoring: bool = True):
    """Run the count and negative-feed queries side by side over the topic."""
    queries = consumer.run_consumer(scored_stream(spark, tables_dir), run, _outbox(run),
                                    DASHBOARD_URL, shared_scoring=shared_scoring)
    if recorder is not None:
        recorder.wait_for(queries)
    return [q for q in queries if q.name != "score_messages"]


def run_sentiment_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the count and negative-feed queries side by side; report what each delivered."""
    run = run_path(spark, tables_dir, "consumer")
    recorder = progress.record_progress(spark)
    try:
        _consume(spark, tables_dir, run, recorder)
    finally:
        spark.streams.removeListener(recorder)
    counts = consumer.read_counts(spark, f"{run}/counts")
    feed = consumer.read_feed(spark, f"{run}/feed")
    batches, rows_in = recorder.totals()
    count_row = counts.agg(F.count(F.lit(1)).alias("rows"), F.sum("count").alias("messages"))
    feed_row = feed.agg(F.count(F.lit(1)).alias("rows"), F.lit(None).cast("bigint").alias("messages"))
    return (count_row.select(F.lit("sentiment_counts").alias("query_name"), "rows", "messages")
            .unionByName(feed_row.select(F.lit("negative_feed").alias("query_name"), "rows",
                                         "messages"))
            .withColumn("batches", F.when(F.col("query_name") == "sentiment_counts",
                                          F.lit(batches.get("sentiment_counts", 0)))
                        .otherwise(F.lit(batches.get("negative_feed", 0))))
            .withColumn("input_rows", F.when(F.col("query_name") == "sentiment_counts",
                                             F.lit(rows_in.get("sentiment_counts", 0)))
                        .otherwise(F.lit(rows_in.get("negative_feed", 0)))))


def record_stream_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the consumer with a progress listener and return the recorded progress table."""
    run = run_path(spark, tables_dir, "progress")
    recorder = progress.record_progress(spark)
    try:
        _consume(spark, tables_dir, run, recorder)
    finally:
        spark.streams.removeListener(recorder)
    return recorder.write(spark, f"{run}/stream_progress")


def archive_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's messages in a lasting table, one typed row per post."""
    run = run_path(spark, tables_dir, "archive_messages")
    history.start_archive(envelope_stream(spark, tables_dir), run).awaitTermination()
    return history.read_archive(spark, run)


def sentiment_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per class for each hour in which posts were written."""
    run = run_path(spark, tables_dir, "sentiment_by_hour")
    history.start_by_hour(scored_stream(spark, tables_dir), run).awaitTermination()
    return history.read_by_hour(spark, run)


def authors_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different authors stand behind each class, per day and so far."""
    run = run_path(spark, tables_dir, "authors_by_class")
    scored = consumer.score_stream(envelope_stream(spark, tables_dir), models.ops.load_model(models.bow_model(spark, tables_dir)[1]),
                                   extra=["timestamp"])
    history.start_authors(scored, run).awaitTermination()
    return history.read_authors(spark, run)


def negative_feed_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per micro-batch, the negative messages of users already in the feed, and the size of its state."""
    run = run_path(spark, tables_dir, "negative_feed_backlog")
    history.start_backlog(scored_stream(spark, tables_dir), run).awaitTermination()
    return history.read_backlog(spark, run)


def arriving_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fetched posts as a stream whose micro-batches are bounded by bytes, however many files they come in."""
    return stream_table(spark, tables_dir, "raw_posts", schemas.RAW_POSTS, LIVE_BATCH_BYTES)


def live_sentiment_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer and consumer at work together until every post has gone through; the dashboard's final state."""
    run = run_path(spark, tables_dir, "live_sentiment_service")
    posts = arriving_posts(spark, tables_dir)
    model = models.ops.load_model(models.bow_model(spark, tables_dir)[1])
    serve(posts, current_authors(spark, tables_dir), model, run, _outbox(run), DASHBOARD_URL)
    return service_state(spark, run)


def serve(posts: DataFrame, current: DataFrame, model, run: str, transport, dashboard_url: str = "", every: str = "1 second") -> None:
    """Run producer and consumer side by side over a new topic in ``run`` until all posts there are have been handled.

    The consumer starts first and follows the topic while it grows.  Once the producer has
    published everything, each query in turn works off what the one before it left.  The first
    failure stops the service with its error.
    """
    spark, target, trigger = posts.sparkSession, f"{run}/{ingest_jobs.PUBLISH_TOPIC}", {"processingTime": every}
    write_topic(spark.createDataFrame([], "value binary"), target, ingest_jobs.PUBLISH_TOPIC)
    queries = consumer.run_consumer(consumer.score_stream(stream_topic(spark, target), model), run, transport, dashboard_url,
                                    trigger, wait=False)
    try:
        queries.insert(0, start_publishing(posts, current, f"{run}/produce", target, trigger))
        for query in queries:
            query.processAllAvailable()
        for query in queries:
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            query.stop()


def service_state(spark: SparkSession, run: str) -> DataFrame:
    """One row: records published, messages per class with their shares, and entries of the negative feed."""
    summary = scores.summary_from_counts(consumer.read_counts(spark, f"{run}/counts"))
    published = topic_records(spark, f"{run}/{ingest_jobs.PUBLISH_TOPIC}").agg(F.count(F.lit(1)).alias("published"))
    feed = consumer.read_feed(spark, f"{run}/feed").agg(F.count(F.lit(1)).alias("feed_authors"))
    # Each of the four has exactly one row.
    one_row = published.crossJoin(summary).crossJoin(scores.sentiment_shares(summary)).crossJoin(feed)
    return one_row.select("published", "total", "positive", "negative", "neutral", "positive_pct", "negative_pct", "neutral_pct", "feed_authors")
