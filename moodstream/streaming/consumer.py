"""The topic consumer: score every message, keep running counts and a negative feed.

Scoring is stateless: decode, parse, clean, then the saved bag-of-words
pipeline.  The count query keeps per-class state and each micro-batch emits
only the classes whose count changed; those are upserted into a stored
summary and the whole four-counter summary is sent.  The negative feed lets
each username in once, remembered in checkpointed state.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from moodstream import schemas
from moodstream.functions import messages as mf
from moodstream.functions import partitionwise
from moodstream.functions import text as tf
from moodstream.operators import scores
from moodstream.streaming import sinks

FEED_COLUMNS = ["username", "created_at", "text", "profile_image_url"]


def score_stream(records: DataFrame, model: PipelineModel, extra=(),
                 drop_invalid: bool = False) -> DataFrame:
    """Every record scored once: parsed fields, cleaned text, predicted class.

    NULL or unparsable text is scored as empty text, so the number of scored
    rows always equals the number of records; with ``drop_invalid`` records
    that are empty, malformed or without text are skipped instead.
    ``extra`` names record columns to carry along (such as the send ``timestamp``).
    """
    keep = ["partition", "offset", *extra]
    if drop_invalid:
        records = records.where(mf.invalid_reason("value").isNull())
    parsed = records.select(*keep, mf.parse_message(mf.decode_value("value")).alias("_m")) \
        .select(*keep, "_m.*") \
        .withColumn("text", tf.clean_text("text"))
    scored = model.transform(parsed)
    return scored.select("partition", "offset", *schemas.MESSAGE_FIELDS, "prediction", *extra)


@dataclass
class Delivery:
    """Where a query's results go: a result table and, optionally, a transport and URL."""
    table: str
    transport: object | None = None
    url: str = ""


def _start(df: DataFrame, name: str, checkpoint: str, mode: str, process,
           trigger: dict) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(process))
    return writer.trigger(**trigger).start()


def counts_updater(delivery: Delivery):
    """foreachBatch body: upsert changed class counts, then send the whole summary."""
    def process(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed = changed.select("prediction", F.col("count").cast("bigint").alias("count"))
        previous = sinks.previous_batch(spark, delivery.table, batch_id)
        if previous is not None:
            previous = previous.select("prediction", "count")
            merged = changed.unionByName(previous.join(changed.select("prediction"), "prediction",
                                                       "left_anti"))
        else:
            merged = changed
        sinks.write_batch(merged, delivery.table, batch_id)
        if delivery.transport is not None:
            fields = scores.summary_payload(scores.summary_from_counts(
                spark.read.parquet(f"{delivery.table}/batch_id={batch_id}")))
            payload = fields.select(F.to_json(F.struct(*fields.columns)).alias("payload"))
            sinks.deliver_json(payload, delivery.transport, delivery.url, batch_id, kind="form")
    return process


def start_counts(scored: DataFrame, checkpoint: str, delivery: Delivery,
                 trigger: dict | None = None) -> StreamingQuery:
    """Running count per predicted class; each batch handles only the changed classes."""
    counts = scores.sentiment_counts(scored)
    return _start(counts, "sentiment_counts", checkpoint, "update", counts_updater(delivery),
                  trigger or {"availableNow": True})


def start_summary(scored: DataFrame, checkpoint: str, table: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """The whole one-row summary, re-emitted complete after every micro-batch."""
    summary = scored.agg(*scores.summary_columns())

    def process(snapshot: DataFrame, batch_id: int) -> None:
        sinks.write_batch(scores.finish_summary(snapshot), table, batch_id)
    return _start(summary, "sentiment_summary", checkpoint, "complete", process,
                  trigger or {"availableNow": True})


def _deliver_feed(rows: DataFrame, delivery: Delivery, batch_id: int) -> None:
    sinks.write_batch(rows, delivery.table, batch_id)
    if delivery.transport is not None:
        written = rows.sparkSession.read.parquet(f"{delivery.table}/batch_id={batch_id}")
        payload = written.select(mf.encode_json("created_at", "username", "text",
                                                "profile_image_url").alias("payload"))
        sinks.deliver_json(payload, delivery.transport, delivery.url, batch_id)


def negatives(scored: DataFrame) -> DataFrame:
    return scores.filter_sentiment(scored).where(F.col("username").isNotNull())


def start_negative_feed(scored: DataFrame, checkpoint: str, delivery: Delivery,
                        trigger: dict | None = None,
                        forget_after: str | None = None) -> StreamingQuery:
    """At most one negative message per username, across all batches and restarts.

    The negative filter comes before the dedup, so an author whose first
    message was not negative can still enter later.  Delivered usernames are
    kept in the checkpointed state store, one entry per username for good.
    With ``forget_after`` (e.g. "7 days", needs a ``timestamp`` column) a
    username is remembered only that long past the newest send time seen,
    which bounds the state; a username may then enter the feed again.
    Each Arrow batch first keeps one message per username (no shuffle), so a very
    active username sends few rows into the state store.
    """
    columns = FEED_COLUMNS + (["timestamp"] if forget_after else [])
    candidates = partitionwise.first_per_key_in_batch(
        negatives(scored).select(*columns), "username")
    if forget_after:
        deduped = candidates.withWatermark("timestamp", forget_after) \
            .dropDuplicatesWithinWatermark(["username"])
    else:
        deduped = candidates.dropDuplicates(["username"])
    feed = deduped.select(*FEED_COLUMNS)

    def process(rows: DataFrame, batch_id: int) -> None:
        _deliver_feed(rows, delivery, batch_id)
    return _start(feed, "negative_feed", checkpoint, "append", process,
                  trigger or {"availableNow": True})


# Sort keys of the ordered feed: time as written (unreadable last), numeric id, topic position.
ORDER_COLUMNS = ["_ts_missing", "_ts", "_id_missing", "_id", "partition", "offset"]


def with_feed_order(df: DataFrame) -> DataFrame:
    """Add NULL-free sort keys: earliest time as written, then numeric id, then position."""
    ts = mf.written_time("created_at")
    tweet = F.col("tweet_id").try_cast("decimal(38,0)")
    return df.select("*", ts.isNull().alias("_ts_missing"), F.coalesce(ts, F.lit("")).alias("_ts"),
                     tweet.isNull().alias("_id_missing"),
                     F.coalesce(tweet, F.lit(0).cast("decimal(38,0)")).alias("_id"))


def start_ordered_negative_feed(scored: DataFrame, checkpoint: str, delivery: Delivery,
                                trigger: dict | None = None) -> StreamingQuery:
    """Negative feed whose entry is each new username's earliest message in its first batch.

    Each Arrow batch first keeps its earliest message per username (stateless, so
    a group reaching the state step holds at most one row per batch); the
    stateful step then emits a username once and remembers it in the
    checkpointed state store.
    """
    keyed = with_feed_order(negatives(scored).select(
        *FEED_COLUMNS, "tweet_id", "partition", "offset"))
    reduced = partitionwise.earliest_per_key_in_batch(keyed, "username", ORDER_COLUMNS)
    feed = reduced.groupBy("username").applyInPandasWithState(
        partitionwise.once_per_key("username", ORDER_COLUMNS, FEED_COLUMNS),
        outputStructType="username string, created_at string, text string, "
                         "profile_image_url string",
        stateStructType="delivered boolean", outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout)

    def process(rows: DataFrame, batch_id: int) -> None:
        _deliver_feed(rows, delivery, batch_id)
    return _start(feed, "negative_feed_ordered", checkpoint, "append", process,
                  trigger or {"availableNow": True})


SCORED_SCHEMA = ("partition int, offset bigint, created_at string, text string, tweet_id string, "
                 "username string, profile_image_url string, prediction double")


def start_scoring(scored: DataFrame, checkpoint: str, table: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Score every message once into a table that the count and feed queries both read.

    Scoring (stemming and the classifier) is the costly step; sharing it
    halves the work of running both queries over the topic.
    """
    return (scored.writeStream.queryName("score_messages").format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", table)
            .trigger(**(trigger or {"availableNow": True})).start())


def read_scored(spark, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The shared scored table as a stream; its commit log gives each row exactly once."""
    reader = spark.readStream.schema(SCORED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table)


def read_feed(spark, table: str) -> DataFrame:
    rows = sinks.read_batches(spark, table)
    if rows is None:
        return spark.createDataFrame([], "username string, created_at string, text string, "
                                         "profile_image_url string")
    return rows.select(*FEED_COLUMNS)


def read_counts(spark, table: str) -> DataFrame:
    rows = sinks.read_batches(spark, table)
    if rows is None:
        return spark.createDataFrame([], "prediction double, count bigint")
    return sinks.latest_batch(rows).select("prediction", "count")


def read_summary(spark, table: str) -> DataFrame:
    rows = sinks.read_batches(spark, table)
    if rows is None:
        return scores.sentiment_summary(spark.createDataFrame([], "prediction double"))
    return sinks.latest_batch(rows).select("total", "positive", "negative", "neutral")


def run_side_by_side(queries: list[StreamingQuery], poll_s: float | None = None,
                     on_poll=None) -> None:
    """Wait for the queries started together; the first failure stops them all.

    With ``poll_s``, ``on_poll()`` runs every ``poll_s`` seconds while they
    run (for example to flush progress records).
    """
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                if q.exception() is not None:
                    raise q.exception()
            next(q for q in [*filter(lambda q: q.isActive, queries), queries[0]]).awaitTermination(poll_s or 1)
            if on_poll is not None:
                on_poll()
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_consumer(scored: DataFrame, run_dir: str, transport=None, dashboard_url: str = "",
                 trigger: dict | None = None, shared_scoring: bool = True,
                 wait: bool = True) -> list[StreamingQuery]:
    """Start the count and negative-feed queries side by side over a scored stream.

    With ``shared_scoring`` the stream is first written once to a scored
    table under ``run_dir`` that both queries read, so each message is
    scored once.  ``trigger`` is e.g. {"processingTime": "5 seconds"} for a
    live topic (the default consumes what is available and stops).  With
    ``wait`` the call returns when all queries have stopped; the first
    failure stops the others.
    """
    trigger = trigger or {"availableNow": True}
    started = []
    if shared_scoring:
        scoring = start_scoring(scored, f"{run_dir}/checkpoints/scoring", f"{run_dir}/scored", trigger)
        started.append(scoring)
        if "availableNow" in trigger:
            run_side_by_side([scoring])
        scored = read_scored(scored.sparkSession, f"{run_dir}/scored")
    counts = Delivery(f"{run_dir}/counts", transport, dashboard_url.rstrip("/") + "/updatedata")
    feed = Delivery(f"{run_dir}/feed", transport, dashboard_url.rstrip("/") + "/add_negative_tweet")
    started += [start_counts(scored, f"{run_dir}/checkpoints/counts", counts, trigger),
                start_negative_feed(scored, f"{run_dir}/checkpoints/feed", feed, trigger)]
    if wait:
        run_side_by_side(started)
    return started
