"""Lasting tables that grow with the topic: the message archive, sentiment by hour, authors by class, feed backlog.

The first three are each one streaming query whose micro-batches are merged into a table by
key, so messages may arrive in any order and any time late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from moodstream import schemas
from moodstream.functions import messages as mf
from moodstream.functions import partitionwise
from moodstream.streaming import sinks
from moodstream.streaming.merged import MergedTable

ARCHIVE = ("tweet_id string, created_at timestamp, text string, username string, profile_image_url string, "
           "first_sent_at timestamp, last_sent_at timestamp, times_sent bigint")
BY_HOUR = "hour timestamp, messages bigint, neutral bigint, positive bigint, negative bigint"

#: Size of the sketches that count authors; their standard error is 0.8 %.
SKETCH_LG = 14


def _start(rows: DataFrame, name: str, checkpoint: str, process: Callable[[DataFrame, int], None],
           trigger: dict | None) -> StreamingQuery:
    return (rows.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(process)
            .trigger(**(trigger or {"availableNow": True})).start())


def archive_table(path: str) -> MergedTable:
    """One row per post; ``first`` holds the fields of its first message, led by what orders messages."""
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("tweet_id").agg(
            F.min_by("first", F.struct("first.timestamp", "first.partition", "first.offset")).alias("first"),
            F.max("last_sent_at").alias("last_sent_at"), F.sum("times_sent").alias("times_sent"))
    return MergedTable(path, ["tweet_id"], combine)


def start_archive(records: DataFrame, run: str, trigger: dict | None = None) -> StreamingQuery:
    """Archive the valid messages of a topic in ``run``/archive; records set aside go to ``run``/quarantine."""
    table = archive_table(f"{run}/archive")

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.select("partition", "offset", "timestamp", mf.invalid_reason("value").alias("reason"),
                              mf.parse_message(mf.decode_value("value")).alias("m"))
        reason = F.coalesce("reason", F.when(F.col("m.tweet_id").isNull(), F.lit("no_id")))
        parsed = parsed.withColumn("reason", reason)
        sinks.write_batch(parsed.where("reason IS NOT NULL").select("partition", "offset", "reason"), f"{run}/quarantine", batch_id)
        table.merge(parsed.where("reason IS NULL").select(
            "m.tweet_id", F.struct("timestamp", "partition", "offset", "m.created_at", "m.text", "m.username",
                                   "m.profile_image_url").alias("first"),
            F.col("timestamp").alias("last_sent_at"), F.lit(1).cast("bigint").alias("times_sent")), batch_id)

    return _start(records, "archive_messages", f"{run}/checkpoint", process, trigger)


def read_archive(spark: SparkSession, run: str) -> DataFrame:
    """The archive as typed rows, one per post."""
    stored = archive_table(f"{run}/archive").read(spark)
    if stored is None:
        return spark.createDataFrame([], ARCHIVE)
    return stored.select("tweet_id", mf.written_instant("first.created_at").alias("created_at"), "first.text", "first.username",
                         "first.profile_image_url", F.col("first.timestamp").alias("first_sent_at"), "last_sent_at", "times_sent")


def hour_table(path: str) -> MergedTable:
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("hour").agg(*[F.sum(c).alias(c) for c in ("messages", "neutral", "positive", "negative")])
    return MergedTable(path, ["hour"], combine)


def start_by_hour(scored: DataFrame, run: str, trigger: dict | None = None) -> StreamingQuery:
    """Count scored messages per class and hour of writing in ``run``/hours; late ones correct their own hour."""
    table = hour_table(f"{run}/hours")
    seconds = F.unix_micros(mf.written_instant("created_at")) / 3_600_000_000
    hour = F.timestamp_seconds(F.floor(seconds) * 3600)
    counts = scored.select(hour.alias("hour"), F.lit(1).cast("bigint").alias("messages"), *[
        (F.col("prediction") == code).cast("bigint").alias(name) for code, name in enumerate(("neutral", "positive", "negative"))])
    return _start(counts, "sentiment_by_hour", f"{run}/checkpoint", table.merge, trigger)


def read_by_hour(spark: SparkSession, run: str) -> DataFrame:
    stored = hour_table(f"{run}/hours").read(spark)
    return spark.createDataFrame([], BY_HOUR) if stored is None else stored.select("hour", "messages", "neutral", "positive", "negative")


def author_table(path: str) -> MergedTable:
    """A sketch of the usernames for each day and class; sketches of any days can be united."""
    def combine(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", "prediction").agg(F.hll_union_agg("authors").alias("authors"))
    return MergedTable(path, ["day", "prediction"], combine, buckets=4)


def start_authors(scored: DataFrame, run: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the authors of each class by UTC day of sending in ``run``/authors; ``scored`` carries ``timestamp``."""
    table = author_table(f"{run}/authors")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("timestamp") / 86_400_000_000).cast("int"))

    def process(batch: DataFrame, batch_id: int) -> None:
        known = batch.where("username IS NOT NULL").select(day.alias("day"), "prediction", "username")
        table.merge(known.groupBy("day", "prediction").agg(F.hll_sketch_agg("username", F.lit(SKETCH_LG)).alias("authors")), batch_id)

    return _start(scored, "authors_by_class", f"{run}/checkpoint", process, trigger)


def read_authors(spark: SparkSession, run: str) -> DataFrame:
    """How many authors each class had on each day, and up to it."""
    stored = author_table(f"{run}/authors").read(spark)
    if stored is None:
        return spark.createDataFrame([], "day date, prediction double, authors bigint, authors_so_far bigint")
    so_far = Window.partitionBy("prediction").orderBy("day")
    return stored.select("day", "prediction", F.hll_sketch_estimate("authors").alias("authors"),
                         F.hll_sketch_estimate(F.hll_union_agg("authors").over(so_far)).alias("authors_so_far"))


BACKLOG = "batch_id bigint, messages bigint, negative_messages bigint, repeats bigint, usernames_held bigint"


def start_backlog(scored: DataFrame, run: str, trigger: dict | None = None) -> StreamingQuery:
    """Per micro-batch, count the negative messages of users who are in the negative feed already, in ``run``/backlog.

    The state holds one flag for each username, as that of the feed does.
    """
    counted = partitionwise.negatives_per_user(scored, float(schemas.NEGATIVE)).groupBy("total", "username").applyInPandasWithState(
        partitionwise.count_repeats, outputStructType="messages bigint, negative_messages bigint, repeats bigint",
        stateStructType="held boolean", outputMode="append", timeoutConf=GroupStateTimeout.NoTimeout)
    table = f"{run}/backlog"

    def process(batch: DataFrame, batch_id: int) -> None:
        row = batch.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in batch.columns]).head()
        if not row.messages:
            return
        before = sinks.previous_batch(batch.sparkSession, table, batch_id)
        held = (before.head().usernames_held if before is not None else 0) + row.negative_messages - row.repeats
        ledger = batch.sparkSession.createDataFrame([(row.messages, row.negative_messages, row.repeats, held)],
                                                    BACKLOG.replace("batch_id bigint, ", ""))
        sinks.write_batch(ledger, table, batch_id)

    return _start(counted, "negative_feed_backlog", f"{run}/checkpoint", process, trigger)


def read_backlog(spark: SparkSession, run: str) -> DataFrame:
    rows = sinks.read_batches(spark, f"{run}/backlog")
    if rows is None:
        return spark.createDataFrame([], BACKLOG)
    return rows.select(F.col("batch_id").cast("bigint"), "messages", "negative_messages", "repeats", "usernames_held")
