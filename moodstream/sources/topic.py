"""The message topic: a Kafka topic, or an offline folder with the same record schema.

With Kafka connection options the records go through Spark's Kafka source
and sink.  Without them a topic is a folder of Parquet files holding the
seven-column record schema; writing assigns each record a partition and an
offset that continues the partition's log without gaps, as a broker would.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream import schemas
from moodstream.session import checkpoint_root
from moodstream.sources.tables import stream_files

# Low bits of monotonically_increasing_id() hold the row's index within its task.
_ROW_INDEX_BITS = 33


@dataclass
class KafkaTopic:
    """Connection to a real topic; options pass straight to Spark's Kafka connector."""
    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


def read_topic(spark: SparkSession, topic_dir: str) -> DataFrame:
    """All records of an offline topic folder (empty when it does not exist yet)."""
    try:
        return spark.read.schema(schemas.ENVELOPE).parquet(topic_dir)
    except AnalysisException:
        return spark.createDataFrame([], schemas.ENVELOPE)


def stream_topic(spark: SparkSession, source: str | KafkaTopic,
                 max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Read a topic as a stream from its earliest offsets, with the record schema."""
    if isinstance(source, KafkaTopic):
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.bootstrap_servers)
                  .option("subscribe", source.topic)
                  .option("startingOffsets", "earliest"))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.options(**source.options).load()
    return stream_files(spark, source, schemas.ENVELOPE, max_files_per_trigger)


def _offset_index(topic_dir: str) -> str:
    # Folders starting with '_' are skipped by readers of the topic itself.
    return f"{topic_dir.rstrip('/')}/_offsets"


def next_offsets(spark: SparkSession, topic_dir: str) -> DataFrame:
    """(partition, next_offset) of each partition already in the folder.

    Read from the small offset index each write appends to (one row per
    partition per write), and from records past it, which a write that stopped
    before its index entry has left.  The filter for those is pushed to the scan,
    which skips the files the index covers.
    """
    try:
        index = spark.read.parquet(_offset_index(topic_dir))
    except AnalysisException:
        index = spark.createDataFrame([], "partition int, next_offset bigint")
    known = {r["partition"]: r["end"] for r in index.groupBy("partition").agg(F.max("next_offset").alias("end")).collect()}
    past = ~F.col("partition").isin(list(known))
    for partition, end in known.items():
        past |= (F.col("partition") == partition) & (F.col("offset") >= end)
    later = read_topic(spark, topic_dir).where(past).select("partition", (F.col("offset") + 1).alias("next_offset"))
    return index.select("partition", "next_offset").unionByName(later).groupBy("partition").agg(
        F.max("next_offset").alias("next_offset"))


def assign_offsets(values: DataFrame, existing: DataFrame, topic: str,
                   num_partitions: int) -> DataFrame:
    """Give each value a partition and the next free offsets of that partition.

    Each Spark task sends its rows to partition (task index mod n).  A task's
    starting offset is the partition's next free offset plus the row counts
    of earlier tasks sharing the partition, taken from a table with one row
    per task, so offsets come out contiguous without sorting the records.
    The caller must pass data whose partitioning is stable (checkpointed).
    """
    tagged = values.select(
        "value",
        F.spark_partition_id().alias("_task"),
        F.monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1).alias("_row"))
    tasks = tagged.groupBy("_task").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("partition", (F.col("_task") % num_partitions).cast("int"))
    earlier = Window.partitionBy("partition").orderBy("_task") \
        .rowsBetween(Window.unboundedPreceding, -1)
    bases = tasks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))) \
        .join(existing, "partition", "left") \
        .select("_task", "partition",
                (F.coalesce(F.col("next_offset"), F.lit(0)) + F.col("_before")).alias("_base"))
    # One row per task of the write: a bounded table, safe to broadcast.
    return tagged.join(F.broadcast(bases), "_task").select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        (F.col("_base") + F.col("_row")).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"))


def write_topic(values: DataFrame, target: str | KafkaTopic, topic: str | None = None,
                num_partitions: int = 5) -> None:
    """Publish each row's ``value`` bytes as one keyless record.

    ``target`` is a Kafka connection or an offline topic folder; for a folder
    the records are appended after the ones already there.
    """
    payload = values.select(F.lit(None).cast("binary").alias("key"), "value")
    if isinstance(target, KafkaTopic):
        (payload.write.format("kafka")
         .option("kafka.bootstrap.servers", target.bootstrap_servers)
         .option("topic", target.topic).options(**target.options).save())
        return
    spark = values.sparkSession
    checkpoint_root(spark)
    stable = values.select("value").checkpoint(eager=True)
    # Freeze the existing offsets before appending to the same folder.
    existing = next_offsets(spark, target).checkpoint(eager=True)
    records = assign_offsets(stable, existing, topic or "posts", num_partitions)
    records.write.mode("append").parquet(target)
    # Record where each partition's log now ends (recomputed from the frozen input).
    written = records.groupBy("partition").agg((F.max("offset") + 1).alias("next_offset"))
    written.unionByName(existing).groupBy("partition").agg(
        F.max("next_offset").alias("next_offset")).write.mode("append").parquet(
        _offset_index(target))
