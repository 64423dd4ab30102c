"""Throughput and scaling analytics over streaming progress records.

Progress records (one per micro-batch) become a long table of metric values;
warm-up batches are dropped, each metric is summarized per query and worker
count, and speedup is the mean batch duration on one worker over that on w
workers.  The hand-kept sheet of published figures (wide: one column per
worker count) is unpivoted into the same long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Metric name and the progress field it reads.
METRIC_FIELDS = {
    "input_rate": "input_rows_per_second",
    "process_rate": "processed_rows_per_second",
    "batch_duration": "duration_ms.trigger_execution",
}


def _long_form(df: DataFrame, keys: list[str], values: dict) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
                      for name, expr in values.items()])
    out = df.select(*keys, F.inline(pairs))
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def progress_metrics(progress: DataFrame) -> DataFrame:
    """One row per record and metric; records logged twice count once."""
    unique = progress.dropDuplicates(["run_id", "batch_id"])
    metrics = {name: F.col(path) for name, path in METRIC_FIELDS.items()}
    out = _long_form(unique, ["run_id", "batch_id", "query_name", "workers"], metrics)
    return out.select("run_id", "batch_id", "metric", "query_name", "workers", "value")


def steady_state_summary(metrics: DataFrame, first_batch: int = 5,
                         group=("query_name", "metric", "workers")) -> DataFrame:
    """Count, mean, min and max per group after dropping batches before ``first_batch``."""
    return metrics.where(F.col("batch_id") >= first_batch).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_batches"), F.avg("value").alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))


def speedup(df: DataFrame, by: str, mean_col: str) -> F.Column:
    """Mean at one worker over the mean at this row's worker count, within ``by``."""
    base = F.max(F.when(F.col("workers") == 1, F.col(mean_col))).over(Window.partitionBy(by))
    return F.try_divide(base, F.col(mean_col))


def scalability(summary: DataFrame) -> DataFrame:
    """Speedup of each query per worker count, from the batch-duration summary."""
    durations = summary.where(F.col("metric") == "batch_duration").select(
        "query_name", "workers", F.col("mean").alias("mean_duration_ms"))
    return durations.withColumn("speedup", speedup(durations, "query_name", "mean_duration_ms"))


def sheet_metrics(sheet: DataFrame, max_workers: int = 8) -> DataFrame:
    """The wide sheet as (stream, metric, workers, batch_id, value); empty rows dropped."""
    rows = sheet.where(F.col("batch").isNotNull())
    cells = F.array(*[F.struct(F.lit(w).alias("workers"), F.col(f"w{w}").cast("double").alias("value"))
                      for w in range(1, max_workers + 1)])
    out = rows.select("stream", "metric", F.col("batch").cast("bigint").alias("batch_id"),
                      F.inline(cells))
    return out.where(F.col("value").isNotNull()).select(
        "stream", "metric", F.col("workers").cast("int").alias("workers"), "batch_id", "value")


def sheet_scalability_report(metrics: DataFrame, first_batch: int = 5,
                             last_batch: int = 15) -> DataFrame:
    """Steady-state means per stream and worker count, with the batch-duration speedup."""
    steady = metrics.where(F.col("batch_id").between(first_batch, last_batch))

    def mean_of(name: str) -> F.Column:
        return F.avg(F.when(F.col("metric") == name, F.col("value")))

    means = steady.groupBy("stream", "workers").agg(
        mean_of("batch_duration").alias("mean_batch_duration_ms"),
        mean_of("input_rate").alias("mean_input_rate"),
        mean_of("process_rate").alias("mean_process_rate"))
    return means.withColumn("speedup", speedup(means, "stream", "mean_batch_duration_ms"))


def stream_capacity(progress: DataFrame, first_batch: int = 5) -> DataFrame:
    """The highest rate each query can hold per worker count, from how batch duration grows with rows.

    A least-squares line gives the fixed cost of a batch and the cost of a row.  Measured rates
    only show how fast messages came in.
    """
    rows, duration = F.col("num_input_rows").cast("double"), F.col("duration_ms.trigger_execution").cast("double")
    steady = (progress.where((F.col("batch_id") >= first_batch) & duration.isNotNull()).dropDuplicates(["run_id", "batch_id"])
              .select("query_name", "workers", rows.alias("rows"), duration.alias("ms")))
    varied = F.min("rows") < F.max("rows")
    line = steady.groupBy("query_name", "workers").agg(
        F.count(F.lit(1)).alias("n_batches"), F.when(varied, F.regr_intercept("ms", "rows")).alias("fixed_ms"),
        F.when(varied, F.regr_slope("ms", "rows")).alias("ms_per_row"))
    return line.withColumn("max_rows_per_second", F.when(F.col("ms_per_row") > 0, 1000 / F.col("ms_per_row")))
