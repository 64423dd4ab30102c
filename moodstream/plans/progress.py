"""Jobs over streaming progress: per-batch metrics, steady-state summaries, speedup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodstream.operators import progress as ops
from moodstream.session import run_path
from moodstream.sources.tables import read_table

FIRST_STEADY_BATCH = 5
LAST_SHEET_BATCH = 15

PROGRESS_METRICS_SQL = """
WITH p AS (SELECT * FROM stream_progress
           QUALIFY row_number() OVER (PARTITION BY run_id, batch_id) = 1),
m AS (
  SELECT run_id, batch_id, 'input_rate' AS metric, query_name, workers,
         CAST(input_rows_per_second AS DOUBLE) AS value FROM p
  UNION ALL
  SELECT run_id, batch_id, 'process_rate', query_name, workers,
         CAST(processed_rows_per_second AS DOUBLE) FROM p
  UNION ALL
  SELECT run_id, batch_id, 'batch_duration', query_name, workers,
         CAST(duration_ms.trigger_execution AS DOUBLE) FROM p)
SELECT * FROM m WHERE value IS NOT NULL AND NOT isnan(value)"""

STEADY_STATE_SUMMARY_SQL = f"""
SELECT query_name, metric, workers, CAST(count(*) AS BIGINT) AS n_batches,
       avg(value) AS mean, min(value) AS min, max(value) AS max
FROM ({PROGRESS_METRICS_SQL}) WHERE batch_id >= 5 GROUP BY query_name, metric, workers"""

SCALABILITY_SQL = f"""
WITH s AS (SELECT query_name, workers, mean AS mean_duration_ms
           FROM ({STEADY_STATE_SUMMARY_SQL}) WHERE metric = 'batch_duration')
SELECT query_name, workers, mean_duration_ms,
       CASE WHEN mean_duration_ms = 0 THEN NULL ELSE
         max(CASE WHEN workers = 1 THEN mean_duration_ms END) OVER (PARTITION BY query_name)
         / mean_duration_ms END AS speedup
FROM s"""

PROGRESS_SHEET_METRICS_SQL = """
SELECT stream, metric, workers, CAST(batch AS BIGINT) AS batch_id, CAST(value AS DOUBLE) AS value
FROM (UNPIVOT (SELECT * FROM progress_sheet WHERE batch IS NOT NULL)
      ON w1, w2, w3, w4, w5, w6, w7, w8 INTO NAME wcol VALUE value) u,
     LATERAL (SELECT CAST(substr(wcol, 2) AS INTEGER) AS workers)
WHERE value IS NOT NULL"""

PROGRESS_SCALABILITY_REPORT_SQL = f"""
WITH m AS (SELECT * FROM ({PROGRESS_SHEET_METRICS_SQL}) WHERE batch_id BETWEEN 5 AND 15),
g AS (SELECT stream, workers,
             avg(CASE WHEN metric = 'batch_duration' THEN value END) AS mean_batch_duration_ms,
             avg(CASE WHEN metric = 'input_rate' THEN value END) AS mean_input_rate,
             avg(CASE WHEN metric = 'process_rate' THEN value END) AS mean_process_rate
      FROM m GROUP BY stream, workers)
SELECT stream, workers, mean_batch_duration_ms, mean_input_rate, mean_process_rate,
       CASE WHEN mean_batch_duration_ms = 0 THEN NULL ELSE
         max(CASE WHEN workers = 1 THEN mean_batch_duration_ms END) OVER (PARTITION BY stream)
         / mean_batch_duration_ms END AS speedup
FROM g"""


def progress_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.progress_metrics(read_table(spark, tables_dir, "stream_progress"))


def steady_state_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.steady_state_summary(progress_metrics(spark, tables_dir), FIRST_STEADY_BATCH)


def scalability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.scalability(steady_state_summary(spark, tables_dir))


def progress_sheet_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.sheet_metrics(read_table(spark, tables_dir, "progress_sheet"))


def progress_scalability_report(spark: SparkSession, tables_dir: str,
                                target: str | None = None) -> DataFrame:
    """The published scaling study from the sheet, written as a report table and read back."""
    report = ops.sheet_scalability_report(progress_sheet_metrics(spark, tables_dir),
                                          FIRST_STEADY_BATCH, LAST_SHEET_BATCH)
    # A given target must not exist yet; by default each run writes a fresh folder.
    target = target or run_path(spark, tables_dir, "scalability_report")
    report.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


STREAM_CAPACITY_SQL = """
WITH p AS (SELECT query_name, workers, CAST(num_input_rows AS DOUBLE) AS n, CAST(duration_ms.trigger_execution AS DOUBLE) AS ms
           FROM stream_progress WHERE batch_id >= 5 QUALIFY row_number() OVER (PARTITION BY run_id, batch_id) = 1),
s AS (SELECT query_name, workers, count(*) AS n_batches,
             CASE WHEN min(n) < max(n) THEN regr_intercept(ms, n) END AS fixed_ms,
             CASE WHEN min(n) < max(n) THEN regr_slope(ms, n) END AS ms_per_row
      FROM p WHERE ms IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN ms_per_row > 0 THEN 1000 / ms_per_row END AS max_rows_per_second FROM s"""


def stream_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stream_capacity(read_table(spark, tables_dir, "stream_progress"), FIRST_STEADY_BATCH)
