"""Jobs over the labeled training corpus: reading, cleaning, profiling, splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import messages as mf
from moodstream.functions import text as tf
from moodstream.operators import corpus as ops
from moodstream.sources.tables import read_labeled_corpus as read_corpus_file
from moodstream.sources.tables import read_table, table_path

# DuckDB: the three deletions in order; '.' excludes line terminators as in Java.
CLEAN_TEXT_EXPR_SQL = (
    r"regexp_replace(regexp_replace(regexp_replace(text, '@[A-Za-z0-9_]+', '', 'g'), "
    r"'https?://[^ ]+', '', 'g'), 'www[^\n\r\x{85}\x{2028}\x{2029}][^ ]+', '', 'g')")

COMPLETE_CORPUS_SQL = f"""
SELECT sample_id, text, polarity FROM (
  SELECT sample_id, {CLEAN_TEXT_EXPR_SQL} AS text, polarity FROM labeled_posts)
WHERE text IS NOT NULL AND polarity IS NOT NULL"""


def labeled_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_posts")


def complete_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.complete_corpus(labeled_posts(spark, tables_dir))


READ_LABELED_CORPUS_SQL = "SELECT sample_id, text, polarity FROM labeled_posts"


def read_labeled_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as stored, read with its declared schema (no inference, no casts)."""
    return read_corpus_file(spark, table_path(tables_dir, "labeled_posts"))


STRIP_MENTIONS_SQL = \
    "SELECT sample_id, regexp_replace(text, '@[A-Za-z0-9_]+', '', 'g') AS text FROM labeled_posts"
STRIP_HTTP_LINKS_SQL = \
    "SELECT sample_id, regexp_replace(text, 'https?://[^ ]+', '', 'g') AS text FROM labeled_posts"
STRIP_WWW_LINKS_SQL = (r"SELECT sample_id, regexp_replace(text, "
                       r"'www[^\n\r\x{85}\x{2028}\x{2029}][^ ]+', '', 'g') AS text FROM labeled_posts")
CLEAN_TEXT_SQL = f"SELECT sample_id, {CLEAN_TEXT_EXPR_SQL} AS text FROM labeled_posts"


def strip_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_posts(spark, tables_dir).select("sample_id", tf.strip_mentions("text").alias("text"))


def strip_http_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_posts(spark, tables_dir).select("sample_id", tf.strip_http_links("text").alias("text"))


def strip_www_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_posts(spark, tables_dir).select("sample_id", tf.strip_www_links("text").alias("text"))


def clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_posts(spark, tables_dir).select("sample_id", tf.clean_text("text").alias("text"))


DROP_INCOMPLETE_SQL = COMPLETE_CORPUS_SQL


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_corpus(spark, tables_dir)


TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS n_rows, 2 AS n_cols FROM labeled_posts
UNION ALL
SELECT 'complete', CAST(count(*) AS BIGINT), 2 FROM ({COMPLETE_CORPUS_SQL})"""


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.table_shape(labeled_posts(spark, tables_dir))


LABEL_DISTRIBUTION_SQL = f"""
SELECT polarity, CAST(count(*) AS BIGINT) AS count FROM ({COMPLETE_CORPUS_SQL}) GROUP BY polarity"""


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.label_distribution(complete_corpus(spark, tables_dir))


ORDER_BY_FREQUENCY_SQL = f"""
SELECT polarity, count, CAST(row_number() OVER (ORDER BY count DESC, polarity) AS INTEGER) AS rank
FROM ({LABEL_DISTRIBUTION_SQL})"""


def order_by_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    ranked = ops.order_by_frequency(label_distribution(spark, tables_dir))
    return ranked.select("polarity", "count", F.col("rank").cast("int"))


PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sample_id) AS INTEGER) AS position, sample_id, text, polarity
FROM ({COMPLETE_CORPUS_SQL}) ORDER BY sample_id LIMIT 5"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = ops.preview_rows(complete_corpus(spark, tables_dir), n=5)
    return out.select(F.col("position").cast("int"), "sample_id", "text", "polarity")


PROFILE_CORPUS_SQL = f"""
WITH c AS ({COMPLETE_CORPUS_SQL}),
d AS (SELECT polarity, count(*) AS n_rows FROM c GROUP BY polarity)
SELECT polarity, CAST(n_rows AS BIGINT) AS n_rows,
       n_rows / (SELECT count(*) FROM c) AS share,
       CAST(row_number() OVER (ORDER BY n_rows DESC, polarity) AS INTEGER) AS rank,
       (SELECT CAST(count(*) AS BIGINT) FROM labeled_posts) AS raw_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM c) AS complete_rows
FROM d"""


def profile_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.profile_corpus(labeled_posts(spark, tables_dir))


SENTIMENT_NAME_SQL = """
SELECT sample_id, polarity,
       CASE polarity WHEN 0 THEN 'Neutral' WHEN 1 THEN 'Positive' WHEN 2 THEN 'Negative' END AS sentiment
FROM labeled_posts"""


def sentiment_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labeled_posts(spark, tables_dir).select(
        "sample_id", "polarity", mf.sentiment_name("polarity").alias("sentiment"))


INVALID_LABELS_SQL = f"""
SELECT l.sample_id, l.source, l.polarity FROM labeled_posts l
JOIN ({COMPLETE_CORPUS_SQL}) c USING (sample_id) WHERE l.polarity NOT IN (0, 1, 2)"""


def invalid_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    complete = ops.drop_incomplete(labeled_posts(spark, tables_dir))
    return ops.invalid_labels(complete).select("sample_id", "source", "polarity")


SPLIT_TRAIN_TEST_SQL = f"""
SELECT sample_id,
       CASE WHEN substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8) <= 'd9999999'
            THEN 'train' ELSE 'test' END AS split
FROM ({COMPLETE_CORPUS_SQL}) WHERE polarity IN (0, 1, 2)"""


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = ops.valid_labels(complete_corpus(spark, tables_dir))
    return ops.split_train_test(rows, 0.85, 42).select("sample_id", "split")
