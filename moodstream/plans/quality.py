"""Data-quality and per-author reports built from the same rules as the main jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import messages as mf
from moodstream.functions import text as tf
from moodstream.operators import corpus as corpus_ops
from moodstream.operators import ingest as ingest_ops
from moodstream.operators import training
from moodstream.plans import models
from moodstream.plans.corpus import CLEAN_TEXT_EXPR_SQL
from moodstream.sources.tables import read_table

QUARANTINE_REPORT_SQL = f"""
WITH c AS (SELECT {CLEAN_TEXT_EXPR_SQL} AS text, polarity FROM labeled_posts),
corpus AS (
  SELECT 'labeled_posts' AS source,
         CASE WHEN text IS NULL THEN 'missing_text'
              WHEN polarity IS NULL THEN 'missing_label'
              WHEN polarity NOT IN (0, 1, 2) THEN 'invalid_label' END AS reason
  FROM c),
topic AS (
  SELECT 'envelopes' AS source,
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN NOT coalesce(json_valid(decode(value)), false) THEN 'malformed'
         WHEN json_type(decode(value)) <> 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(decode(value), '$.text') IS NULL THEN 'no_text' END AS reason
  FROM envelopes),
posts AS (
  SELECT 'raw_posts' AS source, 'unknown_author' AS reason FROM raw_posts p
  WHERE NOT EXISTS (SELECT 1 FROM authors a WHERE a.author_id = p.author_id))
SELECT source, reason, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT * FROM corpus UNION ALL SELECT * FROM topic UNION ALL SELECT * FROM posts)
WHERE reason IS NOT NULL GROUP BY source, reason"""


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows set aside by each quarantine rule, per input table and reason.

    Each input is scanned once; only the handful of (source, reason) counts
    leave the tasks.
    """
    labeled = read_table(spark, tables_dir, "labeled_posts")
    text = tf.clean_text("text")
    corpus_reason = (F.when(text.isNull(), "missing_text")
                     .when(F.col("polarity").isNull(), "missing_label")
                     .when(~F.col("polarity").isin(*corpus_ops.CLASSES), "invalid_label"))
    corpus = labeled.select(F.lit("labeled_posts").alias("source"), corpus_reason.alias("reason"))
    topic = read_table(spark, tables_dir, "envelopes").select(
        F.lit("envelopes").alias("source"), mf.invalid_reason("value").alias("reason"))
    orphans = ingest_ops.posts_without_author(read_table(spark, tables_dir, "raw_posts"),
                                              read_table(spark, tables_dir, "authors")).select(
        F.lit("raw_posts").alias("source"), F.lit("unknown_author").alias("reason"))
    return (corpus.unionByName(topic).unionByName(orphans)
            .where(F.col("reason").isNotNull())
            .groupBy("source", "reason").agg(F.count(F.lit(1)).alias("rows")))


def author_negative_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author: distinct fetched posts, how many the saved model calls negative, and the share.

    Re-fetched copies of a post count once.  Counting is a partial
    aggregate per author, so a very active author is no hot spot; the
    current handle is joined to the (one row per author) result.
    """
    _, path = models.bow_model(spark, tables_dir)
    model = training.load_model(path)
    posts = read_table(spark, tables_dir, "raw_posts").select("post_id", "author_id", "text") \
        .dropDuplicates(["post_id"])
    scored = model.transform(corpus_ops.with_clean_text(posts)).select("author_id", "prediction")
    per_author = scored.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("prediction") == 2.0).alias("negative"))
    current = ingest_ops.dedupe_authors(read_table(spark, tables_dir, "authors")) \
        .select("author_id", "username")
    return per_author.join(current, "author_id", "left").select(
        "author_id", "username", "posts", "negative",
        (F.col("negative") / F.col("posts")).alias("negative_share"))
