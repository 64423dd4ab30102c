"""Preparing and profiling the labeled training corpus.

The corpus is cleaned once (mentions, http links, www links), rows missing
text or label are dropped, and labels outside the three classes are
quarantined before any fit.  Profiles are single-pass aggregates: at most a
handful of label values leave each task, so a skewed label or author does
not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions import text as tf

CLASSES = (0, 1, 2)


def with_clean_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace ``text`` by its cleaned form (NULL stays NULL)."""
    return df.withColumn(text_col, tf.clean_text(text_col))


def drop_incomplete(corpus: DataFrame, subset=("text", "polarity")) -> DataFrame:
    """Keep rows whose text and label are both present; empty text stays.

    Cleaning never makes a NULL, so this can come first and reach the scan.
    """
    for name in subset:
        corpus = corpus.where(F.col(name).isNotNull())
    return corpus


def complete_corpus(labeled: DataFrame) -> DataFrame:
    """sample_id, cleaned text and polarity of every row with both present."""
    return with_clean_text(drop_incomplete(labeled.select("sample_id", "text", "polarity")))


def valid_labels(corpus: DataFrame, label_col: str = "polarity") -> DataFrame:
    return corpus.where(F.col(label_col).isin(*CLASSES))


def invalid_labels(corpus: DataFrame, label_col: str = "polarity") -> DataFrame:
    """Rows whose label is outside the three classes; they are kept out of every fit."""
    return corpus.where(~F.col(label_col).isin(*CLASSES))


def table_shape(labeled: DataFrame, columns=("text", "polarity")) -> DataFrame:
    """Rows and columns of the corpus before and after cleaning, in one scan."""
    complete = F.col("text").isNotNull() & F.col("polarity").isNotNull()
    counts = labeled.agg(F.count(F.lit(1)).alias("raw"), F.count_if(complete).alias("complete"))
    return counts.select(F.inline(F.array(
        F.struct(F.lit("raw").alias("stage"), F.col("raw").alias("n_rows")),
        F.struct(F.lit("complete").alias("stage"), F.col("complete").alias("n_rows")),
    ))).withColumn("n_cols", F.lit(len(columns)))


def label_distribution(corpus: DataFrame, label_col: str = "polarity") -> DataFrame:
    """Row count per label value, out-of-range values included."""
    return corpus.groupBy(label_col).agg(F.count(F.lit(1)).alias("count"))


def order_by_frequency(counts: DataFrame, label_col: str = "polarity",
                       count_col: str = "count") -> DataFrame:
    """Add a gap-free rank: most frequent first, ties by label ascending.

    The input is the handful of per-label counts, so the global window is tiny.
    """
    order = Window.orderBy(F.col(count_col).desc(), F.col(label_col).asc())
    return counts.withColumn("rank", F.row_number().over(order))


def preview_rows(corpus: DataFrame, n: int = 5, order_col: str = "sample_id",
                 columns=("sample_id", "text", "polarity")) -> DataFrame:
    """The first n rows by ``order_col`` with their 1-based position (a top-k, not a sort)."""
    top = corpus.orderBy(order_col).limit(n).select(*columns)
    return top.withColumn("position", F.row_number().over(Window.orderBy(order_col))) \
        .select("position", *columns)


def profile_corpus(labeled: DataFrame) -> DataFrame:
    """Label distribution of the complete corpus with both corpus sizes, in one scan.

    The scan groups by (label, complete?) so only a few rows are shuffled;
    shares and ranks are then computed over that small result.
    """
    complete = F.col("text").isNotNull() & F.col("polarity").isNotNull()
    groups = labeled.groupBy("polarity", complete.alias("complete")) \
        .agg(F.count(F.lit(1)).alias("n"))
    everything = Window.partitionBy()
    sized = groups.withColumn("raw_rows", F.sum("n").over(everything)) \
        .withColumn("complete_rows", F.sum(F.when(F.col("complete"), F.col("n")).otherwise(0))
                    .over(everything))
    kept = sized.where("complete").select(
        "polarity", F.col("n").alias("n_rows"), "raw_rows", "complete_rows")
    ranked = order_by_frequency(kept, count_col="n_rows")
    return ranked.select(
        "polarity", "n_rows",
        (F.col("n_rows") / F.col("complete_rows")).alias("share"),
        F.col("rank").cast("int").alias("rank"),
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("complete_rows").cast("bigint").alias("complete_rows"))


def split_bucket(key_col: str, seed: int = 42, salt: str = "") -> F.Column:
    """A uniform value in [0, 1) from the key and seed, stable across partitionings.

    The first 8 hex digits of md5('<seed>:<salt><key>') are read as a fraction
    of 16^8, so any engine with md5 can reproduce the assignment.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}"), F.col(key_col).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / float(16 ** 8)


def split_train_test(df: DataFrame, ratio: float = 0.85, seed: int = 42,
                     key_col: str = "sample_id", salt: str = "") -> DataFrame:
    """Label each row 'train' or 'test' from a hash of its key (no shuffle, no sampling state)."""
    return df.withColumn("split", F.when(split_bucket(key_col, seed, salt) < ratio, "train")
                         .otherwise("test"))


def train_test(df: DataFrame, ratio: float = 0.85, seed: int = 42,
               key_col: str = "sample_id", salt: str = "") -> tuple[DataFrame, DataFrame]:
    """The training and hold-out parts of ``df``; disjoint and together complete."""
    bucket = split_bucket(key_col, seed, salt)
    return df.where(bucket < ratio), df.where(bucket >= ratio)
