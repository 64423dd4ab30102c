"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, sf_dir), works on all documents that the one before
kept and returns a table; ``run`` writes each result as Parquet in the shared
folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm import contamination, mixing, quality, repeats, similar
from moodstream.llm.text import set_aside
from moodstream.session import run_path
from moodstream.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    held, back = set_aside(docs, "score")
    return quality.score_quality(held, model).where("score >= 0.5").drop("score").withColumnsRenamed(back)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, that with the smallest id.

    Repeated rows count as one; a row without an id stays only if no other of its group has one.
    """
    return similar.keep_first(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that another document keeps; those left empty go."""
    return repeats.remove_repeats(docs).where(F.col("text").rlike("[^ \t-\r]"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return contamination.drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as they are read in training, by position."""
    return mixing.training_sequence(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = run_path(spark, sf_dir, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
