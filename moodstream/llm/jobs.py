"""Jobs of (spark, tables_dir) that apply the operations to whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm import (codebooks, contamination, languages, licenses, minmax, mixing, quality, repeats, rules,
                            search, similar)
from moodstream.operators.training import stable
from moodstream.sources.tables import read_table


def _held_out(parts: int, part: int) -> Column:
    """Documents kept out of training, by a checksum of their id; null ids are never held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every document by a model fitted on labels of two thirds of the ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _held_out(3, 1)
    model = quality.fit_quality_model(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language and language spans of every document, learnt on three quarters of the ids.

    If there is nothing to learn from, all are ``und``.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = _held_out(4, 2)
    known = docs.where(~held_out)
    if known.where("lang IS NOT NULL AND text IS NOT NULL").isEmpty():
        return docs.select("doc_id", held_out.alias("held_out"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"),
                           F.array().cast("array<struct<start:int,end:int,lang:string>>").alias("spans"))
    model = languages.fit_language_model(known)
    return languages.identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every document and whether the rule cascade keeps it."""
    return rules.apply_quality_rules(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weight takes of every document."""
    return mixing.mixed_sizes(read_table(spark, tables_dir, "documents"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return licenses.scan_licences(read_table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, up to small edits."""
    return contamination.find_leaks(read_table(spark, tables_dir, "documents"),
                                    read_table(spark, tables_dir, "benchmark"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under links of Jaccard similarity on word n-grams."""
    return similar.link_similar(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that stand in several documents, by document."""
    return repeats.find_repeats(read_table(spark, tables_dir, "documents"))


def code_errors(vectors: DataFrame) -> DataFrame:
    """Code and error of every usable vector, with the error of all that have its label.

    The codebooks are named by their digest.  Without usable vectors there are no rows.
    """
    usable = codebooks.usable_vectors(vectors.select("vec_id", "embedding", "label"))
    books = codebooks.fit_codebooks(usable)
    coded = stable(codebooks.encode(usable, books).select("vec_id", "label", "code", "error"))
    by_label = stable(coded.groupBy(F.col("label").alias("of_label")).agg(F.try_sum("error").alias("label_error")))
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks.digest(books)).alias("codebooks_sha256")))


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short codes of all embeddings and how far they are from them."""
    return code_errors(read_table(spark, tables_dir, "embeddings"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of every document under links of close copies, and whether it is the one to keep."""
    return minmax.link_copies(read_table(spark, tables_dir, "documents"))
