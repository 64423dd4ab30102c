"""Jobs exposing each text-feature step over the complete corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions.stopwords import ENGLISH_STOP_WORDS
from moodstream.operators import features as ops
from moodstream.operators.training import stable, word2vec_partitions
from moodstream.plans.corpus import COMPLETE_CORPUS_SQL, complete_corpus

# DuckDB list literal of the stop words.
STOP_WORDS_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'"
                                      for w in ENGLISH_STOP_WORDS) + "]"

ASSEMBLE_DOCUMENT_SQL = f"SELECT sample_id, coalesce(text, '') AS document FROM ({COMPLETE_CORPUS_SQL})"

TOKENIZE_PATTERN_SQL = rf"""
SELECT sample_id,
       list_filter(regexp_extract_all(document, '[^ \t\n\x0B\f\r]+'), lambda t: length(t) <= 99999)
       AS tokens
FROM ({ASSEMBLE_DOCUMENT_SQL})"""

NORMALIZE_TOKENS_SQL = rf"""
SELECT sample_id,
       list_filter(list_transform(tokens, lambda t: regexp_replace(t, '[^\p{{L}}+]', '', 'g')),
                   lambda t: length(t) > 0) AS tokens
FROM ({TOKENIZE_PATTERN_SQL})"""

CLEAN_STOP_WORDS_SQL = f"""
SELECT sample_id, list_filter(tokens, lambda t: NOT list_contains({STOP_WORDS_LIST_SQL}, lower(t)))
       AS tokens
FROM ({NORMALIZE_TOKENS_SQL})"""

TOKENIZE_LOWER_SQL = rf"""
SELECT sample_id,
  CASE WHEN lower(text) = '' THEN ['']
       WHEN regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
       ELSE string_split_regex(regexp_replace(lower(text), '[ \t\n\x0B\f\r]+$', ''),
                               '[ \t\n\x0B\f\r]') END AS tokens
FROM ({COMPLETE_CORPUS_SQL})"""

REMOVE_STOP_WORDS_SQL = f"""
SELECT sample_id, list_filter(tokens, lambda t: NOT list_contains({STOP_WORDS_LIST_SQL}, lower(t)))
       AS tokens
FROM ({TOKENIZE_LOWER_SQL})"""


def _text_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.finish_tokens(complete_corpus(spark, tables_dir))


def assemble_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_columns(spark, tables_dir).select("sample_id", "document")


def tokenize_pattern(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_columns(spark, tables_dir).select("sample_id", "tokens")


def normalize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_columns(spark, tables_dir).select("sample_id", F.col("normalized").alias("tokens"))


def clean_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_columns(spark, tables_dir).select("sample_id", F.col("clean_tokens").alias("tokens"))


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_columns(spark, tables_dir).select("sample_id", F.col("token_features").alias("stems"))


def finish_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _text_columns(spark, tables_dir)


def stem_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.stem_vocabulary(_text_columns(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.build_vocabulary(_text_columns(spark, tables_dir))


def count_vectorize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long-form term counts of each post over the corpus vocabulary.

    The stems are written once to the shared folder, so the vocabulary pass
    and the counting pass do not both run the stemmer.
    """
    stems = stable(_text_columns(spark, tables_dir).select("sample_id", "token_features"))
    return ops.count_vectorize(stems, ops.build_vocabulary(stems))


def tokenize_lower(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_tokens(complete_corpus(spark, tables_dir)).select(
        "sample_id", F.col("raw_words").alias("tokens"))


def remove_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_tokens(complete_corpus(spark, tables_dir)).select(
        "sample_id", F.col("words").alias("tokens"))


def embed_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    tokens = stable(ops.word_tokens(complete_corpus(spark, tables_dir)).select("sample_id", "words"))
    return ops.embed_words(tokens, "sample_id", "words",
                           num_partitions=word2vec_partitions(tokens))
