"""Text features for the two classifiers.

Bag-of-words chain (the model the stream uses): document -> pattern tokens
-> normalized tokens -> stop words removed -> Porter stems -> raw counts over
a vocabulary of frequent stems.  Word-vector chain: lower-cased whitespace
tokens -> stop words removed -> averaged 200-d word vectors.

Every stage is a saveable MLlib stage (SQLTransformer, StopWordsRemover,
CountVectorizerModel, Word2Vec, and the Porter stage below), so a fitted
pipeline can be saved, loaded elsewhere and applied to a stream.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, StopWordsRemover, Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions import porter
from moodstream.functions.stopwords import ENGLISH_STOP_WORDS
from moodstream.functions import text as tf

VOCAB_SIZE = 10_000
MIN_DOC_COUNT = 5
STOP_WORD_LOCALE = "en_US"
MIN_WORD_COUNT = 5
# Tasks that train word vectors side by side; MLlib merges their models.
WORD2VEC_PARTITIONS = 4


class PorterStemmer(Transformer, HasInputCol, HasOutputCol,
                    DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: Porter stems of an array-of-strings column (Arrow-batched)."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, inputCol=None, outputCol=None):
        return self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), porter.stem_array(self.getInputCol()))


def stop_words_remover(input_col: str, output_col: str) -> StopWordsRemover:
    """English stop words (Spark's default 181-word list), matched ignoring case."""
    return StopWordsRemover(inputCol=input_col, outputCol=output_col, caseSensitive=False,
                            locale=STOP_WORD_LOCALE,
                            stopWords=list(ENGLISH_STOP_WORDS))


def bow_text_stages(text_col: str = "text") -> list:
    """Stages from cleaned text to stems: document, tokens, normalized, clean_tokens, token_features.

    The document, token and normalization steps are one SQL stage (each
    column refers to the previous one by its alias), so a saved model has
    fewer stages to write and load.
    """
    return [
        SQLTransformer(statement=(
            f"SELECT *, coalesce({text_col}, '') AS document, "
            f"{tf.tokenize_pattern_sql('document')} AS tokens, "
            f"{tf.normalize_tokens_sql('tokens')} AS normalized FROM __THIS__")),
        stop_words_remover("normalized", "clean_tokens"),
        PorterStemmer(inputCol="clean_tokens", outputCol="token_features"),
    ]


def embedding_token_stages(text_col: str = "text") -> list:
    """Stages from cleaned text to stop-word-free lower-cased tokens (``words``)."""
    return [
        SQLTransformer(statement=f"SELECT *, {tf.tokenize_lower_sql(text_col)} AS raw_words "
                                 "FROM __THIS__"),
        stop_words_remover("raw_words", "words"),
    ]


def apply_stages(df: DataFrame, stages: list) -> DataFrame:
    for stage in stages:
        df = stage.transform(df)
    return df


def finish_tokens(corpus: DataFrame, keep=("sample_id", "polarity")) -> DataFrame:
    """Every intermediate text column of the bag-of-words chain, stems as token_features."""
    out = apply_stages(corpus, bow_text_stages())
    return out.select(*keep, "document", "tokens", "normalized", "clean_tokens", "token_features")


def word_tokens(corpus: DataFrame, keep=("sample_id",)) -> DataFrame:
    """Lower-cased whitespace tokens without stop words, for the word-vector model."""
    return apply_stages(corpus, embedding_token_stages()).select(*keep, "raw_words", "words")


def term_frequencies(tokens: DataFrame, tokens_col: str = "token_features") -> DataFrame:
    """(term, term_count, doc_count) over all rows, in one pass and one shuffle.

    Each row emits one (term, 1, 0) per occurrence and one (term, 0, 1) per
    distinct term, so document counts need no (row, term) shuffle; the sums
    combine map-side, so a very common term is no hot spot.
    """
    toks = F.col(tokens_col)
    marks = F.concat(
        F.transform(toks, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"),
                                             F.lit(0).alias("doc"))),
        F.transform(F.array_distinct(toks), lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"),
                                                               F.lit(1).alias("doc"))))
    return tokens.select(F.inline(marks)).groupBy("term").agg(
        F.sum("occ").cast("bigint").alias("term_count"),
        F.sum("doc").cast("bigint").alias("doc_count"))


def build_vocabulary(tokens: DataFrame, tokens_col: str = "token_features",
                     vocab_size: int = VOCAB_SIZE, min_doc_count: int = MIN_DOC_COUNT) -> DataFrame:
    """The most frequent terms found in at least ``min_doc_count`` rows, with a stable rank.

    Ties on frequency break by the term itself, so the vocabulary never
    depends on partitioning.  Only the top ``vocab_size`` rows are ranked.
    """
    order = [F.col("term_count").desc(), F.col("term").asc()]
    eligible = term_frequencies(tokens, tokens_col).where(F.col("doc_count") >= min_doc_count)
    top = eligible.orderBy(*order).limit(vocab_size)
    return top.select((F.row_number().over(Window.orderBy(*order)) - 1).cast("int").alias("term_index"),
                      "term", "term_count", "doc_count")


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    """The vocabulary terms in index order (bounded by the vocabulary size)."""
    return [r["term"] for r in vocabulary.orderBy("term_index").select("term").collect()]


def count_vectorizer(vocab: list[str], input_col: str = "token_features",
                     output_col: str = "features") -> CountVectorizerModel:
    """Raw term counts (no weighting) over a fixed vocabulary."""
    return CountVectorizerModel.from_vocabulary(vocab, inputCol=input_col, outputCol=output_col,
                                                minTF=1.0, binary=False)


def count_vectorize(tokens: DataFrame, vocabulary: DataFrame, key: str = "sample_id",
                    tokens_col: str = "token_features") -> DataFrame:
    """(row, term) counts of in-vocabulary terms in sparse long form.

    Terms are counted within the row, as runs of its sorted tokens, so nothing is shuffled.
    The vocabulary is at most ``VOCAB_SIZE`` rows, a proven bound, so it is broadcast.
    """
    in_order = tokens.where(F.size(tokens_col) > 0).select(key, F.array_sort(tokens_col).alias("terms"))
    runs = in_order.select(key, "terms", F.expr(
        "filter(sequence(0, size(terms) - 1), i -> i = 0 OR terms[i] != terms[greatest(i - 1, 0)])").alias("starts"))
    counts = runs.select(key, F.expr(
        "inline(transform(starts, (i, k) -> struct(terms[i] AS term, "
        "CAST(coalesce(get(starts, k + 1), size(terms)) - i AS bigint) AS count)))"))
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return counts.join(vocab, "term").select(key, "term", "term_index", "count")


def stem_vocabulary(clean_tokens: DataFrame, tokens_col: str = "clean_tokens") -> DataFrame:
    """Each distinct lower-cased token, its Porter stem and its document frequency.

    Tokens are made distinct per row and counted before stemming, so the
    Python stemmer runs once per distinct token, not once per occurrence.
    """
    distinct = F.array_distinct(F.transform(F.col(tokens_col), lambda t: F.lower(t)))
    counts = clean_tokens.select(F.explode(distinct).alias("token")).groupBy("token").agg(
        F.count(F.lit(1)).alias("doc_count"))
    return counts.select("token", porter.stem_words("token").alias("stem"), "doc_count")


def word2vec(input_col: str = "words", output_col: str = "features", size: int = 200,
             seed: int = 42, num_partitions: int = WORD2VEC_PARTITIONS) -> Word2Vec:
    """Skip-gram word vectors: window 5, min count 5, one pass, step 0.025."""
    return Word2Vec(vectorSize=size, windowSize=5, minCount=MIN_WORD_COUNT, maxIter=1,
                    stepSize=0.025, seed=seed, inputCol=input_col, outputCol=output_col,
                    numPartitions=num_partitions)


def embed_words(tokens: DataFrame, key: str = "sample_id", tokens_col: str = "words",
                size: int = 200, seed: int = 42, num_partitions: int = WORD2VEC_PARTITIONS) -> DataFrame:
    """Fit word vectors on the token lists and average them per row (unknown tokens add zeros)."""
    model = word2vec(tokens_col, "vector", size, seed, num_partitions).fit(tokens)
    return model.transform(tokens).select(key, vector_to_array("vector").alias("vector"))
