"""Fitting, tuning, scoring and saving the two sentiment classifiers.

Both models end in three-class logistic regression (L2, intercept,
standardized features) from MLlib.  Text features of the training rows are
computed once and checkpointed, so the vocabulary pass, the solver's many
passes and every grid point reuse them instead of re-running the stemmer.
"""

from __future__ import annotations

import itertools
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.operators import evaluation, features
from moodstream.operators.corpus import train_test, valid_labels
from moodstream.session import work_path
from moodstream.sources.pointers import read_pointer, write_pointer

BOW_PARAMS = {"regParam": 0.008, "tol": 0.001, "maxIter": 1000}
EMBEDDING_PARAMS = {"regParam": 0.00008, "tol": 0.0004, "maxIter": 10000}

# The tuning grid over the classifier's settings.
GRID_REG_PARAM = [0.008, 0.0008, 0.00008]
GRID_MAX_ITER = [1000, 5000, 10000]
GRID_TOL = [0.001, 0.0004]
GRID_THRESHOLD = [0.4, 0.5, 0.6]


# Session setting for Word2Vec training parallelism. MLlib trains one model per
# partition and merges them, so more partitions trade a little fidelity for speed.
WORD2VEC_PARTITIONS_CONF = "moodstream.word2vec.numPartitions"
# Unless that is set, there are more partitions once each would get more posts than this.
POSTS_PER_WORD2VEC_PARTITION = 250_000


def word2vec_partitions(tokens: DataFrame) -> int:
    """Number of tasks that train word vectors on ``tokens``; it grows with the posts, so that no task's work does."""
    chosen = tokens.sparkSession.conf.get(WORD2VEC_PARTITIONS_CONF, None)
    return int(chosen) if chosen else max(features.WORD2VEC_PARTITIONS, -(-tokens.count() // POSTS_PER_WORD2VEC_PARTITION))


def logistic_regression(params: dict, features_col: str = "features",
                        label_col: str = "label") -> LogisticRegression:
    return LogisticRegression(featuresCol=features_col, labelCol=label_col, family="multinomial",
                              elasticNetParam=0.0, fitIntercept=True, standardization=True,
                              **params)


def labeled(corpus: DataFrame) -> DataFrame:
    """Attach the double ``label`` MLlib expects."""
    return corpus.withColumn("label", F.col("polarity").cast("double"))


def stable(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table in the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing, say, the stemmer), computes ``df`` exactly once (an eager
    checkpoint of an unpersisted plan would run it twice), and gives the
    optimizer the table's real size.
    """
    spark = df.sparkSession
    path = work_path(spark, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@dataclass
class BowFeatures:
    """Featurized training rows and the fitted vocabulary of the bag-of-words model."""
    rows: DataFrame
    vocabulary: DataFrame
    vocab: list[str]

    def stages(self) -> list:
        return features.bow_text_stages() + [features.count_vectorizer(self.vocab)]


def bow_features(train: DataFrame, vocab_size: int = features.VOCAB_SIZE,
                 min_doc_count: int = features.MIN_DOC_COUNT) -> BowFeatures:
    """The vocabulary of all given rows, and count vectors of those with a valid label."""
    stems = stable(features.apply_stages(labeled(train), features.bow_text_stages())
                   .select("sample_id", "label", "token_features"))
    vocabulary = features.build_vocabulary(stems, vocab_size=vocab_size,
                                           min_doc_count=min_doc_count)
    vocab = features.vocabulary_list(vocabulary)
    rows = stable(features.count_vectorizer(vocab).transform(valid_labels(stems, "label"))
                  .select("sample_id", "label", "features"))
    return BowFeatures(rows, vocabulary, vocab)


def fit_bow_model(train: DataFrame, params: dict | None = None) -> PipelineModel:
    """Bag-of-words pipeline fitted on ``train`` (vocabulary from these rows only)."""
    feats = bow_features(train)
    lr_model = logistic_regression(params or BOW_PARAMS).fit(feats.rows)
    return PipelineModel(stages=feats.stages() + [lr_model])


def fit_embedding_model(train: DataFrame, params: dict | None = None,
                        seed: int = 42) -> PipelineModel:
    """Word-vector pipeline fitted on ``train``."""
    tokens = stable(features.apply_stages(labeled(train), features.embedding_token_stages())
                    .select("sample_id", "label", "words"))
    w2v = features.word2vec("words", "features", seed=seed,
                            num_partitions=word2vec_partitions(tokens)).fit(tokens)
    vectors = stable(w2v.transform(tokens).select("sample_id", "label", "features"))
    lr_model = logistic_regression(params or EMBEDDING_PARAMS).fit(vectors)
    return PipelineModel(stages=features.embedding_token_stages() + [w2v, lr_model])


def score(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Class probabilities and the top class (ties to the lower class)."""
    out = model.transform(df)
    probs = vector_to_array("probability")
    return out.select(*keep, "prediction",
                      probs[0].alias("p_neutral"), probs[1].alias("p_positive"),
                      probs[2].alias("p_negative"))


def holdout_report(model: PipelineModel, test: DataFrame) -> DataFrame:
    pairs = model.transform(labeled(test)).select("label", "prediction")
    return evaluation.classification_report(pairs)


def save_model(model: PipelineModel, path: str) -> str:
    """Save a fitted pipeline, replacing an earlier model saved at ``path``.

    The jobs pass their own model folders under the shared folder, so only
    a model this library saved there is ever replaced.
    """
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def publish_model(model: PipelineModel, folder: str, spark) -> str:
    """Save a model as a new version in ``folder`` and make it the current one, in one step.

    Earlier versions stay, so whoever is loading one can finish, and going back is a switch of the pointer.
    """
    version = f"{folder}/{uuid.uuid4().hex}"
    model.write().save(version)
    write_pointer(spark, f"{folder}/current", version)
    return version


def load_published_model(folder: str, spark) -> PipelineModel:
    """The current model of a folder that ``publish_model`` keeps."""
    version = read_pointer(spark, f"{folder}/current")
    if version is None:
        raise FileNotFoundError(f"no model has been published in {folder}")
    return load_model(version)


def coefficients(model, vocab: list[str], spark) -> DataFrame:
    """(class, term, coefficient) for every class and term, plus '(intercept)' rows."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for k in range(matrix.shape[0]):
        rows.extend((k, term, float(matrix[k, j])) for j, term in enumerate(vocab))
        rows.append((k, "(intercept)", float(intercepts[k])))
    return spark.createDataFrame(rows, "class int, term string, coefficient double")


def tune(rows: DataFrame, seed: int = 42, train_ratio: float = 0.8, parallelism: int = 4,
         key: str = "sample_id"):
    """Fit every grid point on part of ``rows`` and score weighted F1 on the rest.

    ``threshold`` only applies to two-class models, so points that differ in
    it alone share one fit; the grid's rows still list every threshold.
    The solver is deterministic, so once a fit converges before its
    ``maxIter``, the points with the same ``regParam`` and ``tol`` and a
    larger ``maxIter`` reuse it.  Groups run ``parallelism`` at a time,
    each fit a distributed job.  Each holds its own copy of the rows in memory, so
    they run one after the other once a single fit has several tasks for each core.
    Returns (results DataFrame, best fitted classifier, its parameters).
    """
    fit_part, valid_part = train_test(rows, train_ratio, seed, key, salt="validation:")
    fit_part, valid_part = stable(fit_part), stable(valid_part)

    def run_group(reg_tol):
        reg, tol = reg_tol
        out, reused = [], None
        for max_iter in sorted(GRID_MAX_ITER):
            point = {"regParam": reg, "maxIter": max_iter, "tol": tol}
            if reused is None:
                lr_model = logistic_regression(point).fit(fit_part)
                pairs = lr_model.transform(valid_part).select("label", "prediction")
                f1 = evaluation.weighted_f1(pairs).first()["f1"]
                if lr_model.summary.totalIterations < max_iter:
                    reused = (lr_model, f1)
            else:
                lr_model, f1 = reused
            out.append((point, lr_model, f1))
        return out

    if fit_part.rdd.getNumPartitions() > 2 * rows.sparkSession.sparkContext.defaultParallelism:
        parallelism = 1
    groups = list(itertools.product(GRID_REG_PARAM, GRID_TOL))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = [r for group in pool.map(run_group, groups) for r in group]
    best = max(results, key=lambda r: r[2])
    rows_out = [(p["regParam"], p["maxIter"], p["tol"], th, float(f1))
                for p, _, f1 in results for th in GRID_THRESHOLD]
    table = rows.sparkSession.createDataFrame(
        rows_out, "reg_param double, max_iter int, tol double, threshold double, f1 double")
    return table, best[1], best[0]
