"""Training, tuning and scoring jobs for the two sentiment classifiers.

Models are saved under the shared folder, one set per tables folder; the
bag-of-words model saved by ``train_bow_model`` is the one scoring jobs and
the streaming consumer load.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.operators import corpus as corpus_ops

from moodstream.operators import evaluation
from moodstream.operators import features as feature_ops
from moodstream.operators import scores
from moodstream.operators import training as ops
from moodstream.plans.corpus import complete_corpus
from moodstream.session import dataset_key, run_path, work_path
from moodstream.sources.tables import read_table

SEED = 42
TRAIN_RATIO = 0.85

# Models fitted by this process, by save path, so later jobs reuse them.
_FITTED: dict[str, PipelineModel] = {}


def model_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    return work_path(spark, dataset_key(tables_dir), "models", name)


def training_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """Complete rows with a valid label, split 85/15 by key; labels outside 0..2 never enter."""
    rows = corpus_ops.valid_labels(complete_corpus(spark, tables_dir))
    return corpus_ops.train_test(rows, TRAIN_RATIO, SEED)


def quarantine_labels(spark: SparkSession, tables_dir: str, model_dir: str) -> None:
    """Write the complete rows whose label is outside the three classes beside the model."""
    corpus_ops.invalid_labels(complete_corpus(spark, tables_dir)) \
        .write.mode("overwrite").parquet(model_dir + "_quarantine")


def _record_f1(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    """Write the hold-out report beside the model and return it read back."""
    report.write.mode("overwrite").parquet(path + "_holdout_report")
    return spark.read.parquet(path + "_holdout_report")


def train_bow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, split, fit the bag-of-words model on the training part, save it, report the hold-out."""
    train, test = training_rows(spark, tables_dir)
    quarantine_labels(spark, tables_dir, model_path(spark, tables_dir, "bow"))
    model = ops.fit_bow_model(train, ops.BOW_PARAMS)
    path = ops.save_model(model, model_path(spark, tables_dir, "bow"))
    _FITTED[path] = model
    return _record_f1(spark, ops.holdout_report(model, test), path)


def train_embedding_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, split, fit the word-vector model on the training part, save it, report the hold-out."""
    train, test = training_rows(spark, tables_dir)
    quarantine_labels(spark, tables_dir, model_path(spark, tables_dir, "embedding"))
    model = ops.fit_embedding_model(train, ops.EMBEDDING_PARAMS, SEED)
    path = ops.save_model(model, model_path(spark, tables_dir, "embedding"))
    _FITTED[path] = model
    return _record_f1(spark, ops.holdout_report(model, test), path)


def bow_model(spark: SparkSession, tables_dir: str) -> tuple[PipelineModel, str]:
    """The saved bag-of-words model of this tables folder; trained first if none is saved."""
    path = model_path(spark, tables_dir, "bow")
    if path not in _FITTED:
        saved = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/stages")
        if saved.getFileSystem(spark._jsc.hadoopConfiguration()).exists(saved):
            _FITTED[path] = ops.load_model(path)
        else:
            train_bow_model(spark, tables_dir)
    return _FITTED[path], path


def score_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fetched post scored by the saved model (cleaned; NULL text scored as empty)."""
    _, path = bow_model(spark, tables_dir)
    model = ops.load_model(path)
    posts = corpus_ops.with_clean_text(read_table(spark, tables_dir, "raw_posts")
                                       .select("post_id", "fetched_at", "text"))
    return ops.score(model, posts, ["post_id", "fetched_at"])


def reload_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the corpus with the fitted model and with its saved copy loaded in a new session."""
    fitted, path = bow_model(spark, tables_dir)
    ops.save_model(fitted, path)
    saved_scores = run_path(spark, tables_dir, "reload_scores")
    ops.score(fitted, complete_corpus(spark, tables_dir), ["sample_id"]).write.parquet(saved_scores)

    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(path)
    again = ops.score(loaded, complete_corpus(other, tables_dir), ["sample_id"])
    before = other.read.parquet(saved_scores)
    return before.select("sample_id", F.col("prediction").alias("prediction_saved")).join(
        again.select("sample_id", F.col("prediction").alias("prediction_loaded")), "sample_id")


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic-regression coefficients on bag-of-words counts of the whole valid corpus.

    The vocabulary also counts the complete rows whose label is invalid.
    """
    feats = ops.bow_features(complete_corpus(spark, tables_dir))
    params = {"regParam": ops.BOW_PARAMS["regParam"], "tol": 1e-9, "maxIter": 2000}
    lr_model = ops.logistic_regression(params).fit(feats.rows)
    return ops.coefficients(lr_model, feats.vocab, spark)


def tune_bow_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-search the bag-of-words classifier; save the best point's pipeline."""
    train, _ = training_rows(spark, tables_dir)
    feats = ops.bow_features(train)
    table, best_lr, _ = ops.tune(feats.rows, SEED)
    best = PipelineModel(stages=feats.stages() + [best_lr])
    ops.save_model(best, model_path(spark, tables_dir, "bow_tuned"))
    return table


def tune_embedding_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid-search the word-vector classifier; save the best point's pipeline."""
    train, _ = training_rows(spark, tables_dir)
    tokens = ops.stable(feature_ops.apply_stages(ops.labeled(train), feature_ops.embedding_token_stages())
                        .select("sample_id", "label", "words"))
    w2v = feature_ops.word2vec("words", "features", seed=SEED,
                               num_partitions=ops.word2vec_partitions(tokens)).fit(tokens)
    # Tuning writes both parts of its rows, so the vectors, many times larger than the tokens, are written only there.
    table, best_lr, _ = ops.tune(w2v.transform(tokens).select("sample_id", "label", "features"), SEED)
    best = PipelineModel(stages=feature_ops.embedding_token_stages() + [w2v, best_lr])
    ops.save_model(best, model_path(spark, tables_dir, "embedding_tuned"))
    return table


def post_sentiment_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What share of fetched posts is positive, negative and neutral, by the saved model."""
    return scores.sentiment_shares(scores.sentiment_summary(score_posts(spark, tables_dir)))


def holdout_predictions(bow: PipelineModel, embedding: PipelineModel, test: DataFrame) -> DataFrame:
    """``sample_id``, ``label`` and the class that each classifier predicts, for every row of ``test``."""
    first = bow.transform(test).select("sample_id", "text", F.col("polarity").alias("label"), F.col("prediction").alias("bow_prediction"))
    return embedding.transform(first).select("sample_id", "label", "bow_prediction", F.col("prediction").alias("embedding_prediction"))


def select_serving_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit both classifiers on the training rows and publish the one that does better on the hold-out rows."""
    train, test = training_rows(spark, tables_dir)
    fitted = {"bow": ops.fit_bow_model(train, ops.BOW_PARAMS), "embedding": ops.fit_embedding_model(train, ops.EMBEDDING_PARAMS, SEED)}
    compared = ops.stable(holdout_predictions(fitted["bow"], fitted["embedding"], test))
    f1 = {name: evaluation.weighted_f1(compared, "label", f"{name}_prediction").head().f1 for name in fitted}
    served = max(fitted, key=f1.get)
    folder = model_path(spark, tables_dir, "serving")
    version = ops.publish_model(fitted[served], folder, spark)
    spark.createDataFrame([(version, name, value, name == served) for name, value in f1.items()],
                          "version string, classifier string, f1 double, served boolean").write.mode("append").parquet(folder + "_f1")
    return compared.withColumn("served", F.lit(served))


def model_f1_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of both classifiers and their difference, with the range that chance allows."""
    compared = select_serving_model(spark, tables_dir)
    rows = evaluation.f1_intervals(compared, "label", {"bow": "bow_prediction", "embedding": "embedding_prediction"})
    return spark.createDataFrame(rows, "model string, f1 double, low double, high double")


def negative_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word stem, how many posts use it and what share of them is negative; each post counts once."""
    _, path = bow_model(spark, tables_dir)
    posts = read_table(spark, tables_dir, "raw_posts").groupBy("post_id").agg(F.max_by("text", "fetched_at").alias("text"))
    scored = ops.load_model(path).transform(corpus_ops.with_clean_text(posts))
    stems = scored.select(F.explode(F.array_distinct("token_features")).alias("stem"), (F.col("prediction") == 2.0).alias("negative"))
    counts = stems.groupBy("stem").agg(F.count(F.lit(1)).alias("posts"), F.count_if("negative").alias("negative_posts"))
    return counts.withColumn("negative_share", F.col("negative_posts") / F.col("posts"))
