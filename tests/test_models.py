"""Training laws: hold-out report sanity, better than the majority class, saved model reloads."""

import os
import subprocess
import sys
import textwrap

import pytest
from pyspark.sql import functions as F

from moodstream.operators import corpus as corpus_ops
from moodstream.operators import training
from moodstream.plans import models


def test_bow_holdout_report_laws(spark, small):
    report = {r["class"]: r for r in models.train_bow_model(spark, small).collect()}
    train, test = models.training_rows(spark, small)
    n_test = test.count()
    assert sum(report[c]["support"] for c in "012") == n_test == report["accuracy"]["support"]
    majority = train.groupBy("polarity").count().orderBy(F.desc("count")).first()["polarity"]
    share = test.where(F.col("polarity") == majority).count() / n_test
    assert report["weighted avg"]["f1"] > share ** 2


def test_split_is_disjoint_complete_and_balanced(spark, small):
    rows = corpus_ops.valid_labels(models.complete_corpus(spark, small))
    train, test = models.training_rows(spark, small)
    n, n_test = rows.count(), test.count()
    assert train.count() + n_test == n
    assert train.join(test, "sample_id").count() == 0
    assert abs(n_test - 0.15 * n) <= 3 * (0.1275 * n) ** 0.5 + 1
    again = corpus_ops.train_test(rows.repartition(7), 0.85, 42)[1]
    assert sorted(r[0] for r in again.select("sample_id").collect()) == \
        sorted(r[0] for r in test.select("sample_id").collect())


def test_tuning_grid_rows(spark, small):
    table = models.tune_bow_model(spark, small)
    rows = table.collect()
    assert len(rows) == 54 and all(0.0 <= r["f1"] <= 1.0 for r in rows)
    by_point = {}
    for r in rows:
        by_point.setdefault((r["reg_param"], r["max_iter"], r["tol"]), set()).add(round(r["f1"], 6))
    assert all(len(v) == 1 for v in by_point.values())


def test_saved_model_scores_the_same_in_a_new_process(spark, small, tmp_path):
    model, path = models.bow_model(spark, small)
    rows = models.complete_corpus(spark, small)
    here = model.transform(rows).select("sample_id", "prediction", "probability").toPandas()
    here_file = tmp_path / "here.parquet"
    here.assign(probability=here["probability"].map(lambda v: list(v.toArray()))).to_parquet(here_file)
    script = textwrap.dedent(f"""
        import pandas as pd
        from pyspark.ml import PipelineModel
        from moodstream.session import build_session
        from moodstream.plans.models import complete_corpus
        spark = build_session("local[2]", 2, extra={{"spark.checkpoint.dir": "{tmp_path}/ck"}})
        m = PipelineModel.load("{path}")
        there = m.transform(complete_corpus(spark, "{small}")).select("sample_id", "prediction",
                                                                       "probability").toPandas()
        here = pd.read_parquet("{here_file}").set_index("sample_id")
        there = there.set_index("sample_id").loc[here.index]
        assert (there["prediction"] == here["prediction"]).all()
        diff = max(max(abs(a - b) for a, b in zip(x.toArray(), y))
                   for x, y in zip(there["probability"], here["probability"]))
        assert diff < 1e-12, diff
        print("SAME")
    """)
    env = dict(os.environ, PYTHONPATH=os.getcwd())
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=600)
    assert "SAME" in out.stdout, out.stderr[-2000:]


def test_fit_classifier_is_the_penalized_optimum(spark, small):
    """The returned coefficients zero the gradient of the stated objective (checked in numpy)."""
    import numpy as np
    from collections import Counter

    from moodstream.operators import features as feature_ops

    coef = models.fit_classifier(spark, small).collect()
    rows = corpus_ops.valid_labels(models.complete_corpus(spark, small))
    stems = feature_ops.finish_tokens(rows).select("sample_id", "polarity", "token_features").collect()
    vocab = sorted({r["term"] for r in coef if r["term"] != "(intercept)"})
    index = {t: j for j, t in enumerate(vocab)}
    x = np.zeros((len(stems), len(vocab)))
    y = np.array([r["polarity"] for r in stems])
    for i, r in enumerate(stems):
        for t, n in Counter(r["token_features"]).items():
            if t in index:
                x[i, index[t]] = n
    w = np.zeros((3, len(vocab)))
    b = np.zeros(3)
    for r in coef:
        if r["term"] == "(intercept)":
            b[r["class"]] = r["coefficient"]
        else:
            w[r["class"], index[r["term"]]] = r["coefficient"]
    sigma = x.std(axis=0, ddof=1)
    logits = x @ w.T + b
    p = np.exp(logits - logits.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(3)[y]
    grad_w = (p - onehot).T @ x / len(y) + 0.008 * w * sigma ** 2
    grad_b = (p - onehot).mean(axis=0)
    assert np.all(w[:, sigma == 0] == 0)
    assert abs(b.sum()) < 1e-6
    assert np.abs(grad_w[:, sigma > 0] / sigma[sigma > 0]).max() < 1e-3
    assert np.abs(grad_b).max() < 1e-4


def test_training_quarantines_invalid_labels(spark, data_root):
    odd = f"{data_root}/odd"
    models.train_bow_model(spark, odd)
    stored = spark.read.parquet(models.model_path(spark, odd, "bow") + "_quarantine")
    assert stored.count() > 0 and stored.where("polarity IN (0, 1, 2)").count() == 0


def test_reused_grid_points_equal_fresh_fits(spark, small):
    from moodstream.operators import evaluation
    from moodstream.operators import training as ops
    from moodstream.operators.corpus import train_test

    train, _ = models.training_rows(spark, small)
    feats = ops.bow_features(train)
    table, _, _ = ops.tune(feats.rows, 42)
    fit_part, valid_part = train_test(feats.rows, 0.8, 42, "sample_id", salt="validation:")
    point = {"regParam": 0.008, "maxIter": 10000, "tol": 0.001}
    fresh = ops.logistic_regression(point).fit(fit_part)
    f1 = evaluation.weighted_f1(fresh.transform(valid_part).select("label", "prediction")).first()["f1"]
    listed = table.where("reg_param = 0.008 AND max_iter = 10000 AND tol = 0.001").first()["f1"]
    assert abs(listed - f1) < 1e-9


def test_saved_model_is_loaded_not_trained_again(spark, small, monkeypatch):
    _, path = models.bow_model(spark, small)
    monkeypatch.setattr(models, "_FITTED", {})
    monkeypatch.setattr(models, "train_bow_model", lambda *a: pytest.fail("trained again"))
    assert models.bow_model(spark, small)[0].stages


def test_word_vector_model_beats_the_majority_class(spark, small):
    report = {r["class"]: r for r in models.train_embedding_model(spark, small).collect()}
    shares = [r["support"] for c, r in report.items() if c in ("0", "1", "2")]
    share = max(shares) / sum(shares)
    assert report["weighted avg"]["f1"] > 2 * share ** 2 / (1 + share)


def test_vocabulary_counts_rows_with_invalid_labels(spark):
    from moodstream.operators import training

    # Made-up posts: the fifth use of the word has a label outside the classes.
    rows = spark.createDataFrame([(i, "zebra", 4 if i == 4 else i % 3) for i in range(5)],
                                 "sample_id bigint, text string, polarity int")
    feats = training.bow_features(rows)
    assert len(feats.vocab) == 1 and feats.rows.count() == 4


def test_word_vector_tasks_grow_with_the_posts(spark, monkeypatch):
    monkeypatch.setattr(training, "POSTS_PER_WORD2VEC_PARTITION", 100)
    assert [training.word2vec_partitions(spark.range(n)) for n in (0, 400, 401, 1000)] == [4, 4, 5, 10]
