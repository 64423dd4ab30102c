"""Saved searches, authors as they were, capacity and model comparison."""

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from moodstream.operators import evaluation, ingest
from moodstream.operators.training import load_published_model
from moodstream.plans import ingest as ingest_jobs
from moodstream.plans import models, progress
from tests.conftest import assert_same_rows


def test_each_saved_search_returns_what_it_would_alone(spark, small):
    posts = spark.read.parquet(f"{small}/raw_posts.parquet")
    searches = [("plain", ["zephyr", "motors"]), ("case", ["ZEPHYR", "Motors", "zephyr"]), ("one", ["the"]), ("none", ["zephyr", "nosuchword"]),
                ("parts", ["zeph-yr"]), ("empty", []), ("blank", ["zephyr", ""])]
    got = ingest.match_searches(posts, spark.createDataFrame(searches, "search string, terms array<string>"))
    found = Counter((r.search, r.post_id, r.fetched_at) for r in got.collect())
    want = Counter((name, r.post_id, r.fetched_at) for name, terms in searches[:4]
                   for r in ingest.search_posts(posts, terms, "en").collect())
    assert found == want and any(name == "plain" for name, *_ in found)


def nodes_of(plan):
    yield plan
    for k in range(plan.children().size()):
        yield from nodes_of(plan.children().apply(k))


def test_saved_searches_do_not_repeat_a_text_for_each_of_its_words(spark, small):
    posts = spark.read.parquet(f"{small}/raw_posts.parquet")
    found = ingest.match_searches(posts, spark.createDataFrame([("a", ["zephyr"])], "search string, terms array<string>"))
    exploded = [n.output().mkString(" ") for n in nodes_of(found._jdf.queryExecution().optimizedPlan()) if n.nodeName() == "Generate"]
    assert exploded and not any("text#" in columns for columns in exploded)


def test_authors_are_those_of_the_time_of_the_search(spark, small):
    assert_same_rows(ingest_jobs.authors_at_fetch(spark, small), small, ingest_jobs.AUTHORS_AT_FETCH_SQL)


def test_capacity_is_the_least_squares_fit(spark, small):
    assert_same_rows(progress.stream_capacity(spark, small).select("query_name", "workers", "n_batches", *[
        F.round(c, 6).alias(c) for c in ("fixed_ms", "ms_per_row")]), small,
        f"SELECT query_name, workers, n_batches, round(fixed_ms, 6), round(ms_per_row, 6) FROM ({progress.STREAM_CAPACITY_SQL})")


def test_intervals_equal_plain_resampling(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 3, 400)
    first, second = (np.where(rng.random(400) < right, label, rng.integers(0, 3, 400)) for right in (0.7, 0.5))

    def f1(picked):
        out = []
        for predicted in (first[picked], second[picked]):
            truth = label[picked]
            out.append(sum((truth == c).sum() * 2 * ((truth == c) & (predicted == c)).sum() / max(1, (truth == c).sum() + (predicted == c).sum())
                           for c in range(3)) / len(truth))
        return [*out, out[0] - out[1]]

    frame = spark.createDataFrame(list(zip(label.tolist(), first.astype(float).tolist(), second.astype(float).tolist())),
                                  "label int, a double, b double")
    got = evaluation.f1_intervals(frame, "label", {"a": "a", "b": "b"})
    assert got == evaluation.f1_intervals(frame.repartition(3), "label", {"a": "a", "b": "b"})
    low, high = np.percentile([f1(rng.integers(0, 400, 400)) for _ in range(3000)], [2.5, 97.5], axis=0)
    for k, (_, value, below, above) in enumerate(got):
        assert abs(value - f1(np.arange(400))[k]) < 1e-12
        assert max(abs(below - low[k]), abs(above - high[k])) < 0.1 * (high[k] - low[k])


def test_better_model_is_published(spark, small):
    rows = models.select_serving_model(spark, small)
    f1 = {name: evaluation.weighted_f1(rows, "label", f"{name}_prediction").head().f1 for name in ("bow", "embedding")}
    served = {r.served for r in rows.select("served").distinct().collect()}
    assert served == {"bow" if f1["bow"] >= f1["embedding"] else "embedding"}
    _, test = models.training_rows(spark, small)
    assert rows.select("sample_id").exceptAll(test.select("sample_id")).count() == 0 and rows.count() == test.count()
    model = load_published_model(models.model_path(spark, small, "serving"), spark)
    again = model.transform(test).select("sample_id", "prediction").join(rows, "sample_id")
    assert again.where(F.col("prediction") != F.col(f"{served.pop()}_prediction")).count() == 0


def test_switching_the_model_never_leaves_a_reader_with_half_of_one(spark, small, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import PipelineModel

    from moodstream.operators.training import publish_model
    model, folder = PipelineModel(stages=models.bow_model(spark, small)[0].stages[:2]), str(tmp_path / "serving")
    publish_model(model, folder, spark)
    with ThreadPoolExecutor(1) as pool:
        writing = pool.submit(lambda: [publish_model(model, folder, spark) for _ in range(4)])
        loaded = 0
        while not writing.done() or not loaded:
            assert len(load_published_model(folder, spark).stages) == 2
            loaded += 1
        assert len(set(writing.result())) == 4


def test_negative_terms(spark, small):
    rows = models.negative_terms(spark, small).collect()
    assert rows and all(1 <= r.posts and 0 <= r.negative_posts <= r.posts and r.negative_share == r.negative_posts / r.posts for r in rows)
    posts = spark.read.parquet(f"{small}/raw_posts.parquet")
    newest = posts.groupBy("post_id").agg(F.max("fetched_at").alias("fetched_at"))
    _, path = models.bow_model(spark, small)
    scored = models.ops.load_model(path).transform(models.corpus_ops.with_clean_text(posts.join(newest, ["post_id", "fetched_at"]).dropDuplicates(["post_id"])))
    want, negative = Counter(), Counter()
    for r in scored.select("token_features", "prediction").collect():
        want.update(set(r.token_features))
        negative.update(set(r.token_features) if r.prediction == 2.0 else ())
    assert {r.stem: (r.posts, r.negative_posts) for r in rows} == {s: (n, negative[s]) for s, n in want.items()}
