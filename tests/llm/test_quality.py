import numpy as np

from moodstream.llm.quality import fit, fit_quality_model, score_quality
from tests.llm.rows import ODD_TEXTS, documents, prose


def texts_and_labels(n):
    """Good prose, and made-up junk: shouted, decorated or cut into table cells."""
    junk = [lambda t: " ".join(w + "$$$" for w in t.split()), lambda t: t.upper().replace(" ", "!! "),
            lambda t: " | ".join(t.split())]
    return [(junk[i % 3](prose(i, 40 + i)) if i % 4 == 0 else prose(i, 40 + i), int(i % 4 != 0)) for i in range(n)]


def test_held_out_accuracy(spark):
    rows = texts_and_labels(240)
    docs = documents(spark, [t for t, _ in rows])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(rows) if i % 2] + [(1, None), (3, 7)]
                                   + [(i, y) for i, (_, y) in enumerate(rows) if i % 8 == 0],
                                   "doc_id long, quality int")
    model = fit_quality_model(docs, labels)
    got = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    held_out = [i for i in range(240) if i % 2 == 0 and i % 8]
    assert all((got[i] >= 0.5) == bool(rows[i][1]) for i in held_out)


def test_coordinate_descent_reaches_the_optimum():
    rng = np.random.default_rng(1)
    rows = [np.unique(rng.integers(50 * y, 60 + 40 * y, 12)) for y in (0, 1) for _ in range(40)]
    labels = np.repeat([0, 1], 40)
    few, many = fit(rows, labels, epochs=60), fit(rows, labels, epochs=120)
    assert np.abs(few.weights - many.weights).max() < 1e-3
    assert sum((many.score(r) >= 0.5) == y for r, y in zip(rows, labels)) == 80


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS).withColumnRenamed("size", "score")
    labels = spark.createDataFrame([(0, 1), (9, 0), (13, 1)], "doc_id long, quality int")
    out = score_quality(docs.union(docs), fit_quality_model(docs, labels))
    assert out.count() == 2 * len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in out.collect())
    none = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, none).collect()} == {0.5}
    assert score_quality(docs.limit(0), none).count() == 0
