import pytest
from pyspark.sql import functions as F

from moodstream.llm.mixing import FADE_STEADY_GROW, assign_positions, integrate, mixed_sizes, training_sequence
from tests.llm.rows import ODD_TEXTS, documents, prose


def fair_targets(sizes, weights, budget):
    """Repeat sharing by weight until no source is above twice its size."""
    left, open_, target = budget * sum(sizes.values()), set(sizes), {}
    while open_:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total >= 2 * sizes[s]}
        if not full:
            return target | {s: left * weights[s] / total for s in open_}
        for s in full:
            target[s] = 2 * sizes[s]
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    # Source a holds most rows; one group has no source.
    rows = [(i, prose(i, 20 + i % 50), "a" if i % 3 else [None, "b", "c", "é"][i // 3 % 4]) for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_are_met(docs):
    rows = mixed_sizes(docs).collect()
    assert len(rows) == 900
    sizes, taken, target = {}, {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    order = sorted((s for s in sizes if s), key=str) + [None]
    want = fair_targets(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5)
    for s in sizes:
        assert target[s] == pytest.approx(want[s])
        assert abs(taken[s] - target[s]) <= 70


def test_reruns_agree_and_ignore_partitioning(docs):
    one, two = mixed_sizes(docs), mixed_sizes(docs.repartition(7))
    assert sorted(map(str, one.collect())) == sorted(map(str, two.collect()))


def test_schedule_shapes_the_training_order(docs):
    rows = training_sequence(docs).withColumn("size", F.size(F.split("text", r"\s+"))).collect()
    times = [r.position for r in rows]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1
    # Source a fades from weight 4 to 2: seven twelfths of its words fall into the first half.
    early = sum(r["size"] for r in rows if r.source == "a" and r.position < 0.5)
    assert early / sum(r["size"] for r in rows if r.source == "a") == pytest.approx(7 / 12, abs=0.02)


def test_schedules_are_checked():
    assert [integrate(s)[0] for s in FADE_STEADY_GROW] == [3, 1, 2]
    for bad in [((0, 1), (0, 1)), ((0, 0), (1, 0)), ((0, 1), (0.5, 1)), ((0, -1), (1, 2))]:
        with pytest.raises(ValueError):
            integrate(bad)


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    out = assign_positions(docs.union(docs))
    assert out.count() == 2 * len(ODD_TEXTS)
    assert all(r.taken <= 2 * r["size"] for r in out.collect())
    assert assign_positions(docs.limit(0)).count() == 0
    assert all(r.taken == 0 for r in assign_positions(documents(spark, [None, ""])).collect())


def test_columns_named_like_its_own_stay(spark):
    docs = documents(spark, [prose(i, 30) for i in range(9)]).selectExpr("*", "'r' AS rank", "'b' AS _bucket")
    rows = assign_positions(docs).collect()
    assert len(rows) == 9 and {(r.rank, r._bucket) for r in rows} == {("r", "b")}
