import random

import numpy as np

from moodstream.llm import linking, minmax
from tests.llm.rows import ODD_TEXTS, documents, prose
from tests.llm.test_similar import WORD, edited, smallest_reachable


def shingle_set(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def test_same_groups_as_all_pairs(spark):
    # Clusters of copies with up to six edits in 90 words, around the limit of 0.85, and many copies of one text.
    texts = [edited(prose(i // 12, 90), i % 12 // 2, i) for i in range(96)]
    texts += [edited(prose(500, 60), i % 4, i) for i in range(150)] + [prose(501, 50)] * 40
    texts += ODD_TEXTS + [prose(0, 90).upper(), "A B", "a b"]
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i, s in enumerate(sets) for j in range(i) if s and sets[j]
             and 100 * len(s & sets[j]) >= 85 * len(s | sets[j])]
    want = smallest_reachable(len(texts), links)
    got = {r.doc_id: tuple(r)[1:] for r in minmax.link_copies(documents(spark, texts).repartition(5)).collect()}
    assert got == {i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_repeated_null_and_no_rows(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (2, "A b c d"), (None, "a b c d"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in minmax.link_copies(docs).collect()), key=str)
    assert got == sorted([(4, 2, 2, False)] * 2 + [(2, 2, 2, True), (None, 2, 2, False), (None, 0, None, True), (7, 0, 7, True)], key=str)
    assert minmax.link_copies(docs.limit(0)).count() == 0


def test_values_agree_as_often_as_sets_are_alike():
    rng = np.random.default_rng(1)
    agree = []
    for _ in range(200):
        values = rng.integers(0, 1 << 64, 230, np.uint64)
        agree.append((minmax.signature(values[:200]) == minmax.signature(values[30:])).mean())
    assert abs(np.mean(agree) - 170 / 230) < 0.02


def test_links_of_large_buckets(spark):
    # All sets meet in one bucket: two families, many sets just under the limit, and chains through shared changes.
    rng = random.Random(2)
    sets = {}
    for i in range(120):
        base = range(60) if i % 3 else range(40, 110)
        gone = rng.sample(base, rng.randrange(9))
        sets[i] = list({*base} - {*gone} | {200 + rng.randrange(60) for _ in range(rng.randrange(16))})
    table = spark.createDataFrame([(i, len(s), s) for i, s in sets.items()], "node long, n int, found array<long>")
    exact = [(i, j) for i in sets for j in range(i) if 100 * len({*sets[i]} & {*sets[j]}) >= 80 * len({*sets[i]} | {*sets[j]})]
    want = smallest_reachable(120, exact)
    got = linking.link_buckets(table.selectExpr("1L AS key", "node", "n"), table.selectExpr("node", "node AS component"),
                               80, lambda wanted: table.join(wanted, "node"))
    assert {r.node: r.component for r in got.collect()} == want
    assert 20 < len(set(want.values())) < 110


def test_sets_that_cannot_link_make_no_pairs(spark):
    # Sets of 100 elements, 40 of which are not in the core. Those of bucket 1 may share all of these, those of bucket 2 only the last five.
    met = spark.createDataFrame([(key, 100 * key + i, 100, i, 40, left) for key, left in ((1, 40), (2, 5)) for i in range(20)],
                                "key long, node long, n int, component long, parts int, left int")
    pairs = linking.pairs_within(met, 85).collect()
    assert len(pairs) == 190 and all(p.a < 200 and p.b < 200 for p in pairs)


def test_copies_that_cannot_link_make_no_buckets(spark, monkeypatch):
    # Each set lacks 20 elements of one text and has 20 of its own, so no two are alike enough.
    rng = random.Random(3)
    sets = {i: [*({*range(200)} - {*rng.sample(range(200), 20)}), *range(1000 + 20 * i, 1020 + 20 * i)] for i in range(200)}
    table = spark.createDataFrame([(i, len(s), s) for i, s in sets.items()], "node long, n int, found array<long>")
    seen, pairs_within = [], linking.pairs_within
    monkeypatch.setattr(linking, "pairs_within", lambda met, *more: seen.append(met.count()) or pairs_within(met, *more))
    got = linking.link_buckets(table.selectExpr("1L AS key", "node", "n"), table.selectExpr("node", "node AS component"),
                               85, lambda wanted: table.join(wanted, "node"))
    assert all(r.node == r.component for r in got.collect())
    assert sum(seen) <= len(sets)
