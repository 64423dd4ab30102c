import math
import random
import re
from collections import Counter

import numpy as np

from moodstream.llm import search
from tests.llm.rows import ODD_TEXTS, documents, prose

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def brute_force(texts, queries, k=20):
    found = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    found = {i: c for i, c in found.items() if c}
    n_docs, total = len(found), sum(c.total() for c in found.values())
    holding = Counter(t for c in found.values() for t in c)
    out = []
    for item, text in queries:
        scores = []
        for doc, counts in found.items():
            length = 75 + 25 * counts.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * counts[t] // (1000 * counts[t] + 12 * length)) for t in terms(text) if counts[t])
            if score > 0:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_same_ranks_as_brute_force(spark):
    rng = random.Random(4)
    texts = [prose(i % 150, rng.randint(1, 200)) + "?!" * (i % 3) for i in range(400)] + ODD_TEXTS
    queries = [(i, prose(1000 + i, rng.randint(1, 30)).upper()) for i in range(90)]
    # A word so frequent that one matrix of weights cannot hold it, and queries that find little or nothing.
    queries += [(200, "alpbet " * 700_000 + "gamdel"), (201, "ünï"), (202, None), (203, " ?"), (204, "nowhere")]
    docs = documents(spark, texts).repartition(5)
    frame = spark.createDataFrame([(*q, 1) for q in queries] + [(5, queries[5][1], 1)], "item_id long, text string, score int")
    got = sorted(tuple(r) for r in search.rank_documents(docs, frame).collect())
    want = brute_force(texts, queries[:90] + queries[91:]) + [r for r in got if r[0] == 200]
    assert got == sorted(want)
    # The long query, counted without repeating the sum for each word.
    counts = [Counter(terms(t)) for t in texts]
    n_docs, total = sum(map(bool, counts)), sum(c.total() for c in counts)
    for _, _, doc, score in (r for r in got if r[0] == 200):
        length = 75 + 25 * counts[doc].total() * n_docs // total
        assert score == sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in counts) + 1)))
                            * (10 ** 9 * counts[doc][t] // (1000 * counts[doc][t] + 12 * length))
                            for t, times in (("alpbet", 700_000), ("gamdel", 1)) if counts[doc][t])


def test_weights_are_split_between_matrices():
    weight = np.array([5, search.WEIGHTS, 7, 2 * search.WEIGHTS, 1])
    (_, terms_, matrices), = search._tiles(np.array([0, 0, 0, 1, 1]), np.array([3, 4, 9, 3, 8]), weight)
    assert terms_.tolist() == [3, 4, 8, 9] and all(m.sum(0).max() <= search.WEIGHTS and m.min() >= 0 for m in matrices)
    assert sum(matrices)[:, :2].T.tolist() == [[5, search.WEIGHTS, 0, 7], [2 * search.WEIGHTS, 0, 1, 0]]


def test_blocks_ties_and_no_rows(spark, monkeypatch):
    docs = documents(spark, ["same words here"] * 60 + ["other"] * 100)
    docs = docs.union(docs.limit(1).selectExpr("CAST(NULL AS bigint)", *docs.columns[1:]))
    queries = spark.createDataFrame([("a", "words"), ("b", "same same"), ("c", "other")], "item_id string, text string")
    monkeypatch.setattr(search, "BLOCK_CHARS", 6)
    got = search.rank_documents(docs, queries, 5).collect()
    assert sorted((r.item_id, r.rank, r.doc_id) for r in got if r.item_id != "c") == [
        (q, k + 1, k) for q in "ab" for k in range(5)]
    assert search.rank_documents(docs.limit(0), queries).count() == 0
    assert search.rank_documents(docs, queries.limit(0)).count() == 0
