import random
import re
from collections import defaultdict

import pytest

from moodstream.llm import similar
from moodstream.llm.components import connected_components
from moodstream.llm.similar import keep_first, link_similar
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0D]+")


def shingle_set(text):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def smallest_reachable(n, links):
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for i in range(n):
        if i in out:
            continue
        todo, seen = [i], {i}
        while todo:
            for j in near[todo.pop()] - seen:
                seen.add(j)
                todo.append(j)
        out |= dict.fromkeys(seen, i)
    return out


def edited(text, edits, seed):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(1000)}"
    return " ".join(words)


@pytest.mark.parametrize("crowded", [1, similar.CROWDED])
def test_same_groups_as_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(similar, "CROWDED", crowded)
    # Chains and clusters of copies with a few edits each, around the limit of 0.75, and a passage that all share.
    common = prose(77, 30)
    texts = [edited(prose(i // 12, 90), i % 12 // 2, i) + (" " + common if i % 5 else "") for i in range(96)]
    texts += ODD_TEXTS + [prose(0, 90).upper(), "A B C D", prose(0, 90)]
    sets = [shingle_set(t) for t in texts]
    links = [(i, j) for i, s in enumerate(sets) for j in range(i) if s and sets[j]
             and 100 * len(s & sets[j]) >= 75 * len(s | sets[j])]
    want = smallest_reachable(len(texts), links)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(documents(spark, texts)).collect()}
    assert got == {i: (len(s), want[i]) for i, s in enumerate(sets)}


def plan_of(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def test_groups_are_joined_without_gathering_them_on_the_driver(spark):
    docs = documents(spark, [edited(prose(i // 3, 60), i % 3, i) for i in range(12)])
    assert "Broadcast" not in plan_of(link_similar(docs))
    assert "Broadcast" not in plan_of(keep_first(docs))


def test_repeated_and_no_rows(spark):
    docs = documents(spark, [prose(1, 40), prose(1, 40), None])
    assert sorted(tuple(r) for r in link_similar(docs.union(docs)).collect()) == [(0, 36, 0)] * 2 + [(1, 36, 0)] * 2 + [(2, 0, 2)] * 2
    assert link_similar(docs.limit(0)).count() == 0


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(rng.randrange(70, 200), rng.randrange(70, 200)) for _ in range(90)]
    rng.shuffle(links)
    want = smallest_reachable(200, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: want[n] for n in {x for link in links for x in link}}


def test_one_row_of_a_group_is_kept(spark):
    one, two = prose(70, 60), prose(71, 60)
    rows = [(4, one), (4, one), (4, one + " more"), (None, one), (9, one), (None, two), (None, two), (None, two + " more"),
            (5, None), (6, "")]
    kept = keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0) for r in kept) == [0, 4, 5, 6]


def test_a_column_named_like_its_own_stays(spark):
    docs = documents(spark, [prose(1, 40), prose(1, 40)]).selectExpr("*", "'s' AS _sample")
    (row,) = keep_first(docs).collect()
    assert row.doc_id == 0 and row._sample == "s"


@pytest.mark.parametrize("own", [None, "100", "20000"])
def test_texts_are_handed_over_in_small_batches(spark, monkeypatch, own):
    before, seen, count = spark.conf.get(similar.BATCH_CONF, None), [], similar._common_shingles
    monkeypatch.setattr(similar, "_common_shingles", lambda docs: seen.append(int(spark.conf.get(similar.BATCH_CONF))) or count(docs))
    try:
        if own:
            spark.conf.set(similar.BATCH_CONF, own)
        link_similar(documents(spark, [prose(1, 40)]))
        assert seen == [100 if own == "100" else similar.BATCH]
        assert spark.conf.get(similar.BATCH_CONF, None) == (own or before)
    finally:
        if before is None:
            spark.conf.unset(similar.BATCH_CONF)
        else:
            spark.conf.set(similar.BATCH_CONF, before)
