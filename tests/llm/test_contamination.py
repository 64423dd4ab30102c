import random

from moodstream.llm.contamination import drop_leaks, edit_distance_within, find_leaks, normalise
from tests.llm.rows import ODD_TEXTS, documents, prose


def plain_distance(item, text):
    """Edit distance to the nearest part of a text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        last, row[0] = row[0], i
        for j, d in enumerate(text, 1):
            last, row[j] = row[j], min(last + (c != d), row[j] + 1, row[j - 1] + 1)
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(3)
    for _ in range(300):
        item = "".join(rng.choices("abc ", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc ", k=rng.randint(0, 30)))
        assert edit_distance_within(item, text) == plain_distance(item, text)


def test_leaks_are_found_up_to_small_edits(spark):
    items = [prose(100 + i, 30) for i in range(5)]
    benchmark = spark.createDataFrame(list(enumerate(items)) + [(5, items[0]), (6, None), (7, " ")], "item_id long, text string")
    edited = items[1].replace(items[1].split()[7], "changed", 1)
    texts = [prose(1, 90) + " " + items[0].upper().replace(" ", "\n") + ", " + prose(2, 50), f"{prose(3, 40)} {edited}",
             prose(4, 100), items[2] + " " + items[3], prose(5, 20) + " " + " ".join(items[4].split()[:12])]
    docs = documents(spark, texts)
    got = {(r.doc_id, r.item_id): r.distance for r in find_leaks(docs, benchmark).collect()}
    want = {(i, n): d for i, t in enumerate(texts) for n, item in enumerate([*items, items[0]])
            if (d := plain_distance(normalise(item), normalise(t))) <= len(normalise(item)) // 20}
    assert got == want and set(got) == {(0, 0), (0, 5), (1, 1), (3, 2), (3, 3)}
    kept = drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 4}


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    benchmark = spark.createDataFrame([(1, "one"), (2, ""), (3, "a b c d e")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs.union(docs), benchmark).collect()) == \
        sorted([(3, 1), (5, 3), (6, 3)] * 2)
    assert find_leaks(docs, benchmark.limit(0)).count() == 0
    assert drop_leaks(docs, benchmark.limit(0)).count() == len(ODD_TEXTS)
    assert find_leaks(docs.limit(0), benchmark).count() == 0
