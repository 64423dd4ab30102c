import random

from moodstream.llm.repeats import find_repeats, remove_repeats
from tests.llm.rows import ODD_TEXTS, documents, prose


def test_shared_passages_are_found_and_cut(spark):
    passage = prose(50, 60)
    texts = [f"{prose(1, 70)} {passage} {prose(2, 40)}", f"{prose(3, 33)} {passage.upper()} {prose(4, 90)}", passage,
             prose(5, 200), f"{prose(6, 50)} {passage[:60]} {prose(7, 50)}", prose(8, 80) + " " + prose(8, 80)]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in find_repeats(docs).collect()}
    assert set(found) == {0, 1, 2}
    assert all(70 - 5 <= s.start and s.end <= 130 + 5 and s.first_doc == 0 for s in found[0].repeats)
    cut = {r.doc_id: r for r in remove_repeats(docs).collect()}
    assert [cut[i].text for i in (0, 3, 4, 5)] == [texts[i] for i in (0, 3, 4, 5)]
    assert len(cut[1].text.split()) == 33 + 90 and cut[1].n_chars == len(cut[1].text)
    assert cut[1].text.startswith(prose(3, 33)) and cut[1].text.endswith(prose(4, 90))


def test_passages_with_edits_are_cut_whole(spark):
    words = prose(51, 200).split()
    edited = list(words)
    for k in (30, 70, 100, 140, 175):
        edited[k] = "changed"
    edited[120:121] = ["two", "more", "words"]
    texts = [f"{prose(11, 80)} {' '.join(words)} {prose(12, 60)}", f"{prose(13, 50)} {' '.join(edited)} {prose(14, 70)}"]
    docs = documents(spark, texts)
    found = {r.doc_id: r.repeats for r in find_repeats(docs).collect()}
    assert [(s.start, s.end) for i in (0, 1) for s in found[i]] == [(80, 280), (50, 252)]
    assert found[0][0].passage == found[1][0].passage
    cut = {r.doc_id: r.text for r in remove_repeats(docs).collect()}
    assert cut[0] == texts[0] and cut[1].split() == f"{prose(13, 50)} {prose(14, 70)}".split()


def test_slightly_changed_passages_are_one_group(spark):
    words = prose(60, 24).split()
    texts = [" ".join(words), " ".join([*words[:-1], "changed"]), prose(61, 24)]
    found = find_repeats(documents(spark, texts)).collect()
    assert {r.doc_id for r in found} == {0, 1} and len({r.repeats[0].passage for r in found}) == 1


def test_all_similar_copies_are_linked(spark):
    rng = random.Random(7)
    words, texts = prose(62, 24).split(), []
    for _ in range(300):
        copy = list(words)
        for k in rng.sample(range(24), rng.randint(1, 3)):
            copy[k] = f"edit{rng.randrange(4)}"
        texts.append(" ".join(copy))
    runs = [{tuple(t.split()[k:k + 5]) for k in range(20)} for t in texts]
    similar = {(i, j) for i in range(300) for j in range(i) if len(runs[i] & runs[j]) >= 0.75 * len(runs[i] | runs[j])}
    found = {r.doc_id: r.repeats for r in find_repeats(documents(spark, texts)).collect()}
    assert set(found) == {i for pair in similar for i in pair}
    # The first similar copy keeps the passage, and both name it alike.
    for i in {i for i, _ in similar}:
        first = min(j for k, j in similar if k == i)
        assert {s.passage for s in found[i] if s.first_doc == first} & {s.passage for s in found[first]}


def test_odd_rows(spark):
    docs = documents(spark, ODD_TEXTS)
    assert find_repeats(docs.union(docs)).count() == 0
    rows = remove_repeats(docs.union(docs)).collect()
    assert len(rows) == 2 * len(ODD_TEXTS) and all(r.text == ODD_TEXTS[r.doc_id] for r in rows)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_forms_keep_what_was_filled_in(spark):
    # Made-up forms: the same preamble and labels, and other values in each.
    def form(k):
        rng = random.Random(k)
        return prose(80, 60) + " " + " ".join(
            f"{' '.join(prose(900 + i, 6).split())} " + " ".join(f"value{rng.randrange(10 ** 9)}" for _ in range(1 + i % 6)) for i in range(40))

    texts = [form(1), form(2), prose(81, 50)]
    cut = {r.doc_id: r.text.split() for r in remove_repeats(documents(spark, texts)).collect()}
    assert cut[0] == texts[0].split() and cut[2] == texts[2].split()
    assert [w for w in texts[1].split() if w.startswith("value")] == [w for w in cut[1] if w.startswith("value")]
    assert len(cut[1]) <= len(texts[1].split()) - 55


def test_columns_named_like_its_own_stay(spark):
    docs = documents(spark, [prose(50, 60), prose(50, 60)]).selectExpr("*", "'r' AS row_key", "7 AS _cuts", "'k' AS Row_Key_0")
    rows = remove_repeats(docs).collect()
    assert rows[0].asDict().keys() == {*docs.columns} and {(r.row_key, r._cuts, r.Row_Key_0) for r in rows} == {("r", 7, "k")}
