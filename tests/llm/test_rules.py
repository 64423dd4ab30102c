import re
from collections import Counter

from moodstream.llm.rules import QUALITY_RULES, apply_quality_rules, order_rules
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile("[^\x20\x09-\x0D]+")


def measures(text):
    """The measures in plain Python."""
    text = text or ""
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark):
    texts = ODD_TEXTS + [prose(2, 60) + "\n" + prose(3, 40) + " " + prose(2, 60), prose(4, 30) + " " + prose(4, 7)]
    got = apply_quality_rules(documents(spark, texts)).collect()
    assert len(got) == len(texts)
    for row in got:
        want = measures(texts[row.doc_id])
        assert tuple(row[1:6]) == want, row.doc_id
        assert row.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (row.base_failed and row.kept)


def test_order_changes_no_verdict(spark):
    texts = [prose(i, 80) for i in range(6)] + [" ".join(w + "$$$" for w in prose(7, 80).split()), prose(8, 80).upper()]
    docs = documents(spark, texts)
    kept = {r.doc_id: r.kept for r in apply_quality_rules(docs).collect()}
    assert kept == {i: i < 6 for i in range(8)}
    backwards = apply_quality_rules(docs, rules=QUALITY_RULES[::-1], sample_rows=1)
    assert kept == {r.doc_id: r.kept for r in backwards.collect()}


def test_rules_that_reject_more_for_less_come_first(spark):
    docs = documents(spark, [" ".join(w + "$$$" for w in prose(i, 80).split()) for i in range(4)])
    assert order_rules(docs, QUALITY_RULES[::-1])[0].name == "symbols"


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, ["x"]).limit(0)).count() == 0
