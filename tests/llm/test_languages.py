import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodstream.llm.jobs import document_languages
from moodstream.llm.languages import _switching, _viterbi, fit_language_model, identify_languages
from tests.llm.rows import ODD_TEXTS, documents

# Made-up languages: words from different syllables, one in Cyrillic letters.
SYLLABLES = {"aa": "ka ro mi te su", "bb": "ber schu zen lich", "cc": "над при стол вер"}


def text(lang, seed, n=60):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(lang, i), lang) for lang in SYLLABLES for i in range(20)] + [(None, "aa"), ("no language", None)]
    return fit_language_model(spark.createDataFrame(rows, "text string, lang string"))


def test_held_out_texts(spark, model):
    texts = [text(lang, i) for i in range(50, 60) for lang in SYLLABLES]
    got = {r.doc_id: r for r in identify_languages(documents(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(30)] == list(SYLLABLES) * 10
    assert all(len(r.spans) == 1 and r.score > 0.9 for r in got.values())


def test_mixed_text_is_cut_into_spans(spark, model):
    a, b, c = text("aa", 90, 80), text("bb", 91, 30), text("cc", 92, 20)
    row = identify_languages(documents(spark, [f"{a} 123 {b}\n{c}"]), model).first()
    assert row.lang_pred == "aa"
    assert [(s.lang, s.start, s.end) for s in row.spans] == [
        ("aa", 0, len(a)), ("bb", len(a) + 5, len(a) + 5 + len(b)), ("cc", len(a) + 6 + len(b), len(a) + 6 + len(b) + len(c))]


def test_viterbi_is_the_best_of_all_paths():
    rng = np.random.default_rng(0)
    for _ in range(40):
        scores, switch = rng.normal(0, 2, (6, 3)), 2.5
        value = lambda p: sum(scores[i, k] for i, k in enumerate(p)) - switch * sum(a != b for a, b in zip(p, p[1:]))
        best = max(map(value, product(range(3), repeat=6)))
        assert value(_viterbi(scores, switch)) == pytest.approx(best)
        top = scores.sum(0).argmax()
        if not _switching(scores, np.zeros(6, int), np.array([0]), np.array([top]), switch)[0]:
            assert value([top] * 6) == pytest.approx(best)


def test_odd_rows(spark, model):
    docs = documents(spark, ODD_TEXTS)
    rows = identify_languages(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(ODD_TEXTS)
    for r in rows:
        letters = any(c.isalpha() for c in ODD_TEXTS[r.doc_id] or "")
        assert (r.lang_pred in SYLLABLES) == letters and (r.lang_pred == "und") != letters and 0 <= r.score <= 1
    assert identify_languages(docs.limit(0), model).count() == 0
    with pytest.raises(ValueError):
        fit_language_model(docs.limit(0))


def test_rare_languages_are_learnt(spark):
    texts = spark.range(20_000).selectExpr("concat('some words and number ', id) AS text",
                                           "IF(id < 3, 'rare', 'common') AS lang")
    assert fit_language_model(texts, max_rows=200).languages == ["common", "rare"]


def test_nothing_to_learn_from(spark, tmp_path):
    docs = documents(spark, ["some text", None])
    docs.withColumn("lang", F.lit(None).cast("string")).write.parquet(str(tmp_path / "documents.parquet"))
    assert {(r.doc_id, r.lang_pred, r.score) for r in document_languages(spark, str(tmp_path)).collect()} == {(0, "und", 0.0), (1, "und", 0.0)}
