from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover

from moodstream.functions.porter import stem
from moodstream.functions.stopwords import ENGLISH_STOP_WORDS
from moodstream.plans import features as jobs
from tests.conftest import assert_same_rows

CHECKED = ["assemble_document", "tokenize_pattern", "normalize_tokens", "clean_stop_words",
           "tokenize_lower", "remove_stop_words"]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_feature_job_matches_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, tables, getattr(jobs, f"{name.upper()}_SQL"))


def test_stop_words_are_sparks_default_list(spark):
    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def _stems_by_hand(spark, tables):
    rows = jobs.clean_stop_words(spark, tables).collect()
    return {r["sample_id"]: [stem(t) for t in r["tokens"]] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_stems_equal_python_stemmer(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    want = _stems_by_hand(spark, tables)
    got = {r["sample_id"]: list(r["stems"]) for r in jobs.stem_tokens(spark, tables).collect()}
    assert got == want


def test_vocabulary_and_counts_equal_brute_force(spark, small):
    stems = _stems_by_hand(spark, small)
    term, doc = Counter(), Counter()
    for toks in stems.values():
        term.update(toks)
        doc.update(set(toks))
    eligible = sorted((t for t in term if doc[t] >= 5), key=lambda t: (-term[t], t))[:10000]
    want = [(i, t, term[t], doc[t]) for i, t in enumerate(eligible)]
    got = sorted(tuple(r) for r in jobs.build_vocabulary(spark, small).collect())
    assert got == want
    index = {t: i for i, t, _, _ in want}
    want_counts = sorted((sid, t, index[t], n) for sid, toks in stems.items()
                         for t, n in Counter(toks).items() if t in index)
    got_counts = sorted(tuple(r) for r in jobs.count_vectorize(spark, small).collect())
    assert got_counts == want_counts


def test_stem_vocabulary_equal_brute_force(spark, small):
    rows = jobs.clean_stop_words(spark, small).collect()
    doc = Counter()
    for r in rows:
        doc.update({t.lower() for t in r["tokens"]})
    want = sorted((t, stem(t), n) for t, n in doc.items())
    got = sorted(tuple(r) for r in jobs.stem_vocabulary(spark, small).collect())
    assert got == want


def test_embedding_laws(spark, small):
    rows = jobs.embed_words(spark, small).collect()
    tokens = {r["sample_id"]: r["tokens"] for r in jobs.remove_stop_words(spark, small).collect()}
    assert len(rows) == len(tokens)
    by_bag = {}
    for r in rows:
        vec = r["vector"]
        assert len(vec) == 200 and all(abs(x) < 1e6 for x in vec)
        if not tokens[r["sample_id"]]:
            assert all(x == 0.0 for x in vec)
        key = tuple(sorted(tokens[r["sample_id"]]))
        if key in by_bag:
            assert max(abs(a - b) for a, b in zip(by_bag[key], vec)) < 1e-9
        by_bag[key] = vec


def test_long_runs_of_y_are_stemmed():
    from moodstream.functions.porter import stem
    assert stem("y" * 50_000 + "es") == "y" * 50_000
