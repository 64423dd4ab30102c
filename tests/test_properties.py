"""Property tests: Spark expressions against plain-Python statements of the same rules."""

import datetime as dt
import json
import re

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodstream.functions import messages as mf
from moodstream.functions import text as tf
from moodstream.operators import evaluation, ingest, scores

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

# Characters that exercise the cleaning and tokenizing rules.
ALPHABET = "@ahtpsw.:/_xyzAB09é+'#-  \t\n\r\x0b\x0c\u0085 "
texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=30)


def python_clean(s):
    s = re.sub(r"@[A-Za-z0-9_]+", "", s)
    s = re.sub(r"https?://[^ ]+", "", s)
    return re.sub("www[^\n\r\u0085  ][^ ]+", "", s)


def python_tokenize_lower(s):
    low = s.lower()
    if low == "":
        return [""]
    parts = re.split("[ \t\n\x0b\x0c\r]", low)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def python_pattern_tokens(s):
    return [t for t in re.split("[ \t\n\x0b\x0c\r]+", s) if t and len(t) <= 99_999]


def python_normalize(tokens):
    out = [regex.sub(r"[^\p{L}+]", "", t) for t in tokens]
    return [t for t in out if t]


@SETTINGS
@given(values=texts)
def test_cleaning_and_tokens_follow_the_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    out = df.select("i", tf.clean_text("v").alias("clean"), tf.tokenize_lower("v").alias("low"),
                    F.expr(tf.normalize_tokens_sql(tf.tokenize_pattern_sql("v"))).alias("norm")) \
        .orderBy("i").collect()
    for v, r in zip(values, out):
        assert r["clean"] == python_clean(v)
        assert list(r["low"]) == python_tokenize_lower(v)
        assert list(r["norm"]) == python_normalize(python_pattern_tokens(v))


messages = st.lists(st.tuples(
    st.one_of(st.none(), st.text(max_size=30)),
    st.one_of(st.none(), st.text(max_size=60)),
    st.integers(min_value=0, max_value=(1 << 63) - 1),
    st.one_of(st.none(), st.text(max_size=20)),
    st.one_of(st.none(), st.text(max_size=20))), min_size=1, max_size=20)


@SETTINGS
@given(rows=messages)
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, "created_at string, text string, tweet_id bigint, "
                                     "username string, profile_image_url string")
    encoded = ingest.encode_message(df)
    back = encoded.select(mf.parse_message(mf.decode_value("value")).alias("m")).select("m.*").collect()
    want = sorted(repr((a, b, str(c), d, e)) for a, b, c, d, e in rows)
    got = sorted(repr((r["created_at"], r["text"], r["tweet_id"], r["username"],
                       r["profile_image_url"])) for r in back)
    assert got == want
    for r in encoded.collect():
        assert set(json.loads(bytes(r["value"]).decode("utf-8"))) == \
            {"created_at", "text", "tweet_id", "username", "profile_image_url"}


pairs = st.lists(st.tuples(st.integers(0, 2), st.integers(0, 2)), max_size=60)


@SETTINGS
@given(data=pairs)
def test_counts_sum_and_weighted_row(spark, data):
    df = spark.createDataFrame([(a, float(b)) for a, b in data], "label int, prediction double")
    summary = scores.sentiment_summary(df).first()
    assert summary["total"] == len(data)
    assert summary["positive"] + summary["negative"] + summary["neutral"] == len(data)
    report = {r["class"]: r for r in evaluation.classification_report(df).collect()}
    f1 = evaluation.weighted_f1(df).first()["f1"]
    assert abs(report["weighted avg"]["f1"] - f1) < 1e-12
    assert sum(report[c]["support"] for c in "012") == len(data)


# Pieces that build texts around the search terms: cases, affixes, marks, full-width forms.
WORD_PIECES = ["zephyr", "Zephyr", "ZEPHYR", "motors", "Motors", "zephyrs", "motor", "_", "#", "@",
               "é", "\u0301", "Ｚephyr", "2", "²", "'s", " ", "-", ".", "x"]
word_texts = st.lists(st.sampled_from(WORD_PIECES), max_size=10).map("".join)


def python_has_word(text, term):
    pattern = rf"(?<![\p{{L}}\p{{Nd}}_]){regex.escape(term)}(?![\p{{L}}\p{{Nd}}_])"
    return regex.search(pattern, text.lower()) is not None


@SETTINGS
@given(values=st.lists(word_texts, min_size=1, max_size=40))
def test_whole_word_search_follows_the_rule(spark, values):
    df = spark.createDataFrame([(i, v, "en", False) for i, v in enumerate(values)],
                               "i int, text string, lang string, is_retweet boolean")
    got = {r["i"] for r in ingest.search_posts(df, ("zephyr", "motors")).collect()}
    want = {i for i, v in enumerate(values)
            if python_has_word(v, "zephyr") and python_has_word(v, "motors")}
    assert got == want


FEED_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}$")


def python_feed_time(value):
    if value is None:
        return None
    head = value[:19]
    if not FEED_TIME.match(head):
        return None
    try:
        parsed = dt.datetime.strptime(head.replace("T", " "), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return parsed.strftime("%B %d, %H:%M")


feed_times = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).flatmap(
        lambda d: st.sampled_from([d.strftime("%Y-%m-%d %H:%M:%S") + tail
                                   for tail in ("+00:00", "-05:00", "Z", "", ".5")]
                                  + [d.strftime("%Y-%m-%dT%H:%M:%S")])),
    st.sampled_from(["yesterday", "2024-02-30 10:00:00", "2024-13-01 00:00:00", "2024-01-01",
                     "2024-1-1 1:2:3", " 2024-01-01 00:00:00", ""]),
    st.none())


@SETTINGS
@given(values=st.lists(feed_times, min_size=1, max_size=30))
def test_feed_time_follows_the_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r["t"] for r in df.select("i", mf.format_feed_time("v").alias("t")).orderBy("i").collect()]
    assert got == [python_feed_time(v) for v in values]
