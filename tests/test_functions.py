"""Edge cases of the column functions and small operators, on rows built here."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from moodstream.functions import messages as mf
from moodstream.functions import text as tf
from moodstream.operators import evaluation, ingest, scores


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


# Made-up post texts for the test.
CLEANING = [
    ("hi @amy_1 ok", "hi  ok"),
    ("a@b.com", "a.com"),
    ("@zoë hi", "ë hi"),
    ("see https://t.co/x\nnext line", "see  line"),
    ("www.a.org, bye", " bye"),
    ("awww so cute", "a cute"),
    ("HTTP://X.CO WWW.X.CO", "HTTP://X.CO WWW.X.CO"),
    ("http://@bob x", "http:// x"),
    ("@only", ""),
    ("www\nx y", "www\nx y"),
    (None, None),
]


def test_clean_text_cases(spark):
    df = one_col(spark, [c for c, _ in CLEANING]).select("v", tf.clean_text("v").alias("c"))
    got = {r["v"]: r["c"] for r in df.collect()}
    assert got == dict(CLEANING)


def test_tokenizers(spark):
    df = one_col(spark, [" Hi  there ", "", "  ", "I don't LIKE C++ 100% #Café :) not well-known",
                         " \u2028", "a \u2029"])
    rows = df.select("v", tf.tokenize_lower("v").alias("low"),
                     F.expr(tf.normalize_tokens_sql(tf.tokenize_pattern_sql("v")))
                     .alias("norm")).collect()
    got = {r["v"]: (list(r["low"]), list(r["norm"])) for r in rows}
    assert got[" Hi  there "][0] == ["", "hi", "", "there"]
    assert got[""][0] == [""]
    assert got["  "][0] == []
    # A final line separator is an ordinary character, so the space before it still splits.
    assert got[" \u2028"][0] == ["", "\u2028"]
    assert got["a \u2029"][0] == ["a", "\u2029"]
    assert got["I don't LIKE C++ 100% #Café :) not well-known"][1] == \
        ["I", "dont", "LIKE", "C++", "Café", "not", "wellknown"]


def test_whole_word_search(spark):
    # Made-up post texts for the test.
    texts = ["#Zephyr Motors rock", "zephyr's motors", "@zephyr_fan motors", "ＺＥＰＨＹＲ motors",
             "ZEPHYR MOTORS", "zephyrs motors", None]
    df = one_col(spark, texts).withColumn("lang", F.lit("en")).withColumn("is_retweet", F.lit(False)) \
        .withColumnRenamed("v", "text")
    got = sorted(r["text"] for r in ingest.search_posts(df).collect())
    assert got == sorted(["#Zephyr Motors rock", "zephyr's motors", "ZEPHYR MOTORS"])


def test_parse_message_cases(spark):
    # Made-up payloads, some deliberately broken JSON.
    values = ['{"tweet_id": 1534900000000000001, "text": "caf\\u00e9", "lang": "en"}',
              "{bad", "[1, 2]", "{}", "", None, '{"text": "cut']
    df = one_col(spark, values).select("v", mf.parse_message("v").alias("m"))
    got = {r["v"]: r["m"] for r in df.collect()}
    first = got[values[0]]
    assert first["tweet_id"] == "1534900000000000001" and first["text"] == "café"
    for v in values[1:5] + [values[6]]:
        assert got[v] is None or all(x is None for x in got[v])


def test_invalid_reasons(spark):
    # Made-up payloads, some deliberately broken JSON.
    values = [None, b"", b"{bad", b"[{}]", b'{"text": null}', b"{}", b'{"text": "ok"}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, value binary")
    got = [r["r"] for r in df.orderBy("i").select(mf.invalid_reason("value").alias("r")).collect()]
    assert got == ["empty", "empty", "malformed", "malformed", "no_text", "no_text", None]


def test_decode_replaces_bad_bytes(spark):
    # A deliberately invalid UTF-8 byte, made up for the test.
    df = spark.createDataFrame([(b"a\xffb",), (b"",), (None,)], "value binary")
    got = [r["t"] for r in df.select(mf.decode_value("value").alias("t")).collect()]
    assert got == ["a�b", "", None]


@pytest.mark.parametrize("n,total,want", [(0, 0, 0.0), (1, 3, 33.33), (2, 3, 66.67), (1, 32, 3.12),
                                          (23, 4000, 0.57)])
def test_percent_rounding(spark, n, total, want):
    df = spark.createDataFrame([(n, total)], "n bigint, total bigint")
    assert df.select(scores.percent(F.col("n"), F.col("total")).alias("p")).first()["p"] == want


def test_feed_time_keeps_written_offset(spark):
    df = one_col(spark, ["2022-06-09 07:05:59+00:00", "2022-06-09 23:30:00-05:00",
                         "2024-02-29T19:38:00Z", "yesterday", "2024-02-30 10:00:00", None])
    got = [r["t"] for r in df.select(mf.format_feed_time("v").alias("t")).collect()]
    assert got == ["June 09, 07:05", "June 09, 23:30", "February 29, 19:38", None, None, None]


def test_utc_text_ignores_session_zone(spark):
    ts = dt.datetime(2024, 3, 10, 7, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = df.select(mf.utc_offset_text("t").alias("s")).first()["s"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == "2024-03-10 07:30:00+00:00"


PAIRS = [(lab, float(pred)) for lab, pred in [(0, 0)] * 2 + [(0, 1)] + [(1, 1)] * 3 + [(1, 0)] + [(2, 1)] * 2 + [(2, 0)]]


def test_weighted_f1_and_report(spark):
    df = spark.createDataFrame(PAIRS, "label int, prediction double")
    assert round(evaluation.weighted_f1(df).first()["f1"], 4) == 0.4114
    report = {r["class"]: r for r in evaluation.classification_report(df).collect()}
    assert round(report["0"]["f1"], 4) == 0.5714 and report["2"]["precision"] == 0.0
    assert round(report["macro avg"]["f1"], 4) == 0.3905
    assert round(report["weighted avg"]["precision"], 4) == 0.35
    assert report["accuracy"]["f1"] == 0.5 and report["accuracy"]["support"] == 10
    empty = spark.createDataFrame([], "label int, prediction double")
    assert evaluation.weighted_f1(empty).first()["f1"] == 0.0


def test_summary_of_empty_input_is_one_zero_row(spark):
    empty = spark.createDataFrame([], "prediction double")
    assert [tuple(r) for r in scores.sentiment_summary(empty).collect()] == [(0, 0, 0, 0)]


def test_first_negative_per_author_order(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "a", None, 5, "late-null"), (2, "a", t, 9, "first"), (3, "a", t, 10, "second"),
            (4, "A", None, None, "only"), (5, None, t, 1, "anon")]
    rows += [(100 + i, "hot", t + dt.timedelta(seconds=i), i, f"h{i}") for i in range(200)]
    df = spark.createDataFrame(rows, "sample_id bigint, username string, created_at timestamp, "
                                     "post_id bigint, text string")
    got = {r["username"]: r["text"] for r in scores.first_negative_per_author(df).collect()}
    assert got == {"a": "first", "A": "only", "hot": "h0"}


def test_dedupe_authors_takes_latest_snapshot(spark):
    t = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(1, "old", "pic1", t), (1, "new", None, t + dt.timedelta(days=1)), (1, "old", "pic1", t),
            (2, "b", "p", t)]
    df = spark.createDataFrame(rows, "author_id bigint, username string, profile_image_url string, "
                                     "seen_at timestamp")
    got = {r["author_id"]: (r["username"], r["profile_image_url"])
           for r in ingest.dedupe_authors(df).collect()}
    assert got == {1: ("new", None), 2: ("b", "p")}


def test_feed_payload_uses_json_null(spark):
    df = spark.createDataFrame([("u", None, "t")], "username string, created_at timestamp, text string")
    obj = json.loads(scores.feed_payload(df).first()["payload"])
    assert obj == {"created_at": None, "username": "u", "text": "t", "profile_image_url": None}
