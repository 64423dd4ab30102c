import json

import pytest
from pyspark.sql import functions as F

from moodstream.plans import ingest as jobs
from tests.conftest import assert_same_rows

CHECKED = ["search_posts", "dedupe_authors", "attach_authors", "posts_without_author",
           "project_message", "parse_message", "invalid_messages", "format_feed_time",
           "decode_value", "publish_posts"]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_ingest_job_matches_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, tables, getattr(jobs, f"{name.upper()}_SQL"))


def test_encoded_messages_parse_back_to_messages(spark, small):
    encoded = [json.loads(bytes(r["value"]).decode("utf-8"))
               for r in jobs.encode_message(spark, small).collect()]
    messages = [r.asDict() for r in jobs.project_message(spark, small).collect()]
    assert all(set(e) == {"created_at", "text", "tweet_id", "username", "profile_image_url"}
               for e in encoded)
    key = lambda d: json.dumps(d, sort_keys=True)
    assert sorted(map(key, encoded)) == sorted(map(key, messages))


def test_write_topic_keeps_payloads_and_gapless_offsets(spark, small):
    out = jobs.write_topic(spark, small)
    src = jobs.envelopes(spark, small).where("value is not null")
    got = sorted(bytes(r["value"]) for r in out.collect())
    want = sorted(bytes(r["value"]) for r in src.collect())
    assert got == want
    assert out.where(F.col("key").isNotNull()).count() == 0
    assert out.where(F.col("topic") != "posts.replay").count() == 0
    per = out.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                       F.count("*").alias("n"), F.countDistinct("offset").alias("d"))
    for r in per.collect():
        assert r["hi"] - r["lo"] + 1 == r["n"] == r["d"]


def test_topic_appends_continue_offsets(spark, small, tmp_path):
    from moodstream.sources import topic

    values = jobs.envelopes(spark, small).where("value is not null").select("value")
    target = str(tmp_path / "topic")
    topic.write_topic(values, target, "t", num_partitions=3)
    topic.write_topic(values, target, "t", num_partitions=3)
    out = topic.read_topic(spark, target)
    assert out.count() == 2 * values.count()
    per = out.groupBy("partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                                       F.countDistinct("offset").alias("d"))
    for r in per.collect():
        assert r["lo"] == 0 and r["hi"] + 1 == r["d"]


def test_only_whole_json_objects_are_messages(spark):
    from moodstream.functions import messages

    # Made-up payloads, most of them broken on purpose.
    good = ['{"text":"a"}', ' {"text":"a","x":{"y":[1]}} \n', '{"text":"]}"}']
    bad = ['{"text":"a"} trailing', '{"text":"a"}{"text":"b"}', '{"text":"a"},{"text":"b"}', "{'text':'a'}",
           '{"text":"a"}]', '{"text":"a"}}', '{"text":"a"}]}', '{"text":"a","x":{"y":1}', '[{"text":"a"}]', '5', 'null', ' ']
    rows = spark.createDataFrame([(v,) for v in good + bad], "v string").select(
        "v", messages.parse_message("v").isNotNull().alias("ok"), messages.parse_message("v")["text"].alias("text"),
        messages.invalid_reason(F.col("v").cast("binary")).alias("reason")).collect()
    assert [r["v"] for r in rows if r["ok"]] == good
    assert [r["v"] for r in rows if r["text"] is not None] == good
    assert {r["reason"] for r in rows if r["v"] in bad} == {"malformed"}


def test_topic_recovers_records_written_without_index(spark, small, tmp_path):
    from moodstream.sources import topic

    values = jobs.envelopes(spark, small).where("value is not null").select("value").checkpoint()
    target = str(tmp_path / "topic")
    topic.write_topic(values, target, "t", num_partitions=3)
    # A write that stops after its records and before its index entry.
    ends = topic.next_offsets(spark, target).checkpoint()
    topic.assign_offsets(values, ends, "t", 3).write.mode("append").parquet(target)
    topic.write_topic(values, target, "t", num_partitions=3)
    per = topic.read_topic(spark, target).groupBy("partition").agg(
        F.count("*").alias("n"), F.countDistinct("offset").alias("d"), F.max("offset").alias("hi"))
    rows = per.collect()
    assert sum(r["n"] for r in rows) == 3 * values.count()
    assert all(r["n"] == r["d"] == r["hi"] + 1 for r in rows)


@pytest.mark.parametrize("name", ["attach_authors", "posts_without_author"])
def test_hot_author_is_split(spark, tmp_path, name):
    # Made-up posts, nearly all by one author, in several files so that several tasks write the shuffle.
    posts = spark.range(60_000).selectExpr(
        "id AS post_id", "current_timestamp() AS created_at", "current_timestamp() AS fetched_at",
        "IF(id % 20 = 0, id % 500, 7) AS author_id", "'en' AS lang", "false AS is_retweet", "repeat(md5(string(id)), 4) AS text")
    posts.repartition(8).write.parquet(str(tmp_path / "raw_posts.parquet"))
    spark.range(0, 400).selectExpr("id AS author_id", "concat('user', id) AS username", "'' AS profile_image_url",
                                   "current_timestamp() AS seen_at").write.parquet(str(tmp_path / "authors.parquet"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k", "spark.sql.files.maxPartitionBytes": "1m"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = getattr(jobs, name)(spark, str(tmp_path))
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_feed_order_is_the_same_in_every_time_zone(spark):
    from moodstream.streaming.consumer import with_feed_order

    # Clocks in New York skip 02:30 on this day.
    rows = spark.createDataFrame([("2024-03-10 03:15:00+00:00", "1"), ("2024-03-10T02:30:00Z", "2"), ("yesterday", "3")],
                                 "created_at string, tweet_id string")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            ordered = with_feed_order(rows).orderBy("_ts_missing", "_ts").collect()
            assert [r["tweet_id"] for r in ordered] == ["2", "1", "3"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
