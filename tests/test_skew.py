"""Hot-key splitting gives the plain join's rows and spreads a hot key over many tasks."""

from pyspark.sql import functions as F

from moodstream.operators import skew
from moodstream.plans import ingest as ingest_jobs
from moodstream.streaming import jobs


def test_salted_join_equals_plain_join(spark):
    many = spark.createDataFrame([(i, 2 if i % 3 else i % 50, f"v{i}") for i in range(3000)],
                                 "id bigint, k bigint, v string")
    one = spark.createDataFrame([(k, f"name{k}") for k in range(0, 60, 2)], "k bigint, name string")
    hot = skew.hot_keys(many, "k", 0.2)
    assert [r["k"] for r in hot.collect()] == [2]
    salted = skew.salted_join(many, one, "k", hot, salts=8, spread_by="id")
    plain = many.join(one, "k")
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0
    # The hot key lands in several shuffle partitions instead of one.
    # Small partitions would be merged and a small table broadcast, which hides the spread.
    plain_plans = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in plain_plans}
    try:
        for k, v in plain_plans.items():
            spark.conf.set(k, v)
        salted = skew.salted_join(many, one, "k", hot, salts=8, spread_by="id")
        per_task = salted.where("k = 2").withColumn("p", F.spark_partition_id()).select("p").distinct()
        assert per_task.count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_stream_join_with_hot_authors_equals_batch(spark, small):
    hot = jobs.hot_authors(spark, small, min_share=0.01)
    assert hot.count() >= 1
    streamed = jobs.stream_attach_authors(spark, small)
    batch = ingest_jobs.attach_authors(spark, small)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_first_per_key_keeps_one_row_per_batch(spark):
    from moodstream.functions.partitionwise import first_per_key_in_batch

    # Made-up rows: one hot key and a few cold ones, over four tasks.
    rows = [(f"u{i % 3}" if i % 4 == 0 else "hot", i) for i in range(400)]
    df = spark.createDataFrame(rows, "username string, n int").repartition(4)
    out = first_per_key_in_batch(df, "username")
    per_task = out.groupBy(F.spark_partition_id().alias("p"), "username").count()
    assert per_task.where("count > 1").count() == 0
    assert {r["username"] for r in out.collect()} == {"hot", "u0", "u1", "u2"}
