from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_follow_each_other(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert out.columns == [*docs.columns, "position"]
    # Every row comes from one document, and no two of them are equal copies.
    kept = out.select("doc_id", "text").distinct()
    assert 0 < kept.count() <= docs.count() and kept.count() == kept.select("doc_id").distinct().count()
    assert kept.groupBy("text").count().where("count > 1").isEmpty()
    assert kept.join(docs.select("doc_id"), "doc_id", "left_anti").isEmpty()
    assert out.groupBy("doc_id").count().agg(F.max("count")).head()[0] <= 2
