"""Readers: declared schemas, CSV corpora, published-figure sheets; the HTTP transport's retries."""

import urllib.request

import pytest
from pyspark.sql import types as T

from moodstream import schemas
from moodstream.operators import progress
from moodstream.sources import tables
from moodstream.streaming import sinks


def test_corpus_reader_rejects_mismatched_columns(spark, tmp_path):
    bad = str(tmp_path / "bad.parquet")
    spark.createDataFrame([(1, "x", 1)], "sample_id bigint, text string, polarity bigint") \
        .write.parquet(bad)
    with pytest.raises(ValueError):
        tables.read_labeled_corpus(spark, bad)
    missing = str(tmp_path / "missing.parquet")
    spark.createDataFrame([(1, "x")], "sample_id bigint, text string").write.parquet(missing)
    with pytest.raises(ValueError):
        tables.read_labeled_corpus(spark, missing)


def test_csv_corpus_with_declared_schema(spark, tmp_path):
    # Made-up posts for the test, one with a quoted line break and one without a label.
    path = tmp_path / "corpus.csv"
    path.write_text('text,polarity\n"great, really\nnice",1\nmeh,\n"@a hi",0\n', encoding="utf-8")
    schema = T.StructType([T.StructField("text", T.StringType()), T.StructField("polarity", T.IntegerType())])
    rows = tables.read_labeled_csv(spark, str(path), schema).collect()
    assert [tuple(r) for r in rows] == [("great, really\nnice", 1), ("meh", None), ("@a hi", 0)]
    path2 = tmp_path / "bad.csv"
    path2.write_text("text,polarity\nx,positive\n", encoding="utf-8")
    with pytest.raises(Exception):
        tables.read_labeled_csv(spark, str(path2), schema).collect()


def test_published_figures_csv(spark, tmp_path):
    # A made-up sheet in the published layout: byte-order mark, CRLF, trailing empty row.
    path = tmp_path / "stream01_batch_duration.csv"
    body = "Batch,w1,w2,w3,w4,w5,w6,w7,w8\r\n5,3000,2000,1500,1200,1100,1000,900,700\r\n" \
           "6,2900,,1400,1300,1000,990,880,690\r\n,,,,,,,,\r\n"
    path.write_bytes(b"\xef\xbb\xbf" + body.encode("utf-8"))
    sheet = tables.read_progress_csv(spark, str(path), "stream01", "batch_duration")
    metrics = progress.sheet_metrics(sheet)
    assert metrics.count() == 15
    report = {r["workers"]: r for r in progress.sheet_scalability_report(metrics).collect()}
    assert report[1]["speedup"] == 1.0
    assert abs(report[8]["speedup"] - (2950 / 695)) < 1e-9


def test_http_transport_retries_then_fails(monkeypatch):
    calls = []

    def refuse(*args, **kwargs):
        calls.append(1)
        raise OSError("refused")

    monkeypatch.setattr(urllib.request, "urlopen", refuse)
    transport = sinks.HttpTransport(retries=2, backoff_s=0.0)
    with pytest.raises(OSError):
        transport.send_json("http://dashboard.invalid/add", {"a": 1})
    assert len(calls) == 3


def test_progress_schema_matches_table(spark, small):
    stored = spark.read.parquet(f"{small}/stream_progress.parquet").schema
    assert [f.name for f in stored.fields] == [f.name for f in schemas.STREAM_PROGRESS.fields]


def test_command_line_lists_and_runs_jobs(spark, small, tmp_path, capsys):
    from moodstream.__main__ import available_jobs, main

    jobs = available_jobs()
    assert {"train_bow_model", "stream_negative_feed", "label_distribution"} <= set(jobs)
    assert "labeled_posts" not in jobs
    out = str(tmp_path / "dist")
    assert main(["label_distribution", small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_command_line_never_overwrites_an_existing_folder(spark, small, tmp_path):
    from moodstream.__main__ import main

    out = tmp_path / "kept"
    out.mkdir()
    (out / "note.txt").write_text("made up for the test", encoding="utf-8")
    with pytest.raises(Exception):
        main(["label_distribution", small, "--out", str(out)])
    assert (out / "note.txt").read_text(encoding="utf-8") == "made up for the test"
