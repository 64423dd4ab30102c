import pytest

from moodstream.plans import corpus as jobs
from tests.conftest import assert_same_rows

CHECKED = ["read_labeled_corpus", "strip_mentions", "strip_http_links", "strip_www_links",
           "clean_text", "drop_incomplete", "table_shape", "label_distribution",
           "order_by_frequency", "preview_rows", "profile_corpus", "sentiment_name",
           "invalid_labels", "split_train_test"]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corpus_job_matches_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, tables, getattr(jobs, f"{name.upper()}_SQL"))


def test_missing_values_are_filtered_at_the_scan(spark, small):
    plan = jobs.complete_corpus(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(text)" in plan and "IsNotNull(polarity)" in plan
    assert "regexp" not in jobs.table_shape(spark, small)._jdf.queryExecution().executedPlan().toString()
