import pytest

from moodstream.plans import progress as jobs
from tests.conftest import assert_same_rows

CHECKED = ["progress_metrics", "steady_state_summary", "scalability", "progress_sheet_metrics",
           "progress_scalability_report"]


@pytest.mark.parametrize("name", CHECKED)
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_progress_job_matches_sql(spark, data_root, name, scale):
    tables = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, tables)
    assert_same_rows(df, tables, getattr(jobs, f"{name.upper()}_SQL"))


def test_speedup_is_one_on_one_worker(spark, small):
    rows = jobs.scalability(spark, small).where("workers = 1").collect()
    assert rows and all(abs(r["speedup"] - 1.0) < 1e-12 for r in rows)
