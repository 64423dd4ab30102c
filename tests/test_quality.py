import pandas as pd
import pytest

from moodstream.plans import models, quality
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_quarantine_report_matches_sql(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    assert_same_rows(quality.quarantine_report(spark, tables), tables, quality.QUARANTINE_REPORT_SQL)


def test_author_negative_share_equals_brute_force(spark, small):
    got = quality.author_negative_share(spark, small).toPandas().set_index("author_id")
    raw = pd.read_parquet(f"{small}/raw_posts.parquet")
    scored = models.score_posts(spark, small).toPandas()
    first = raw.drop_duplicates("post_id")[["post_id", "author_id"]]
    pred = scored.drop_duplicates("post_id")[["post_id", "prediction"]]
    merged = first.merge(pred, on="post_id")
    want = merged.groupby("author_id").agg(posts=("post_id", "size"),
                                           negative=("prediction", lambda p: int((p == 2.0).sum())))
    assert len(got) == len(want)
    joined = want.join(got, rsuffix="_got")
    assert (joined["posts"] == joined["posts_got"]).all()
    assert (joined["negative"] == joined["negative_got"]).all()
    assert ((got["negative_share"] - got["negative"] / got["posts"]).abs() < 1e-12).all()
