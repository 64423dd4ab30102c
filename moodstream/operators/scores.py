"""Summaries and the negative feed over scored posts (batch or per micro-batch).

A scored post carries a ``prediction`` double: 0.0 neutral, 1.0 positive,
2.0 negative.  Counting and picking run as aggregates with map-side partial
aggregation, so one very active author or one dominant class never lands
whole on a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream import schemas
from moodstream.functions import messages as mf


def sentiment_counts(scored: DataFrame) -> DataFrame:
    """Rows per predicted class; a class never predicted has no row."""
    return scored.groupBy("prediction").agg(F.count(F.lit(1)).alias("count"))


def summary_columns(prediction: Column | None = None) -> list[Column]:
    """Aggregate expressions of the one-row summary: total and each class count."""
    p = F.col("prediction") if prediction is None else prediction
    positive = F.count_if(p == float(schemas.POSITIVE))
    negative = F.count_if(p == float(schemas.NEGATIVE))
    neutral = F.count_if(p == float(schemas.NEUTRAL))
    return [positive.alias("positive"), negative.alias("negative"), neutral.alias("neutral")]


def sentiment_summary(scored: DataFrame) -> DataFrame:
    """One row, also for empty input: total, positive, negative, neutral (0 when unseen)."""
    return finish_summary(scored.agg(*summary_columns()))


def finish_summary(counts: DataFrame) -> DataFrame:
    return counts.select(
        (F.col("positive") + F.col("negative") + F.col("neutral")).cast("bigint").alias("total"),
        F.col("positive").cast("bigint").alias("positive"),
        F.col("negative").cast("bigint").alias("negative"),
        F.col("neutral").cast("bigint").alias("neutral"))


def summary_from_counts(counts: DataFrame) -> DataFrame:
    """The one-row summary from per-class count rows (prediction, count)."""
    def pick(cls: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("prediction") == float(cls), F.col("count"))),
                          F.lit(0))
    return finish_summary(counts.agg(pick(schemas.POSITIVE).alias("positive"),
                                     pick(schemas.NEGATIVE).alias("negative"),
                                     pick(schemas.NEUTRAL).alias("neutral")))


def percent(n: Column, total: Column) -> Column:
    """100·n/total rounded to two decimals, halves to even; 0.0 when total is 0."""
    share = F.try_divide(n.cast("double"), total.cast("double"))
    return F.coalesce(F.rint(share * 100.0 * 100.0) / 100.0, F.lit(0.0))


def sentiment_shares(summary: DataFrame) -> DataFrame:
    """Percentages of positive, negative and neutral posts, as the dashboard shows them."""
    return summary.select(percent(F.col("positive"), F.col("total")).alias("positive_pct"),
                          percent(F.col("negative"), F.col("total")).alias("negative_pct"),
                          percent(F.col("neutral"), F.col("total")).alias("neutral_pct"))


def summary_payload(summary: DataFrame) -> DataFrame:
    """The form fields the dashboard receives; integers written as base-10 strings."""
    return summary.select(F.col("total").cast("string").alias("totalTweet"),
                          F.col("positive").cast("string").alias("posetiveTweet"),
                          F.col("negative").cast("string").alias("negativeTweet"),
                          F.col("neutral").cast("string").alias("neutralTweet"))


def filter_sentiment(scored: DataFrame, cls: int = schemas.NEGATIVE) -> DataFrame:
    """Posts predicted as ``cls`` (negative by default)."""
    return scored.where(F.col("prediction") == float(cls))


def project_feed(negative: DataFrame, keep=("sample_id",)) -> DataFrame:
    """The four feed fields: time, cleaned text, picture and username (plus ``keep``)."""
    picture = (F.col("profile_image_url") if "profile_image_url" in negative.columns
               else F.lit(None).cast("string"))
    return negative.select(*keep, "created_at", "text",
                           picture.alias("profile_image_url"), "username")


def first_per_key(df: DataFrame, key: str, order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``key``: the payload of the row smallest by ``order``.

    Runs as a min_by aggregate, so each task first keeps one row per key
    (map-side) and a hot key never gathers all its rows in one task.
    """
    pick = F.min_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order))
    return df.groupBy(key).agg(pick.alias("_first")).select(key, "_first.*")


def nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def first_negative_per_author(negative: DataFrame) -> DataFrame:
    """Each username's first negative post: earliest time, then post id, then sample id.

    Usernames are compared exactly (case-sensitive); rows without one are skipped.
    """
    order = nulls_last("created_at") + nulls_last("post_id") + [F.col("sample_id")]
    return first_per_key(negative.where(F.col("username").isNotNull()), "username", order,
                         ["sample_id", "post_id", "created_at", "text"])


def feed_page(feed: DataFrame, size: int = 10, offset: int = 10) -> DataFrame:
    """Rows offset+1 .. offset+size of the feed, oldest first, with their position.

    Only the first offset+size rows are ranked (a top-k), never the whole feed.
    """
    order = [F.col("created_at").asc_nulls_last(), F.col("post_id").asc_nulls_last(),
             F.col("username").asc()]
    head = feed.orderBy(*order).limit(offset + size)
    numbered = head.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    return numbered.where(F.col("position") > offset).select(
        F.col("position").cast("int").alias("position"), "username", "created_at", "text")


def feed_payload(feed: DataFrame) -> DataFrame:
    """The JSON object sent for each feed entry; NULL fields become JSON null."""
    picture = (F.col("profile_image_url") if "profile_image_url" in feed.columns
               else F.lit(None).cast("string"))
    fields = feed.select("username",
                         mf.utc_offset_text("created_at").alias("created_at"),
                         "text", picture.alias("profile_image_url"))
    return fields.select("username",
                         mf.encode_json("created_at", "username", "text", "profile_image_url")
                         .alias("payload"))
