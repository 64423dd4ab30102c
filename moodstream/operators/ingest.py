"""From search results to topic messages: search filter, author join, message shape.

The author table is reduced to one current record per id with a max_by
aggregate (partial per task, so a prolific author is no hot spot) before the
join.  The join is a plain equi-join: adaptive execution broadcasts the
reduced author side only when its measured size is under the broadcast
threshold, and otherwise sort-merges, splitting the partition of a hot
author across tasks.  It can split only where no aggregate lies between the
shuffle and the join, so jobs write the reduced authors to a table first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.functions import messages as mf
from moodstream.functions import text as tf
from moodstream.operators import skew

RAW_POST_COLUMNS = ["post_id", "created_at", "fetched_at", "author_id", "lang", "is_retweet", "text"]


def search_posts(posts: DataFrame, terms=("zephyr", "motors"), lang: str | None = "en",
                 exclude_retweets: bool = True) -> DataFrame:
    """Posts holding every term as a whole word (ignoring case), in one language, no reposts.

    The language and repost predicates reach the Parquet scan as pushed filters.
    """
    out = posts
    if lang is not None:
        out = out.where(F.col("lang") == lang)
    if exclude_retweets:
        out = out.where(F.col("is_retweet") == F.lit(False))
    for term in terms:
        out = out.where(tf.contains_word("text", term))
    return out


def dedupe_authors(authors: DataFrame) -> DataFrame:
    """One current record per author id: the snapshot with the latest seen_at."""
    latest = F.max_by(F.struct("username", "profile_image_url", "seen_at"), F.col("seen_at"))
    return authors.groupBy("author_id").agg(latest.alias("_a")).select(
        "author_id", "_a.username", "_a.profile_image_url", "_a.seen_at")


def join_current_authors(posts: DataFrame, current: DataFrame,
                         hot_authors: DataFrame | None = None, salts: int = 32) -> DataFrame:
    """Posts with handle and picture from a table already holding one record per author.

    With ``hot_authors`` (a bounded set, see ``skew.hot_keys``) those
    authors' posts are spread over ``salts`` tasks instead of one.
    """
    fields = current.select("author_id", "username", "profile_image_url")
    if hot_authors is None:
        joined = posts.join(fields, "author_id", "inner")
    else:
        joined = skew.salted_join(posts, fields, "author_id", hot_authors, salts,
                                  spread_by="post_id")
    return joined.select(*posts.columns, "username", "profile_image_url")


def attach_authors(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Posts with their author's current handle and picture; unknown authors dropped.

    Many-to-one on author_id, so repeated posts stay repeated and an author
    with several snapshots never multiplies a post.
    """
    return join_current_authors(posts, dedupe_authors(authors))


def posts_without_author(posts: DataFrame, authors: DataFrame) -> DataFrame:
    """Posts whose author id has no author record.

    The ids are not made distinct first: an aggregate before the join would keep
    adaptive execution from splitting a hot author.
    """
    return posts.join(authors.select("author_id"), "author_id", "left_anti").select(*posts.columns)


def author_periods(authors: DataFrame) -> DataFrame:
    """Author snapshots with the time ``until`` which each is the latest; the first one counts from the start."""
    in_order = Window.partitionBy("author_id").orderBy("seen_at")
    return authors.dropDuplicates(["author_id", "seen_at"]).select(
        "author_id", "username", "profile_image_url", "seen_at",
        F.when(F.lag("seen_at").over(in_order).isNotNull(), F.col("seen_at")).alias("since"),
        F.lead("seen_at").over(in_order).alias("until"))


def authors_at_fetch(posts: DataFrame, periods: DataFrame) -> DataFrame:
    """Posts with their author's handle and picture as they were when the post was fetched.

    ``periods`` comes from ``author_periods``, written to a table so that a hot author's posts can be
    dealt over several tasks.  Each post falls into one period; posts of unknown authors are dropped.
    """
    fetched = F.col("fetched_at")
    own = (posts["author_id"] == periods["author_id"]) & (F.col("since").isNull() | (fetched >= F.col("since"))) & (
        F.col("until").isNull() | (fetched < F.col("until")))
    return posts.join(periods, own).select(*[posts[c] for c in posts.columns], "username", "profile_image_url", "seen_at")


def match_searches(posts: DataFrame, searches: DataFrame, lang: str | None = "en", exclude_retweets: bool = True) -> DataFrame:
    """Every pair of a saved search and a post that it returns: ``search`` and the columns of ``posts``.

    ``searches`` has ``search`` and its ``terms``.  A post is looked up by its words in an index that
    has each search once, under the term that the fewest posts hold; the other terms are then
    compared.  Words are those of ``search_posts``.  A search with a term that is not exactly one
    word, or without terms, returns nothing.
    """
    posts = search_posts(posts, (), lang, exclude_retweets)
    # Only the number of a post travels with each of its words. Posts with equal numbers are told apart by their text below.
    numbered = posts.withColumn("_post", F.xxhash64("post_id", "text"))
    words = numbered.select("_post", F.explode(tf.distinct_words("text")).alias("_word"))
    wanted = (searches.select("search", F.array_distinct(F.transform("terms", F.lower)).alias("_terms"))
              .where(F.size("_terms") > 0).where(F.forall("_terms", tf.is_word)))
    terms = wanted.select(F.explode("_terms").alias("_word")).distinct()
    held = words.groupBy("_word").agg(F.count(F.lit(1)).alias("posts")).join(terms, "_word")
    # A search with a term that no post holds has fewer counted terms than it needs, and returns nothing.
    index = (wanted.select("search", "_terms", F.explode("_terms").alias("_word")).join(held, "_word")
             .groupBy("search", "_terms").agg(F.min(F.struct("posts", "_word")).alias("rarest"), F.count(F.lit(1)).alias("found"))
             .where(F.col("found") == F.size("_terms")).select("search", "_terms", F.col("rarest._word").alias("_word")))
    candidates = words.join(index, "_word").select("_post", "search", "_terms").distinct()
    return (numbered.join(candidates, "_post").where(F.size(F.array_except("_terms", tf.distinct_words("text"))) == 0)
            .select("search", *posts.columns))


def project_message(posts_with_authors: DataFrame) -> DataFrame:
    """The five-field message: UTC time text, raw text, id, handle and picture."""
    return posts_with_authors.select(
        mf.utc_offset_text("created_at").alias("created_at"), "text",
        F.col("post_id").alias("tweet_id"), "username", "profile_image_url")


def encode_message(messages: DataFrame) -> DataFrame:
    """UTF-8 JSON bytes of each message; every key present, NULL as null."""
    return messages.select(
        mf.encode_json("created_at", "text", "tweet_id", "username", "profile_image_url")
        .cast("binary").alias("value"))


def parse_records(records: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """Decode and parse each record's payload into the five message fields."""
    parsed = mf.parse_message(mf.decode_value("value"))
    return records.select(*keep, parsed.alias("_m")).select(*keep, "_m.*")
