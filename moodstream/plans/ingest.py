"""Producer-side jobs: search results and authors into topic messages, and topic decoding."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.functions import messages as mf
from moodstream.operators import ingest as ops
from moodstream.operators.training import stable
from moodstream.session import run_path
from moodstream.sources import topic as topics
from moodstream.sources.tables import read_table

SEARCH_TERMS = ("zephyr", "motors")
SEARCH_LANG = "en"
PUBLISH_TOPIC = "posts.stream"
REPLAY_TOPIC = "posts.replay"

RAW_COLUMNS_SQL = "post_id, created_at, fetched_at, author_id, lang, is_retweet, text"

SEARCH_POSTS_SQL = rf"""
SELECT {RAW_COLUMNS_SQL} FROM raw_posts
WHERE lang = 'en' AND is_retweet = false
  AND regexp_matches(lower(text), '(^|[^\p{{L}}\p{{Nd}}_])zephyr([^\p{{L}}\p{{Nd}}_]|$)')
  AND regexp_matches(lower(text), '(^|[^\p{{L}}\p{{Nd}}_])motors([^\p{{L}}\p{{Nd}}_]|$)')"""

DEDUPE_AUTHORS_SQL = """
SELECT author_id, username, profile_image_url, seen_at FROM authors
QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY seen_at DESC) = 1"""

ATTACH_AUTHORS_SQL = f"""
SELECT p.post_id, p.created_at, p.fetched_at, p.author_id, p.lang, p.is_retweet, p.text,
       a.username, a.profile_image_url
FROM raw_posts p JOIN ({DEDUPE_AUTHORS_SQL}) a USING (author_id)"""

POSTS_WITHOUT_AUTHOR_SQL = f"""
SELECT {RAW_COLUMNS_SQL} FROM raw_posts p
WHERE NOT EXISTS (SELECT 1 FROM authors a WHERE a.author_id = p.author_id)"""

PROJECT_MESSAGE_SQL = f"""
SELECT strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S') || '+00:00' AS created_at,
       text, post_id AS tweet_id, username, profile_image_url
FROM ({ATTACH_AUTHORS_SQL})"""

PUBLISH_POSTS_SQL = f"""
SELECT strftime(timezone('UTC', p.created_at), '%Y-%m-%d %H:%M:%S') || '+00:00' AS created_at,
       p.text, p.post_id AS tweet_id, a.username, a.profile_image_url
FROM ({SEARCH_POSTS_SQL}) p JOIN ({DEDUPE_AUTHORS_SQL}) a USING (author_id)"""

# DuckDB: the message fields of a payload that is one JSON object, else NULL.
PARSED_FIELDS_SQL = """
SELECT partition, "offset",
  CASE WHEN ok THEN json_extract_string(v, '$.created_at') END AS created_at,
  CASE WHEN ok THEN json_extract_string(v, '$.text') END AS text,
  CASE WHEN ok THEN json_extract_string(v, '$.tweet_id') END AS tweet_id,
  CASE WHEN ok THEN json_extract_string(v, '$.username') END AS username,
  CASE WHEN ok THEN json_extract_string(v, '$.profile_image_url') END AS profile_image_url
FROM (SELECT partition, "offset", decode(value) AS v,
             CASE WHEN coalesce(json_valid(decode(value)), false)
                  THEN json_type(decode(value)) = 'OBJECT' ELSE false END AS ok
      FROM envelopes)"""

PARSE_MESSAGE_SQL = PARSED_FIELDS_SQL

DECODE_VALUE_SQL = 'SELECT partition, "offset", decode(value) AS value_text FROM envelopes'

INVALID_MESSAGES_SQL = """
SELECT partition, "offset", reason FROM (
  SELECT partition, "offset",
    CASE WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
         WHEN NOT coalesce(json_valid(decode(value)), false) THEN 'malformed'
         WHEN json_type(decode(value)) <> 'OBJECT' THEN 'malformed'
         WHEN json_extract_string(decode(value), '$.text') IS NULL THEN 'no_text'
    END AS reason
  FROM envelopes) WHERE reason IS NOT NULL"""

FORMAT_FEED_TIME_SQL = rf"""
SELECT partition, "offset", created_at,
  CASE WHEN regexp_matches(substr(created_at, 1, 19), '^\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}$')
        AND try_strptime(replace(substr(created_at, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
       THEN strftime(try_strptime(replace(substr(created_at, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                     '%B %d, %H:%M') END AS feed_time
FROM ({PARSED_FIELDS_SQL})"""


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_posts")


def authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "authors")


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "envelopes")


def search_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.search_posts(raw_posts(spark, tables_dir), SEARCH_TERMS, SEARCH_LANG, True)


def dedupe_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.dedupe_authors(authors(spark, tables_dir))


def attach_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = stable(ops.dedupe_authors(authors(spark, tables_dir)))
    return ops.join_current_authors(raw_posts(spark, tables_dir), current)


def posts_without_author(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.posts_without_author(raw_posts(spark, tables_dir), authors(spark, tables_dir))


def project_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.project_message(attach_authors(spark, tables_dir))


def encode_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.encode_message(project_message(spark, tables_dir))


def decode_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return envelopes(spark, tables_dir).select(
        "partition", "offset", mf.decode_value("value").alias("value_text"))


def parse_message(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.parse_records(envelopes(spark, tables_dir))


def invalid_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    reasons = envelopes(spark, tables_dir).select(
        "partition", "offset", mf.invalid_reason("value").alias("reason"))
    return reasons.where(F.col("reason").isNotNull())


def format_feed_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_message(spark, tables_dir).select(
        "partition", "offset", "created_at", mf.format_feed_time("created_at").alias("feed_time"))


def write_topic(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Republish every non-NULL payload as a keyless record of 'posts.replay' and read it back."""
    target = target or run_path(spark, tables_dir, "topics") + "/" + REPLAY_TOPIC
    payloads = envelopes(spark, tables_dir).where(F.col("value").isNotNull()).select("value")
    topics.write_topic(payloads, target, REPLAY_TOPIC)
    return topics.read_topic(spark, target)


def publish(posts: DataFrame, authors_df: DataFrame, target: str, quarantine: str | None,
            topic: str = PUBLISH_TOPIC, authors_are_current: bool = False) -> None:
    """Search, attach authors (quarantining unknown ones), encode and write to the topic.

    ``authors_are_current`` says the author table already holds one current
    record per id, as a long-running producer keeps it, so it is not reduced again.
    """
    found = ops.search_posts(posts, SEARCH_TERMS, SEARCH_LANG, True)
    if quarantine:
        ops.posts_without_author(found, authors_df).write.mode("append").parquet(quarantine)
    current = authors_df if authors_are_current else stable(ops.dedupe_authors(authors_df))
    messages = ops.project_message(ops.join_current_authors(found, current))
    topics.write_topic(ops.encode_message(messages), target, topic)


def read_back_messages(spark: SparkSession, target: str) -> DataFrame:
    """The published records, parsed into message fields with a numeric id."""
    parsed = ops.parse_records(topics.read_topic(spark, target), keep=())
    return parsed.select("created_at", "text", F.col("tweet_id").cast("bigint").alias("tweet_id"),
                         "username", "profile_image_url")


def publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer job: publish matching posts with known authors, then read the topic back."""
    run = run_path(spark, tables_dir, "publish")
    target = f"{run}/{PUBLISH_TOPIC}"
    publish(raw_posts(spark, tables_dir), authors(spark, tables_dir), target, f"{run}/quarantine")
    return read_back_messages(spark, target)


AUTHORS_AT_FETCH_SQL = """
SELECT p.post_id, p.fetched_at, p.author_id, a.username, a.profile_image_url, a.seen_at
FROM (SELECT post_id, fetched_at, author_id, row_number() OVER () AS r FROM raw_posts) p
JOIN (SELECT DISTINCT * FROM authors) a USING (author_id)
QUALIFY row_number() OVER (PARTITION BY r ORDER BY a.seen_at > p.fetched_at,
  CASE WHEN a.seen_at > p.fetched_at THEN epoch_us(a.seen_at) ELSE -epoch_us(a.seen_at) END) = 1"""


def authors_at_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched post with its author's handle and picture at the time of the search."""
    periods = stable(ops.author_periods(authors(spark, tables_dir)))
    return ops.authors_at_fetch(raw_posts(spark, tables_dir).select("post_id", "fetched_at", "author_id"), periods)
