"""Schemas and class codes shared by batch and streaming jobs."""

from pyspark.sql import types as T

# Class codes of the three-class sentiment label.
NEUTRAL, POSITIVE, NEGATIVE = 0, 1, 2
CLASS_NAMES = {NEUTRAL: "Neutral", POSITIVE: "Positive", NEGATIVE: "Negative"}

LABELED_CORPUS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

LABELED_POSTS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("username", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

RAW_POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("author_id", T.LongType()),
    T.StructField("lang", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("text", T.StringType()),
])

AUTHORS = T.StructType([
    T.StructField("author_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("profile_image_url", T.StringType()),
    T.StructField("seen_at", T.TimestampType()),
])

# The fixed record schema of a message topic (as a Kafka source delivers it).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

MESSAGE_FIELDS = ["created_at", "text", "tweet_id", "username", "profile_image_url"]

# A topic message: every field is read as a string.
MESSAGE = T.StructType([T.StructField(name, T.StringType()) for name in MESSAGE_FIELDS])

DURATION_FIELDS = ["trigger_execution", "add_batch", "get_batch", "latest_offset",
                   "query_planning", "wal_commit"]

STREAM_PROGRESS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("query_name", T.StringType()),
    T.StructField("workers", T.IntegerType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("trigger_at", T.TimestampType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("input_rows_per_second", T.DoubleType()),
    T.StructField("processed_rows_per_second", T.DoubleType()),
    T.StructField("duration_ms", T.StructType(
        [T.StructField(name, T.LongType()) for name in DURATION_FIELDS])),
])
