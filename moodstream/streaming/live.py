"""Live producer and consumer: both run until they are stopped or a query fails.

    python -m moodstream.streaming.live produce /data/tables /data/runs/produce --topic posts.stream --kafka host:9092
    python -m moodstream.streaming.live consume /data/models/bow /data/runs/consume --topic posts.stream \
        --kafka host:9092 --dashboard http://dashboard:5000

Without ``--kafka`` the topic is a folder.  Started again with the same run folder,
each goes on where it stopped.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from moodstream import schemas
from moodstream.operators.training import load_model
from moodstream.sources.tables import stream_table
from moodstream.sources.topic import KafkaTopic, stream_topic
from moodstream.streaming import consumer, jobs, sinks

EVERY = "5 seconds"


def produce(spark: SparkSession, tables_dir: str, run: str, target: str | KafkaTopic, every: str = EVERY) -> None:
    """Publish search results to the topic as their files arrive in ``raw_posts``."""
    posts = stream_table(spark, tables_dir, "raw_posts", schemas.RAW_POSTS)
    jobs.start_publishing(posts, jobs.current_authors(spark, tables_dir), run, target,
                          {"processingTime": every}).awaitTermination()


def consume(spark: SparkSession, model_dir: str, run: str, source: str | KafkaTopic, transport,
            dashboard_url: str = "", every: str = EVERY) -> None:
    """Score the topic's messages with a saved model and keep counts and negative feed up to date."""
    scored = consumer.score_stream(stream_topic(spark, source), load_model(model_dir))
    consumer.run_consumer(scored, run, transport, dashboard_url, {"processingTime": every})


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("role", choices=["produce", "consume"])
    parser.add_argument("input", help="tables folder to publish from, or folder of the saved model")
    parser.add_argument("run", help="shared folder for checkpoints and results")
    parser.add_argument("--topic", required=True, help="topic name, or folder without --kafka")
    parser.add_argument("--kafka", help="bootstrap servers")
    parser.add_argument("--dashboard", default=jobs.DASHBOARD_URL, help="address of the dashboard")
    parser.add_argument("--every", default=EVERY, help="time between micro-batches")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"moodstream {args.role}").getOrCreate()
    topic = KafkaTopic(args.kafka, args.topic) if args.kafka else args.topic
    if args.role == "produce":
        produce(spark, args.input, args.run, topic, args.every)
    else:
        consume(spark, args.input, args.run, topic, sinks.HttpTransport(), args.dashboard, args.every)


if __name__ == "__main__":
    main()
