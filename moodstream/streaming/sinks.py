"""Delivery of streaming results to the dashboard, and per-batch result tables.

A transport sends form posts and JSON posts.  ``HttpTransport`` retries a
failed send and then raises, which fails the micro-batch so Spark retries it
from the checkpoint (at-least-once delivery).  ``OutboxTable`` writes the
messages to a table in shared storage instead, for offline runs and tests.

Result tables keep one sub-folder per micro-batch (``batch_id=<n>``) written
in overwrite mode, so a replayed batch replaces its own output instead of
adding to it.
"""

from __future__ import annotations

import sys

import json
import time
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


# Ship this module's code with the tasks that use it, so Python workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

class HttpTransport:
    """Form and JSON posts over HTTP with retries."""

    def __init__(self, retries: int = 3, backoff_s: float = 0.5, timeout_s: float = 10.0):
        self.retries, self.backoff_s, self.timeout_s = retries, backoff_s, timeout_s

    def _post(self, url: str, data: bytes, content_type: str) -> None:
        for attempt in range(self.retries + 1):
            try:
                req = urllib.request.Request(url, data=data, headers={"Content-Type": content_type})
                with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                    if resp.status < 300:
                        return
                    raise OSError(f"HTTP {resp.status}")
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(self.backoff_s * (2 ** attempt))

    def send_form(self, url: str, fields: dict) -> None:
        self._post(url, urllib.parse.urlencode(fields).encode("utf-8"),
                   "application/x-www-form-urlencoded")

    def send_json(self, url: str, obj: dict) -> None:
        self._post(url, json.dumps(obj).encode("utf-8"), "application/json")


class OutboxTable:
    """Delivery into a table instead of a server, for offline runs and tests.

    Each micro-batch's messages are written by Spark to ``<path>/<kind>/batch_id=<n>``
    (``kind`` is 'form' or 'json'), so the outbox lives in shared storage,
    the executors holding the rows write them, and a replayed batch replaces
    its own messages.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def deliver(self, payloads: DataFrame, kind: str, url: str, batch_id: int) -> None:
        payloads.select(F.lit(url).alias("url"), "payload").write.mode("overwrite") \
            .parquet(f"{self.path}/{kind}/batch_id={batch_id}")


def read_outbox(spark: SparkSession, outbox: OutboxTable, kind: str) -> list[dict]:
    """The delivered payloads of one kind, oldest batch first."""
    rows = read_batches(spark, f"{outbox.path}/{kind}")
    if rows is None:
        return []
    return [json.loads(r["payload"]) for r in rows.orderBy("batch_id").collect()]


def deliver_json(payloads: DataFrame, transport, url: str, batch_id: int, kind: str = "json") -> None:
    """Send each row's JSON ``payload``: into an outbox table, or as posts from the executors."""
    if isinstance(transport, OutboxTable):
        transport.deliver(payloads, kind, url, batch_id)
        return
    sender = transport.send_form if kind == "form" else transport.send_json

    def send_partition(rows):
        for row in rows:
            sender(url, json.loads(row["payload"]))
    payloads.select("payload").foreachPartition(send_partition)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows as that batch's sub-folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """All batches of a result table, with their batch_id; None when nothing was written."""
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


def latest_batch(df: DataFrame, before: int | None = None) -> DataFrame:
    """Rows of the newest batch (optionally only among batches before ``before``)."""
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    newest = df.agg(F.max("batch_id").alias("_newest"))
    return df.join(newest, df["batch_id"] == newest["_newest"]).drop("_newest")


def previous_batch(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """The newest batch written before ``batch_id``.

    Batch ids follow each other, so the previous batch's folder is read
    directly; only when it is missing are all earlier batches scanned.
    """
    if batch_id == 0:
        return None
    try:
        return spark.read.parquet(f"{table}/batch_id={batch_id - 1}")
    except AnalysisException:
        stored = read_batches(spark, table)
        if stored is None:
            return None
        earlier = stored.where(F.col("batch_id") < batch_id)
        return None if earlier.isEmpty() else latest_batch(earlier).drop("batch_id")
