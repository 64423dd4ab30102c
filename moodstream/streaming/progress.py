"""Capture one progress record per micro-batch of every streaming query.

The listener runs on the Spark driver, where progress events originate; it
holds one small record per micro-batch until they are written out as a
table with the progress-record schema, which the progress analytics read.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from moodstream import schemas

_DURATION_KEYS = {"trigger_execution": "triggerExecution", "add_batch": "addBatch",
                  "get_batch": "getBatch", "latest_offset": "latestOffset",
                  "query_planning": "queryPlanning", "wal_commit": "walCommit"}


def _rate(value):
    if value is None or value != value:
        return None
    return float(value)


class ProgressRecorder(StreamingQueryListener):
    """Keeps each query progress event as one record (run, query, workers, batch, rates, durations)."""

    def __init__(self, workers: int = 1):
        self.workers = workers
        self.records: list[tuple] = []
        self._seen: set[tuple] = set()
        self._lock = threading.Lock()

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        p = event.progress
        durations = p.durationMs or {}
        trigger_at = dt.datetime.fromisoformat(p.timestamp.replace("Z", "+00:00"))
        record = (
            p.runId.int % (1 << 63) if hasattr(p.runId, "int") else hash(str(p.runId)) % (1 << 63),
            p.name, self.workers, int(p.batchId), trigger_at, int(p.numInputRows),
            None if p.batchId == 0 else _rate(p.inputRowsPerSecond),
            _rate(p.processedRowsPerSecond) or 0.0,
            tuple(durations.get(k) for k in _DURATION_KEYS.values()))
        with self._lock:
            self.records.append(record)
            self._seen.add((p.name, int(p.batchId)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass

    def wait_for(self, queries: list[StreamingQuery], timeout_s: float = 10.0) -> None:
        """Wait until the events of every finished batch of ``queries`` have arrived.

        Events come in order, so the latest batches stand for all; raises
        TimeoutError if they do not arrive in time.
        """
        deadline = time.time() + timeout_s
        want = {(q.name, p["batchId"]) for q in queries for p in (q.recentProgress or [])}
        while time.time() < deadline:
            with self._lock:
                if want <= self._seen:
                    return
            time.sleep(0.1)
        raise TimeoutError(f"progress events missing after {timeout_s} s")

    def totals(self) -> tuple[Counter, Counter]:
        """Micro-batches and input rows by query name, over the records held."""
        batches, rows = Counter(), Counter()
        with self._lock:
            for _, name, _, _, _, num_input_rows, *_ in self.records:
                batches[name] += 1
                rows[name] += num_input_rows
        return batches, rows

    def to_frame(self, spark: SparkSession) -> DataFrame:
        with self._lock:
            return spark.createDataFrame(list(self.records), schemas.STREAM_PROGRESS)

    def flush(self, spark: SparkSession, path: str) -> None:
        """Append the records held so far to a progress table and forget them.

        Call it from the thread that runs the queries (for example between
        waits), so a long run never holds more than one interval of records.
        """
        with self._lock:
            taken, self.records = self.records, []
        if taken:
            spark.createDataFrame(taken, schemas.STREAM_PROGRESS).write.mode("append").parquet(path)

    def write(self, spark: SparkSession, path: str) -> DataFrame:
        """Append the remaining records to a progress table and return the whole table."""
        self.flush(spark, path)
        return spark.read.parquet(path)


def worker_count(spark: SparkSession) -> int:
    """Executors the session asked for (1 in local mode)."""
    if spark.sparkContext.master.startswith("local"):
        return 1
    return int(spark.sparkContext.getConf().get("spark.executor.instances", "1"))


def record_progress(spark: SparkSession, workers: int | None = None) -> ProgressRecorder:
    """Start recording every streaming query's progress in this session."""
    recorder = ProgressRecorder(worker_count(spark) if workers is None else workers)
    spark.streams.addListener(recorder)
    return recorder
