"""Tables kept current by merging micro-batches into them by key.

Rows are dealt over a fixed number of buckets by a hash of their key.  A micro-batch reads the
buckets that it has keys for, combines their rows with its own and writes new versions of them; the
other buckets stay as they are.  A pointer file then names the current version of every bucket.
It is switched in one step, so readers see whole batches only, and a batch that is
replayed after a crash starts again from the state before it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.sources.pointers import read_pointer, write_pointer


@dataclass
class MergedTable:
    """A table at ``path`` with one row for each value of the ``key`` columns.

    ``combine`` reduces rows with equal keys to one and keeps the columns, so that it can be applied to
    its own results: sums, extremes or sketches.
    """

    path: str
    key: list[str]
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = 16

    def _state(self, spark: SparkSession) -> dict:
        """Number of the last batch, and the version of each bucket with and without it."""
        text = read_pointer(spark, f"{self.path}/current")
        return json.loads(text) if text else {"batch": -1, "now": {}, "before": {}}

    def _read(self, spark: SparkSession, versions: dict, buckets: list[str]) -> DataFrame | None:
        paths = [f"{self.path}/version={versions[b]}/bucket={b}" for b in buckets if b in versions]
        return spark.read.parquet(*paths) if paths else None

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Combine the ``rows`` of a micro-batch with those stored; merging the latest batch again changes nothing."""
        spark = rows.sparkSession
        state = self._state(spark)
        if batch_id < state["batch"]:
            return
        before = state["before"] if batch_id == state["batch"] else state["now"]
        draft = f"{self.path}/batches/{batch_id}"
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        self.combine(rows).withColumn("bucket", bucket).write.mode("overwrite").parquet(draft)
        added = spark.read.parquet(draft)
        touched = [str(r.bucket) for r in added.select("bucket").distinct().collect()]
        if touched:
            stored, added = self._read(spark, before, touched), added.drop("bucket")
            merged = added if stored is None else self.combine(stored.unionByName(added))
            (merged.withColumn("bucket", bucket).hint("rebalance", F.col("bucket"))
             .write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/version={batch_id}"))
        write_pointer(spark, f"{self.path}/current", json.dumps(
            {"batch": batch_id, "now": before | dict.fromkeys(touched, batch_id), "before": before}))

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The table after the last whole batch; None before the first row."""
        versions = self._state(spark)["now"]
        return self._read(spark, versions, list(versions))
