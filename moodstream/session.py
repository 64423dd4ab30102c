"""Session settings and the shared work folder.

Jobs that must cut lineage, keep streaming checkpoints, save models or write
result tables put them under the folder the cluster names in
``spark.checkpoint.dir``.  The setting is read from the session; a folder of
our own is chosen only when it is unset and Spark runs in local mode, as in
tests and single-machine runs.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# only broadcasts a side whose measured size is under the threshold.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "moodstream", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``; when it is unset and the master is local,
    a fresh folder is made and recorded in the session.  On a cluster the
    setting must be given, since a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="moodstream-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables and checkpoints of a job."""
    return "/".join([checkpoint_root(spark), "moodstream", *parts])


def dataset_key(tables_dir: str) -> str:
    """A short stable name for a tables folder, so outputs of different inputs never mix."""
    text = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def run_path(spark: SparkSession, tables_dir: str, job: str, fresh: bool = True) -> str:
    """Folder for one run of a job over one tables folder.

    With ``fresh`` each run gets its own folder, so a re-run never reads
    another run's checkpoint; without it the path is stable and a run
    resumes from the previous checkpoint.
    """
    parts = [dataset_key(tables_dir), job]
    if fresh:
        parts.append(os.urandom(6).hex())
    return work_path(spark, *parts)
