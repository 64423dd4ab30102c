"""Small text files that are replaced in one step, to say which version of something is current.

Writers first complete a new version in a folder of its own and then switch the pointer.  A
reader gets the old text or the new one, never a part, and what it points to is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def write_pointer(spark: SparkSession, path: str, text: str) -> None:
    """Make ``text`` the content of the file at ``path``."""
    jvm, target, draft = spark._jvm, _path(spark, path), _path(spark, f"{path}.{uuid.uuid4().hex}")
    stream = draft.getFileSystem(spark._jsc.hadoopConfiguration()).create(draft)
    stream.write(text.encode())
    stream.close()
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
    options[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), spark._jsc.hadoopConfiguration()).rename(
        draft, target, options)


def read_pointer(spark: SparkSession, path: str) -> str | None:
    """The content of the file at ``path``; None if there is none yet."""
    target = _path(spark, path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(target):
        return None
    stream = files.open(target)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
