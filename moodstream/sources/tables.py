"""Reading the input tables, as batches or as streams.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodstream import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def _stream_glob(path: str) -> str:
    # A file stream source needs a folder or a glob; bracketing the last
    # character turns a single-file path into a glob that matches itself
    # (and still matches a folder of that name).
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table's files, oldest first, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(_stream_glob(table_path(tables_dir, name)))


def stream_files(spark: SparkSession, path: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of any Parquet path (folder, file or glob) with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path if any(c in path for c in "*?[") else _stream_glob(path))


def check_columns(actual: T.StructType, declared: T.StructType, where: str) -> None:
    """Fail when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in actual.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise ValueError(f"{where}: column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise ValueError(f"{where}: column {field.name!r} is {stored[field.name].simpleString()},"
                             f" declared {field.dataType.simpleString()}")


def read_labeled_corpus(spark: SparkSession, path: str,
                        schema: T.StructType = schemas.LABELED_CORPUS) -> DataFrame:
    """Read the labeled corpus with its declared schema, no inference and no casts.

    The file's own schema (its footer, not its rows) is checked first, so a
    file whose columns do not fit fails instead of being silently cast.
    """
    check_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_labeled_csv(spark: SparkSession, paths: str | list[str],
                     schema: T.StructType | None = None) -> DataFrame:
    """Read a labeled corpus kept as CSV with a header (several files may be merged).

    With a schema the rows are parsed in FAILFAST mode, so a row that does not
    fit stops the job; without one the types are inferred, which costs an
    extra pass over the files.
    """
    reader = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(paths)


def read_progress_csv(spark: SparkSession, path: str, stream: str, metric: str,
                      max_workers: int = 8) -> DataFrame:
    """One published-figures CSV (columns Batch, w1..w8) as rows of the progress sheet.

    The files start with a byte-order mark and may end in an all-empty row;
    the mark is stripped from the header and empty rows are kept for the
    reader of the sheet to drop.
    """
    schema = T.StructType([T.StructField("batch", T.IntegerType())] +
                          [T.StructField(f"w{i}", T.IntegerType()) for i in range(1, max_workers + 1)])
    raw = (spark.read.option("header", "true").option("encoding", "UTF-8")
           .option("mode", "FAILFAST").schema(schema).csv(path))
    return raw.select(F.lit(stream).alias("stream"), F.lit(metric).alias("metric"), *schema.fieldNames())
