"""Joins that stay balanced when a few keys hold a large share of the rows.

``hot_keys`` finds the keys holding at least ``min_share`` of the rows: at
most 1/min_share of them, a proven bound, so the set can be broadcast.
``salted_join`` spreads each hot key's rows over ``salts`` buckets on the
many side and repeats only the hot keys' rows of the one side in every
bucket; all other keys join as usual.  Adaptive execution does the same
for batch sort-merge joins, but not inside streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of the rows (at most 1/min_share keys).

    The row total is one number; counting per key is a partial aggregate
    that reads only the key column.
    """
    total = df.count()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(total * min_share)).select(key)


def salted_join(many: DataFrame, one: DataFrame, key: str, hot: DataFrame, salts: int = 32,
                how: str = "inner", spread_by: str | None = None) -> DataFrame:
    """Equi-join on ``key`` with each hot key split over ``salts`` tasks.

    ``many`` is the large side (it may be a stream); ``one`` has few rows per
    key.  ``spread_by`` names a column of ``many`` that spreads a hot key's
    rows (default: a hash of all its columns, so replays salt the same way).
    """
    flags = F.broadcast(hot.select(key).distinct().withColumn("_hot", F.lit(True)))
    spread = F.xxhash64(F.col(spread_by)) if spread_by else F.xxhash64(*[F.col(c) for c in many.columns])
    left = many.join(flags, key, "left").withColumn(
        "_salt", F.when(F.col("_hot"), F.pmod(spread, F.lit(salts))).otherwise(F.lit(0)).cast("int")) \
        .drop("_hot")
    right = one.join(flags, key, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1)))
                           .otherwise(F.array(F.lit(0))))).drop("_hot")
    return left.join(right, [key, "_salt"], how).drop("_salt")
