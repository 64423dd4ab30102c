"""Reductions within Arrow batches that need no shuffle, for use before a keyed shuffle.

Keeping one row per key and batch (10,000 rows by default) cuts what a hot key
sends downstream by that factor.  Each batch is passed on at once, so memory does not
grow with the partition.  Works on streams too, since it keeps no state.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the tasks that use it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_per_key_in_batch(df: DataFrame, key: str) -> DataFrame:
    """Each batch keeps only its first row for every value of ``key``."""

    def keep_first(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.drop_duplicates(subset=[key])

    return df.mapInPandas(keep_first, df.schema)


def _earliest(frame: pd.DataFrame, key: str, order: list[str]) -> pd.DataFrame:
    return frame.sort_values(order, kind="mergesort").drop_duplicates(subset=[key], keep="first")


def earliest_per_key_in_batch(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Each batch keeps, for every value of ``key``, its row smallest by the ``order`` columns.

    ``order`` columns must sort correctly as they are (no NULLs; encode
    "missing last" as a leading flag column).
    """

    def keep_earliest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _earliest(batch, key, order)

    return df.mapInPandas(keep_earliest, df.schema)


def negatives_per_user(scored: DataFrame, negative: float) -> DataFrame:
    """Each batch as one row with its number of messages (``total``), and one for each user with negative ones."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            users = batch.loc[(batch["prediction"] == negative) & batch["username"].notna(), "username"].value_counts()
            yield pd.DataFrame({"total": [True] + [False] * len(users), "username": ["", *users.index],
                                "messages": [len(batch), *users]})

    return scored.select("username", "prediction").mapInPandas(count, "total boolean, username string, messages bigint")


def count_repeats(key_value, frames: Iterator[pd.DataFrame], state):
    """A stateful group function: a user's negative messages, and how many of them are not the user's first."""
    number = sum(int(frame["messages"].sum()) for frame in frames)
    if key_value[0]:
        yield pd.DataFrame({"messages": [number], "negative_messages": [0], "repeats": [0]})
    else:
        repeats = number - (not state.exists)
        state.update((True,))
        yield pd.DataFrame({"messages": [0], "negative_messages": [number], "repeats": [repeats]})


def once_per_key(key: str, order: list[str], columns: list[str]):
    """A stateful group function: emit a key's earliest row the first time the key is seen.

    For ``applyInPandasWithState``: the state holds one flag per key, so a
    key never enters twice, across micro-batches and restarts.
    """

    def pick(key_value, frames: Iterator[pd.DataFrame], state):
        if state.exists:
            return
        best = next(frames)
        for frame in frames:
            best = _earliest(pd.concat([_earliest(best, key, order), frame], ignore_index=True), key, order)
        state.update((True,))
        yield _earliest(best, key, order).head(1)[columns]

    return pick
