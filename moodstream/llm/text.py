"""Column expressions for words and lines, shared by the operations on texts.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SPACE = " \t\n\x0b\f\r"
SPACE_RUN = "[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Inside a lambda a plain expression is evaluated again for each element;
    a bound variable is not.
    """
    return F.transform(F.array(value), body)[0]


def set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` without columns of these names, and how to rename those that had them back (``withColumnsRenamed``)."""
    taken, back = {c.lower() for c in docs.columns}, {}
    for column in docs.columns:
        if column.lower() in names:
            spare = next(f"{column}_{k}" for k in range(len(taken) + 1) if f"{column}_{k}".lower() not in taken)
            taken.add(spare.lower())
            back[spare] = column
    return docs.withColumnsRenamed({old: new for new, old in back.items()}), back


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE_RUN), "")


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.size(words(text)).cast("long")
