"""Benchmark items inside training documents, found up to small edits.

A test item of m characters may differ in k = m / 20 of them.  Cut into k + 1
pieces, at least one piece must then appear unchanged, so exact piece hits (found
for all items in one pass over a text) lead to every match; Myers' bit-parallel
edit distance verifies the place around a hit.

Texts are compared in lower case, with every run of other characters than
letters and digits as one space.  The benchmark is sent to the executors in
blocks of bounded size, each compared with all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARS_PER_EDIT = 20
BLOCK_CHARS = 10_000_000

_OTHER = re.compile(r"[\W_]+")


def normalise(text: str) -> str:
    """Words in lower case with one space before, between and after them."""
    return _OTHER.sub(" ", f" {text.lower()} ")


def edit_distance_within(item: str, text: str) -> int:
    """Smallest edit distance between ``item`` and any part of ``text`` (Myers, one step a character)."""
    m, masks = len(item), defaultdict(int)
    for i, c in enumerate(item):
        masks[c] |= 1 << i
    full, top = (1 << m) - 1, 1 << m - 1
    plus, minus, score = full, 0, m
    best = m
    for c in text:
        eq = masks.get(c, 0)
        x = eq | minus
        d0 = ((eq & plus) + plus ^ plus) | x
        up, down = minus | ~(d0 | plus) & full, plus & d0
        if up & top:
            score += 1
        elif down & top:
            score -= 1
            best = min(best, score)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(d0 | up) & full, up & d0
    return best


class Matcher:
    """All pieces of a block of items in one automaton."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.items = [(i, normalise(t)) for i, t in items]
        pieces = defaultdict(list)
        for n, (_, item) in enumerate(self.items):
            if item == " ":
                continue
            count = len(item) // CHARS_PER_EDIT + 1
            cuts = [len(item) * k // count for k in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                pieces[item[a:b]].append((n, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int, int]]:
        """Item ids with their smallest distance, for each item within its number of edits."""
        if not text or not len(self.automaton):
            return []
        text = normalise(text)
        starts = defaultdict(set)
        for end, places in self.automaton.iter(text):
            for n, offset in places:
                starts[n].add(end + 1 - offset)
        return [(self.items[n][0], d) for n, at in sorted(starts.items())
                if (d := self._distance(self.items[n][1], text, sorted(at))) is not None]

    @staticmethod
    def _distance(item: str, text: str, starts: list[int]) -> int | None:
        edits = len(item) // CHARS_PER_EDIT
        best = edits + 1
        low = high = starts[0]
        # Starts that lie close together are one place.
        for s in [*starts[1:], None]:
            if s is not None and s - high <= 2 * edits:
                high = s
                continue
            part = text[max(0, low - edits):high + len(item) + edits]
            best = min(best, 0 if item in part else edit_distance_within(item, part))
            if not best or s is None:
                break
            low = high = s
        return best if best <= edits else None


def _blocks(benchmark: DataFrame) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items in blocks of about ``BLOCK_CHARS`` characters."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= BLOCK_CHARS:
            yield tuple(block)
            block, size = [], 0
    if block:
        yield tuple(block)


@lru_cache(maxsize=4)
def _matcher(items: tuple[tuple[int, str], ...]) -> Matcher:
    """Built once per worker process and block."""
    return Matcher(list(items))


def _finder(block: Broadcast) -> Callable[[Column], Column]:
    hit = pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32())]))

    @F.arrow_udf("array<struct<item_id:bigint,distance:int>>")
    def find(texts: pa.Array) -> pa.Array:
        matcher = _matcher(block.value)
        return pa.array([[{"item_id": i, "distance": d} for i, d in matcher.find(t.as_py())] for t in texts], hit)

    return find


def leaked_items(text: Column, benchmark: DataFrame) -> Column:
    """The benchmark items in a text, as (item_id, distance); empty for none and for null."""
    context = benchmark.sparkSession.sparkContext
    found = [_finder(context.broadcast(block))(text) for block in _blocks(benchmark)]
    return F.concat(F.array().cast("array<struct<item_id:bigint,distance:int>>"), *found)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: ``doc_id``, ``item_id``, ``distance``.

    Items without words match nothing; equal items are reported each; repeated
    documents give repeated rows.
    """
    return (docs.select("doc_id", F.explode(leaked_items(F.col("text"), benchmark)).alias("hit"))
            .select("doc_id", "hit.item_id", "hit.distance"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark item, unchanged."""
    return docs.where(F.size(leaked_items(F.col("text"), benchmark)) == 0)
