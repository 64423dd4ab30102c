"""Vectors compressed to short codes: one codebook entry for each of their parts.

The codebooks are learnt by Lloyd's rounds over all vectors.  Each task goes through its
vectors block by block and builds two kinds of trees: one over the parts of the block and one
over the codebook's entries.  Pairs of nodes are compared from the top down.  The boxes around
the nodes bound the distances between what is in them, so entries that cannot be the
nearest to any part of a node are dropped for all of it at once.  A node left with one entry is
assigned whole, by its cached sum; the parts of leaves left with more are compared one
by one.  All arithmetic is on integers, so partitioning never changes a result.

A task returns one sum for each entry and component, whatever the number of its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS, ENTRIES, ROUNDS = 16, 64, 2
SCALE = 256
#: Scaled components are held within this, so that squared distances fit 64 bits.
LIMIT = 1 << 26
BLOCK, LEAF = 2048, 16


class _Tree:
    """Binary trees over ``points`` (trees, n, width), one for each first index.

    A level holds the edges of its nodes within ``order`` and the corners of the boxes around them.
    Node k has the children 2k and 2k + 1 on the next level.
    """

    def __init__(self, points: np.ndarray, leaf: int):
        trees, n, width = points.shape
        flat = points.reshape(-1, width)
        self.order, edges, self.levels = np.arange(len(flat)), np.arange(trees + 1) * n, []
        while True:
            self.points = flat[self.order]
            low = np.minimum.reduceat(self.points, edges[:-1])
            high = np.maximum.reduceat(self.points, edges[:-1])
            self.levels.append((edges, low, high))
            if n <= leaf:
                return
            node = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
            widest = self.points[np.arange(len(flat)), (high - low).argmax(1)[node]]
            self.order = self.order[np.lexsort((widest, node))]
            edges = np.append(np.column_stack([edges[:-1], (edges[:-1] + edges[1:]) // 2]).ravel(), edges[-1])
            n = (n + 1) // 2


def _undecided(data: _Tree, book: _Tree, decide) -> tuple[np.ndarray, np.ndarray]:
    """Go down both trees; ``decide`` gets nodes with one entry left, pairs of leaves are returned."""
    node = entry = np.arange(len(data.levels[0][0]) - 1)
    last = len(data.levels) - 1, len(book.levels) - 1
    for level in range(max(last) + 1):
        (edges, low, high), (_, lower, upper) = data.levels[min(level, last[0])], book.levels[min(level, last[1])]
        apart = np.maximum(np.maximum(lower[entry] - high[node], low[node] - upper[entry]), 0)
        reach = np.maximum(upper[entry] - low[node], high[node] - lower[entry])
        nearest = np.full(len(edges) - 1, np.iinfo(np.int64).max)
        np.minimum.at(nearest, node, (reach ** 2).sum(1))
        possible = (apart ** 2).sum(1) <= nearest[node]
        node, entry = node[possible], entry[possible]
        if level >= last[1]:
            single = np.bincount(node, minlength=len(edges))[node] == 1
            decide(edges[node[single]], edges[node[single] + 1], entry[single])
            node, entry = node[~single], entry[~single]
        if level < last[0]:
            node, entry = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry, 2)
        if level < last[1]:
            node, entry = np.tile(node, 2), np.concatenate([2 * entry, 2 * entry + 1])
    order = np.lexsort((entry, node))
    return node[order], entry[order]


def assign(points: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each part, and per entry the sum of its parts and their number.

    ``points`` is (parts, n, width), ``codebooks`` (parts, entries, width); ties go to the lower index.
    """
    parts, n, width = points.shape
    entries = codebooks.shape[1]
    # A full tree needs a power of two; copies of the last entry never win a tie.
    padded = 1 << (entries - 1).bit_length()
    book = _Tree(np.concatenate([codebooks, np.repeat(codebooks[:, -1:], padded - entries, 1)], 1), 1)
    data = _Tree(points, LEAF)
    index = book.order % padded
    found = np.zeros(parts * n, np.int64)
    sums = np.zeros((parts * padded, width + 1), np.int64)
    cached = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(data.points, 0)])

    def whole(start: np.ndarray, end: np.ndarray, entry: np.ndarray) -> None:
        size = end - start
        found[np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())] = np.repeat(index[entry], size)
        np.add.at(sums, book.order[entry], np.column_stack([cached[end] - cached[start], size]))

    node, entry = _undecided(data, book, whole)
    if len(node):
        edges = data.levels[-1][0]
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        start, end = edges[node], edges[node + 1]
        for k in range(int((end - start).max())):
            at = np.minimum(start + k, end - 1)
            far = ((data.points[at] - book.points[entry]) ** 2).sum(1)
            best = np.repeat(np.minimum.reduceat(far, first), np.diff(np.append(first, len(node))))
            lowest = np.minimum.reduceat(np.where(far == best, index[entry], padded), first)
            own = (start + k < end)[first]
            at, lowest = at[first][own], lowest[own]
            found[at] = lowest
            np.add.at(sums, at // n * padded + lowest, np.column_stack([data.points[at], np.ones(len(at), np.int64)]))
    codes = np.empty(parts * n, np.int64)
    codes[data.order] = found
    return codes.reshape(parts, n), sums.reshape(parts, padded, width + 1)[:, :entries]


def _blocks(vectors: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The scaled parts of some vectors at a time, as (parts, n, width)."""
    for at in range(0, len(vectors), BLOCK):
        part = vectors.slice(at, BLOCK)
        values = part.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        whole = np.clip(np.floor(values * SCALE), -LIMIT, LIMIT).astype(np.int64)
        yield np.ascontiguousarray(whole.reshape(len(part), PARTS, width).transpose(1, 0, 2))


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is present, finite and divides into parts, with ``vector`` as doubles.

    All have the length of the one with the smallest ``vec_id``; vectors of other lengths go too.
    """
    finite = (vectors.withColumn("vector", F.col(column).cast("array<double>"))
              .where(f"size(vector) > 0 AND size(vector) % {PARTS} = 0 AND NOT exists(vector, "
                     "x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))"))
    first = finite.orderBy("vec_id").select(F.size("vector")).head()
    return finite.where(F.size("vector") == (first[0] if first else 0))


def fit_codebooks(vectors: DataFrame, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (parts, entries, width) of ``vectors``, which come from ``usable_vectors``.

    They start as the vectors with the smallest ``vec_id`` and have fewer entries if there are
    fewer vectors.  An entry that no part is nearest to stays as it is.
    """
    start = [r.vector for r in vectors.select("vec_id", "vector").orderBy("vec_id", "vector").limit(entries).collect()]
    if not start:
        return np.zeros((PARTS, 0, 0), np.int64)
    width = len(start[0]) // PARTS
    codebooks = np.concatenate(list(_blocks(pa.array(start, pa.list_(pa.float64())), width)), 1)
    for _ in range(rounds):
        def totals(batches: Iterator[pa.RecordBatch], codebooks=codebooks) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
            for batch in batches:
                for points in _blocks(batch.column(0), width):
                    sums += assign(points, codebooks)[1]
            place = np.flatnonzero(sums)
            yield pa.record_batch([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

        sums = np.zeros((*codebooks.shape[:2], width + 1), np.int64)
        added = (vectors.select("vector").mapInArrow(totals, "place bigint, total bigint")
                 .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
        sums.ravel()[added["place"].to_numpy()] = added["total"].to_numpy()
        count = sums[..., -1:]
        codebooks = np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), codebooks)
    return codebooks


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vectors`` with their ``code``, two hex digits a part, and ``error``, the squared distance to what it stands for."""
    width = codebooks.shape[2]

    @F.arrow_udf("struct<code:string,error:bigint>")
    def encoded(column: pa.Array) -> pa.Array:
        codes, errors = [], [np.zeros(0, np.int64)]
        for points in _blocks(column, width) if width else ():
            found, _ = assign(points, codebooks)
            errors.append(((points - np.take_along_axis(codebooks, found[..., None], 1)) ** 2).sum((0, 2)))
            codes += [row.tobytes().hex() for row in found.T.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(np.concatenate(errors))], ["code", "error"])

    return vectors.withColumn("coded", encoded("vector")).select(*vectors.columns, "coded.*")


def decode(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with the ``vector`` that each ``code`` stands for."""
    @F.arrow_udf("array<double>")
    def decoded(column: pa.Array) -> pa.Array:
        found = [np.frombuffer(bytes.fromhex(c), np.uint8) for c in column.to_pylist()]
        return pa.array([codebooks[np.arange(PARTS), c].ravel() / SCALE for c in found], pa.list_(pa.float64()))

    return codes.withColumn("vector", decoded("code"))


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as decimal numbers joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
