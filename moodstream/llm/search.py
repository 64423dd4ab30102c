"""Ranked search: the documents that match each query best, scored exactly in integers.

A term's score in a document grows with how often it occurs there and how rare it is, and
shrinks with the length of the document (the measure known as BM25, in whole numbers).
Queries are cut into tiles with a compact vocabulary of their own.  Each task goes through
its documents some at a time, writes the impact of the tile's terms on them into a dense
matrix and multiplies it with the weights of the tile's queries.  The products are in
float64 for speed, and exact: a matrix of weights holds only as much of a query as keeps its sum
below 2**53; what is left of very long queries goes into further matrices.

A task keeps the best documents of each query, ties by document id, so what is shuffled
depends on the number of queries and tasks only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.arrow_text import PUNCTUATION, hashed_texts

#: A term's impact is below this, however often it occurs.
IMPACT = 1_000_000
#: Sum of weights up to which a query's score is exact in float64.
WEIGHTS = ((1 << 53) - 1) // IMPACT
TILE, CELLS = 64, 1 << 21
BLOCK_CHARS = 4_000_000
SALTS = 64
NO_ID = (1 << 63) - 1


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    return hashed_texts(texts, PUNCTUATION)


def _places(words: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are in the rising vocabulary, and where."""
    at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    own = np.flatnonzero(vocabulary[at] == words)
    return own, at[own]


def _occurrences(texts: pa.Array, vocabulary: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some texts at a time: number of the first, terms in each, and text, term and count of the known ones."""
    for a, words, first in _terms(texts):
        sizes = np.diff(first)
        own, at = _places(words, vocabulary)
        text = np.repeat(np.arange(len(sizes)), sizes)[own]
        cells, times = np.unique(text * len(vocabulary) + at, return_counts=True)
        yield a, sizes, cells // len(vocabulary), cells % len(vocabulary), times


def _statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Number of documents with terms, their terms, and how many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 2, np.int64)
        for batch in batches:
            for _, sizes, _, term, _ in _occurrences(batch.column(0), vocabulary):
                totals[:-2] += np.bincount(term, minlength=len(vocabulary))
                totals[-2:] += np.count_nonzero(sizes), sizes.sum()
        place = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(place), pa.array(totals[place])], ["place", "total"])

    found = (docs.select("text").mapInArrow(count, "place bigint, total bigint")
             .groupBy("place").agg(F.sum("total").alias("total")).toArrow())
    totals = np.zeros(len(vocabulary) + 2, np.int64)
    totals[found["place"].to_numpy()] = found["total"].to_numpy()
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _tiles(query: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[tuple[int, np.ndarray, list[np.ndarray]]]:
    """Tiles of queries: number of the first, the terms they have, and matrices of weights (terms, queries).

    The entries are ordered by query.  Each matrix takes the next ``WEIGHTS`` of a query's weights.
    """
    out = []
    for start in range(0, int(query.max(initial=-1)) + 1, TILE):
        own = slice(*np.searchsorted(query, (start, start + TILE)))
        terms, column = np.unique(term[own], return_inverse=True)
        row, added = query[own] - start, weight[own]
        up_to = np.cumsum(added)
        up_to -= np.append(0, up_to)[np.searchsorted(row, row)]
        matrices = []
        for low in range(0, int(up_to.max(initial=0)), WEIGHTS):
            matrix = np.zeros((len(terms), TILE))
            matrix[column, row] = np.clip(up_to, low, low + WEIGHTS) - np.clip(up_to - added, low, low + WEIGHTS)
            matrices.append(matrix)
        if matrices:
            out.append((start, terms, matrices))
    return out


def _best(query: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores of each query, ties by the lower document id."""
    order = np.lexsort((doc, -score, query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


def _search_block(docs: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """``query`` (its number in the block), ``item_id``, ``doc_id`` and ``score`` of the best documents of each task."""
    texts, ids = queries["text"].combine_chunks(), queries["item_id"].combine_chunks()
    held = [(a + np.repeat(np.arange(len(first) - 1), np.diff(first)), words) for a, words, first in _terms(texts)]
    of_query, words = (np.concatenate([np.zeros(0, t), *x]) for t, x in zip((np.int64, np.uint64), zip(*held) if held else ((), ())))
    vocabulary = np.unique(words)
    schema = docs.select(F.lit(0).alias("query"), F.lit(None).cast(_type_of(ids)).alias("item_id"),
                         F.col("doc_id").cast("bigint"), F.lit(0).cast("bigint").alias("score")).schema
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], schema)
    n_docs, n_terms, holding = _statistics(docs, vocabulary)
    rarity = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)
    cells, times = np.unique(of_query * len(vocabulary) + np.searchsorted(vocabulary, words), return_counts=True)
    tiles = _tiles(cells // len(vocabulary), cells % len(vocabulary), times * rarity[cells % len(vocabulary)])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        least = np.ones(len(texts), np.int64)
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for a, sizes, text, term, times in _occurrences(batch.column("text"), vocabulary):
                length = 100 - 25 + 25 * sizes * n_docs // max(n_terms, 1)
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[text])
                found = [best]
                for start, terms, matrices in tiles:
                    own, column = _places(term, terms)
                    step = max(1, CELLS // len(terms))
                    for low in range(0, len(sizes), step):
                        part = slice(*np.searchsorted(text[own], (low, low + step)))
                        dense = np.zeros((min(step, len(sizes) - low), len(terms)))
                        dense[text[own[part]] - low, column[part]] = impact[own[part]]
                        scores = sum((dense @ m).astype(np.int64) for m in matrices)[:, :len(texts) - start]
                        # Documents that tie with the last place stay in until ids decide.
                        doc, query = np.nonzero(scores >= least[start:start + TILE])
                        found.append(np.stack([query + start, doc_ids[a + low + doc], scores[doc, query]]))
                best = np.concatenate(found, 1)
                best = best[:, _best(*best, k)]
                full = np.flatnonzero(np.bincount(best[0], minlength=len(texts)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, "right") - 1]
        query, doc, score = best
        yield pa.record_batch([pa.array(query, pa.int32()), ids.take(pa.array(query)), pa.array(doc), pa.array(score)],
                              ["query", "item_id", "doc_id", "score"])

    return docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(find, schema)


def _type_of(values: pa.Array) -> str:
    return "bigint" if pa.types.is_integer(values.type) else "string"


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of each query: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    ``docs`` has integer ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``.  Terms are runs of letters,
    digits and characters beyond ASCII; A to Z count as a to z.  Only documents that share a
    term score and are listed, so a query without terms has no rows.  Equal scores are ranked by
    ``doc_id``, null last.  Repeated documents are ranked one by one, repeated queries once; texts
    under one ``item_id`` that differ are ranked apart.

    Queries go to the tasks in blocks of about ``BLOCK_CHARS`` characters; for each block the
    documents are read twice, to count terms and to score.
    """
    queries = queries.select("item_id", "text").where(F.length("text") > 0).distinct()
    chars = queries.agg(F.sum(F.length("text"))).head()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    block_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = reduce(DataFrame.union, (
        _search_block(docs, queries.where(block_of == b).orderBy("item_id", "text").toArrow(), k).select(F.lit(b).alias("block"), "*")
        for b in range(blocks)))
    order = [F.col("score").desc(), "doc_id"]
    for salt in ([F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))], []):
        ranked = F.row_number().over(Window.partitionBy("block", "query", *salt).orderBy(*order))
        found = found.withColumn("rank", ranked).where(F.col("rank") <= k)
    return found.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
