"""Near-duplicate documents by min-max hashing.

The signature of a document holds the smallest and the largest hash of its three-word shingles
under each of a number of permutations.  Both agree between two documents with a chance close to
their Jaccard similarity, so a permutation gives two values for one pass over the shingles.
Signatures are cut into bands of four values, and documents with a band in common meet.
What meets is compared on the full sets, so there are no false links.

Two documents at the limit of 0.85 share a given band with a chance of 0.51 and miss all 20 with
one of less than one in a million; the more alike they are, the smaller the risk.

Equal sets are one node throughout, whatever the number of their documents.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.llm.arrow_text import mix, shingle_sets
from moodstream.llm.linking import link_buckets
from moodstream.session import checkpoint_root

SHINGLE, PERCENT = 3, 85
BANDS, PERMUTATIONS_A_BAND = 20, 2
CHUNK = 4096

_RANDOM = np.random.default_rng(13)
_FACTORS, _SHIFTS = _RANDOM.integers(0, 1 << 64, (2, BANDS * PERMUTATIONS_A_BAND), np.uint64)
_FACTORS |= np.uint64(1)

#: SQL of a number that tells a row from those with another id or text.
ROW = "xxhash64(doc_id, text) AS row"


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest and largest value of a set under each permutation, as (permutations, 2)."""
    low, high = None, None
    for at in range(0, len(found), CHUNK):
        values = found[at:at + CHUNK] * _FACTORS[:, None] + _SHIFTS[:, None]
        least, most = values.min(1), values.max(1)
        low, high = (least, most) if low is None else (np.minimum(low, least), np.maximum(high, most))
    return np.stack([low, high], 1)


def bands(found: np.ndarray) -> np.ndarray:
    """One number for each band of the signature of a set, different between bands."""
    values = signature(found).reshape(BANDS, -1)
    out = np.arange(BANDS, dtype=np.uint64)
    for column in values.T:
        out = mix(out * np.uint64(3) + column)
    return out


def _signed(texts: pa.Array) -> pa.Array:
    sizes, nodes, keys = [], [], []
    for found in shingle_sets(texts, SHINGLE):
        sizes.append(len(found))
        nodes.append(int.from_bytes(blake2b(found.tobytes(), digest_size=8).digest(), "little", signed=True))
        keys.append(bands(found).view(np.int64) if len(found) else None)
    return pa.StructArray.from_arrays([pa.array(sizes, pa.int32()), pa.array(nodes, pa.int64()),
                                       pa.array(keys, pa.list_(pa.int64()))], ["n", "node", "bands"])


def _shingles(texts: pa.Array) -> pa.Array:
    return pa.array([found.view(np.int64) for found in shingle_sets(texts, SHINGLE)], pa.list_(pa.int64()))


def link_copies(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` (the smallest id that links lead to) and ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows stay.
    A to Z count as a to z.  A text of one or two words has one shingle, all of them; one
    without words, or null, has none, links with nothing and is kept.  A null id comes after all others.
    """
    checkpoint_root(docs.sparkSession)
    signed = (docs.select("doc_id", F.expr(ROW), F.arrow_udf(_signed, "struct<n:int,node:bigint,bands:array<bigint>>")("text").alias("s"))
              .select("doc_id", "row", "s.n", "s.node", "s.bands").checkpoint())
    nodes = (signed.where("n > 0").groupBy("node")
             .agg(F.first("n").alias("n"), F.first("bands").alias("bands"), F.min("row").alias("row"),
                  F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("docs")).checkpoint())
    buckets = nodes.select(F.explode("bands").alias("key"), "node", "n")

    texts, shingles = docs.select(F.expr(ROW), "text"), F.arrow_udf(_shingles, "array<bigint>")

    def sets_of(wanted: DataFrame) -> DataFrame:
        rows = wanted.join(nodes.select("node", "n", "row"), "node")
        return texts.join(rows, "row").dropDuplicates(["node"]).select("node", "n", shingles("text").alias("found"))

    alone = nodes.select("node", F.col("node").alias("component"))
    linked = nodes.select("node", "doc_id", "docs").join(link_buckets(buckets, alone, PERCENT, sets_of), "node").checkpoint()
    groups = (linked.groupBy("component").agg(F.min("doc_id").alias("component_id"), F.sum("docs").alias("docs"))
              .where("docs > 1").select("component", "component_id"))
    of_node = linked.join(groups, "component").select("node", "component_id")
    first = F.coalesce("component_id", "doc_id")
    return (signed.join(of_node, "node", "left")
            .select("doc_id", F.col("n").cast("bigint").alias("n_shingles"), first.alias("component_id"),
                    first.eqNullSafe(F.col("doc_id")).alias("kept")))
