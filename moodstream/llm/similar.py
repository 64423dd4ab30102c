"""Exact Jaccard join of documents on word n-grams, as linked groups.

Two documents link when their sets of five-word shingles have a Jaccard similarity
of 0.75 or more.  If the shingles of a set are put in any order that is the
same for all sets, the first quarter of two such sets (the prefixes) must share one.  So:

1. Documents with the same prefix and size are one group; only groups are joined.
2. Groups that share a prefix shingle are candidates.  Each is first compared with one
   centre, the one it shares most shingles with, which already links nearly all copies.
3. Groups that share a shingle but are not connected by then are expanded to
   their members and compared, so no link is lost; pairs are left out before only where
   their sizes and the places of the shingle rule out a link.
4. Where many groups share a shingle, which most often comes from a passage that stands in
   otherwise different texts, their members get new prefixes instead, with shingles ordered by
   exact counts among them.

Shingles are ordered by how common they are, rare ones first, so passages that stand in
many texts hardly ever make candidates.  How common they are is counted over all
documents in a table of fixed size; it steers the order alone, never the result.

Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodstream.llm.arrow_text import PIECE, hash_words, mix, shingles, utf8
from moodstream.llm.components import connected_components, shuffled
from moodstream.llm.text import set_aside
from moodstream.session import checkpoint_root

SHINGLE = 5
COUNTER_BITS, SLICES = 22, 64
SALTS = 64
MARKS = 1 << 21
#: A shingle in the prefixes of more groups than this is crowded.
CROWDED = 64
#: So many texts at most are handed to Python at once.
BATCH = 500
BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"

#: SQL of a number that tells one row of a document from others with the same set.
SAMPLE = "xxhash64(doc_id, text) AS sample"


def _sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The set of shingles of each text, rising; a text of fewer words is one shingle."""
    ends = np.cumsum(np.diff(utf8(texts)[1])) // (8 * PIECE)
    cuts = [0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        words, first = hash_words(*utf8(texts.slice(a, b - a)))
        runs = shingles(words, SHINGLE)
        for s, e in zip(first[:-1].tolist(), first[1:].tolist()):
            if e - s >= SHINGLE:
                yield np.unique(runs[s:e - SHINGLE + 1])
            else:
                whole = np.zeros(min(1, e - s), np.uint64)
                for w in words[s:e]:
                    whole = mix(whole + w)
                yield whole


def _common_shingles(docs: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are, from 0 (as most) upwards.

    The counters are added up slice by slice in the tasks; only the finished table reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One byte a counter; what reaches 255 in one task is common in any case.
        counts = np.zeros(1 << COUNTER_BITS, np.uint8)
        for batch in batches:
            for found in _sets(batch.column(0)):
                # A set has no shingle twice, and hardly ever two in one counter.
                at = (found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
                counts[at] += counts[at] < 255
        yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in np.split(counts, SLICES)], pa.binary())],
                              ["slice", "counts"])

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for k, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(counts.as_py(), np.uint8).astype(np.float32)
        for k, counts in sums.items():
            usual = counts.mean() + 6 * np.sqrt(counts.mean()) + 8
            kinds = np.where(counts > usual, 1 + np.log2(np.maximum(counts, 1) / usual), 0).astype(np.uint8)
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([kinds.tobytes()], pa.binary())], ["slice", "counts"])

    schema = "slice int, counts binary"
    slices = dict(docs.select("text").mapInArrow(count, schema).repartition("slice").mapInArrow(rank, schema).collect())
    return np.frombuffer(b"".join(slices.get(k, bytes((1 << COUNTER_BITS) // SLICES)) for k in range(SLICES)), np.uint8)


def _number(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little", signed=True)


def _sketch(found: np.ndarray) -> bytes:
    """Number of shingles in each of about n / 8 classes by hash, at most 255."""
    classes = 1 << max(3, (len(found) // 8).bit_length())
    counts = np.bincount((found & np.uint64(classes - 1)).astype(np.int64), minlength=classes)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _may_link(a: bytes, b: bytes, n_a: int, n_b: int) -> bool:
    """False only for sets that cannot link.

    With a similarity of 0.75 or more, at most a seventh of n_a + n_b shingles are in
    one set alone, and the class sizes differ by no more than that.
    """
    x, y = np.frombuffer(a, np.uint8).astype(int), np.frombuffer(b, np.uint8).astype(int)
    if max(x.max(), y.max()) == 255:
        return True
    while len(x) != len(y):
        if len(x) > len(y):
            x = x.reshape(2, -1).sum(0)
        else:
            y = y.reshape(2, -1).sum(0)
    return 7 * int(np.abs(x - y).sum()) <= n_a + n_b


def _prefixes(common: Broadcast, with_tokens: bool) -> Callable[[str], Column]:
    """Per text: size of its set, number of the set, number of its group, and its prefix or else its sketch."""
    result = pa.struct([("n", pa.int64()), ("node", pa.int64()), ("grp", pa.int64()), ("rare", pa.int32()),
                        ("sketch", pa.binary()), ("prefix", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n:bigint,node:bigint,grp:bigint,rare:int,sketch:binary,prefix:array<bigint>>")
    def prefixes(texts: pa.Array) -> pa.Array:
        rows, tokens, sizes = [], [], []
        for found in _sets(texts):
            n = len(found)
            kinds = common.value[(found >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
            order = np.argsort(kinds, kind="stable")[:n - (3 * n + 3) // 4 + 1]
            prefix = found[order]
            rows.append((n, _number(found.tobytes()), _number(prefix.tobytes() + str(n).encode()),
                         int((kinds[order] == 0).sum()), b"" if with_tokens else _sketch(found)))
            tokens.append(prefix if with_tokens else prefix[:0])
            sizes.append(len(tokens[-1]))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()),
                                         pa.array(np.concatenate([np.zeros(0, np.uint64), *tokens]).view(np.int64)))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), result)] if rows else \
            [pa.array([], f.type) for f in list(result)[:5]]
        return pa.StructArray.from_arrays([*columns, lists], fields=list(result))

    return prefixes


def _sets_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``node``, ``n`` and the set ``found`` of the nodes ``wanted``, each read from the document ``sample``.

    A table of fixed size marks these documents, so only their sets are made and moved;
    others that it lets through by chance drop out in the join.
    """
    marks = np.zeros(MARKS, bool)
    marks[wanted.select(F.pmod("sample", F.lit(MARKS)).alias("place")).distinct().toArrow()["place"].to_numpy()] = True
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    @F.arrow_udf("array<bigint>")
    def sets(samples: pa.Array, texts: pa.Array) -> pa.Array:
        own = pa.array(np.flatnonzero(shared.value[np.asarray(samples) % MARKS]))
        out = np.full(len(texts), None, object)
        for i, found in zip(own.to_pylist(), _sets(texts.take(own))):
            out[i] = found.view(np.int64)
        return pa.array(out, pa.list_(pa.int64()))

    return (docs.selectExpr(SAMPLE, "text").select("sample", sets("sample", "text").alias("found"))
            .where("found IS NOT NULL").join(shuffled(wanted), "sample").select("node", "n", "found"))


def _verified(pairs: DataFrame, docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose sets link.

    Pairs are first filtered by the sketches of their sets, then the sets themselves are compared.
    """
    @F.arrow_udf("boolean")
    def may_link(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
        return pa.array(map(_may_link, *(x.to_pylist() for x in (a, b, n_a, n_b))), pa.bool_())

    known = nodes.select("node", "n", "sketch")
    one, two = (shuffled(known.select(*[F.col(c).alias(f"{c}_{k}") for c in known.columns])) for k in "ab")
    pairs = (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
             .join(one, F.col("a") == F.col("node_a")).join(two, F.col("b") == F.col("node_b"))
             .where(may_link("sketch_a", "sketch_b", "n_a", "n_b")).select("a", "b").checkpoint())
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
              .join(shuffled(nodes.select("node", "n", "sample")), "node").checkpoint())
    found = _sets_of(docs, wanted).checkpoint()
    one, two = (shuffled(found.select(*[F.col(c).alias(f"{c}_{k}") for c in found.columns])) for k in "ab")
    shared_size = F.size(F.array_intersect("found_a", "found_b"))
    return (pairs.join(one, F.col("a") == F.col("node_a")).join(two, F.col("b") == F.col("node_b"))
            .where(100 * shared_size >= 75 * (F.col("n_a") + F.col("n_b") - shared_size))
            .select("a", "b").distinct().checkpoint())


def _with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return (nodes.join(shuffled(connected_components(edges)), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _apart(met: DataFrame) -> DataFrame:
    """The rows of ``met`` whose ``token`` is in several components, with the number of its rows, ``size``."""
    mixed = (met.groupBy("token").agg(F.min("component").alias("c"), F.max("component").alias("d"), F.count(F.lit(1)).alias("size"))
             .where("c < d").select("token", "size"))
    return met.join(shuffled(mixed), "token")


def _meeting(met: DataFrame, name: str) -> DataFrame:
    """Pairs of the column ``name`` that share a token, are in different components and could still link.

    The first shingle that two linked sets share, in the order used, leaves room in both
    for 3/7 of their joint size.  ``fits`` is the largest partner for which a shingle's place does.
    """
    smaller = met.where("n <= fits").select("token", *[F.col(c).alias(f"{c}_b") for c in (name, "n", "fits", "component")])
    return (met.join(shuffled(smaller), "token")
            .where(f"component != component_b AND {name} != {name}_b AND n_b <= n AND n <= fits_b AND n_b <= fits")
            .select(name, f"{name}_b"))


def _by_exact_counts(members: DataFrame, docs: DataFrame) -> DataFrame:
    """``token``, ``node``, ``n``, ``fits`` and ``component``: prefixes of ``members`` by how many of them have a shingle.

    A passage of many texts comes last in them, unless a text has little else.
    """
    sets = _sets_of(docs, members.select("node", "n", "sample")).checkpoint()
    elements = sets.select("node", "n", F.explode("found").alias("token"))
    times = elements.groupBy("token").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    # Shingles of one text alone come first and meet nothing, so their number is enough.
    return (elements.join(shuffled(times), "token").groupBy("node", "n").agg(F.array_sort(F.collect_list(F.struct("times", "token"))).alias("often"))
            .withColumn("alone", F.expr("n - size(often)"))
            .select("node", "n", "alone", F.posexplode(F.expr("slice(often, 1, greatest(0, n - (3 * n + 3) div 4 + 1 - alone))")))
            .select("node", "n", F.col("col.token").alias("token"), F.expr("floor((4 * n - 7 * (pos + alone)) / 3)").alias("fits"))
            .join(shuffled(members.select("node", "component")), "node"))


def _unconnected(shared: DataFrame, linked: DataFrame, docs: DataFrame) -> DataFrame:
    """All pairs of nodes from different components that could still link.

    Two groups that share a shingle of few groups are a pair.  If they share only crowded shingles, both are among
    the groups that have one.  These are dealt again by prefixes in an order that suits them better.
    """
    parts = linked.select("grp", "component").distinct()
    met = _apart(shared.select("token", "grp", "n", "fits").join(shuffled(parts), "grp")).checkpoint()
    pairs = _meeting(met.where(F.col("size") <= CROWDED), "grp")
    # Groups whose members are in several components meet themselves.
    inside = parts.groupBy("grp").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select("grp", F.col("grp").alias("grp_b"))
    members = linked.select("grp", "node", "component")
    pairs = (pairs.union(inside).distinct().join(shuffled(members), "grp")
             .join(shuffled(members.select(*[F.col(c).alias(f"{c}_b") for c in members.columns])), "grp_b")
             .where("component != component_b").select("node", "node_b"))
    crowded = linked.join(shuffled(met.where(F.col("size") > CROWDED).select("grp").distinct()), "grp").checkpoint()
    return pairs.union(_meeting(_apart(_by_exact_counts(crowded, docs)).checkpoint(), "node")).toDF("a", "b")


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Meanwhile, texts go to Python in batches of ``BATCH`` rows, or fewer if the session says so.

    An executor holds each batch several times, in Spark's buffers and in Python, for every task at work.
    """
    own, size = spark.conf.get(BATCH_CONF, None), int(spark.conf.get(BATCH_CONF))
    spark.conf.set(BATCH_CONF, str(min(size, BATCH) if size > 0 else BATCH))
    try:
        yield
    finally:
        if own is None:
            spark.conf.unset(BATCH_CONF)
        else:
            spark.conf.set(BATCH_CONF, own)


def _linked_rows(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``sample``, size of its set ``n`` and ``component``, null without words."""
    with _small_batches(docs.sparkSession):
        return _join(docs)


def _join(docs: DataFrame) -> DataFrame:
    """As ``_linked_rows``.  All steps that hand texts to Python end before it returns."""
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    common = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs))
    sized = (docs.select("doc_id", F.expr(SAMPLE), _prefixes(common, False)("text").alias("s"))
             .select("doc_id", "sample", "s.n", "s.node", "s.grp", "s.sketch").checkpoint())
    nodes = (sized.where("n > 0").groupBy("node").agg(F.first("n").alias("n"), F.first("grp").alias("grp"),
                                                      F.first("sketch").alias("sketch"), F.min("sample").alias("sample")).checkpoint())

    # Rows of common shingles are dealt over salts, so that no task gets all of one shingle.
    tokens = (docs.select(_prefixes(common, True)("text").alias("s")).select("s.grp", "s.n", "s.rare", F.posexplode("s.prefix"))
              .select("grp", F.col("n").cast("int").alias("n"), "rare", F.col("col").alias("token"),
                      F.expr("CAST(floor((4 * n - 7 * pos) / 3) AS int)").alias("fits"),
                      F.when(F.col("pos") < F.col("rare"), 0).otherwise(1 + F.pmod("grp", F.lit(SALTS))).alias("salt")))
    same = Window.partitionBy("token", "salt")
    shared = (tokens.withColumns({"low": F.min("grp").over(same), "high": F.max("grp").over(same)})
              .where("salt > 0 OR low < high").drop("high").distinct().checkpoint())

    # The text that many copies were edited from has the fewest rare shingles among them.
    centres = (shared.where("salt > 0").groupBy("token").agg(F.min(F.struct("rare", "grp")).alias("centre"))
               .select("token", F.col("centre.grp").alias("b")).checkpoint())
    near = (shared.where("salt = 0").select(F.col("grp").alias("a"), F.col("low").alias("b"))
            .union(shared.where("salt > 0").join(shuffled(centres), "token").select(F.col("grp").alias("a"), "b")).where("a != b"))
    stars = (near.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times"))
             .groupBy("a").agg(F.max_by("b", F.struct("times", "b")).alias("b")))
    heads = nodes.groupBy("grp").agg(F.min("node").alias("head"))
    stars = (stars.join(shuffled(heads.select(F.col("grp").alias("a"), F.col("head").alias("x"))), "a")
             .join(shuffled(heads.select(F.col("grp").alias("b"), F.col("head").alias("y"))), "b").select("x", "y"))
    inside = nodes.join(shuffled(heads), "grp").where("node != head").select("node", "head")
    edges = _verified(stars.union(inside).toDF("a", "b"), docs, nodes)
    linked = _with_components(nodes.select("node", "n", "grp", "sample"), edges).checkpoint()
    edges = edges.union(_verified(_unconnected(shared, linked, docs), docs, nodes))

    linked = _with_components(nodes, edges).select("node", "component")
    return sized.select("doc_id", "sample", "n", "node").join(shuffled(linked), "node", "left").drop("node")


def link_similar(docs: DataFrame) -> DataFrame:
    """Per document ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored and repeated rows stay.
    A to Z count as a to z.  A text of one to four words has one shingle, all of them;
    one without words, or null, has none and links with nothing.
    """
    every = _linked_rows(docs)
    lowest = every.where("n > 0").groupBy("component").agg(F.min("doc_id").alias("lowest"))
    return every.join(shuffled(lowest), "component", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("lowest", "doc_id").alias("component_id"))


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of linked texts, the one with the smallest ``doc_id``.

    Null ids come last; among rows with the same id and different texts a hash decides.
    Rows with the same id and text count as one.  Texts without words link with nothing and stay.
    """
    first = (_linked_rows(docs).groupBy(F.coalesce("component", "sample").alias("component"))
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "sample")).alias("first"))
             .select(F.col("first.sample").alias("_sample")))
    held, back = set_aside(docs, "_sample")
    return (held.withColumn("_sample", F.expr("xxhash64(doc_id, text)")).join(shuffled(first), "_sample", "left_semi")
            .dropDuplicates(["_sample"]).drop("_sample").withColumnsRenamed(back))
