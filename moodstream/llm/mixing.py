"""Mixing sources to target weights along a training run.

Each source has a weight schedule over training time (0 to 1).  Its integral
decides the source's share of all words taken; its shape decides when they are
read.  Every document gets the training positions at which it is read: the
source's demand for words is accumulated over time, and the inverse of that
function at the document's place in its source is its position.  Sorting by
position gives the training order.

Whole documents are taken, once or several times, up to ``max_repeats``.  The
order within a source is a fixed hash of the document id, so reruns agree.
Running sums are split over hash buckets, so a source of any size is spread
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.text import let, set_aside, word_count
from moodstream.session import checkpoint_root

#: Knots (time, weight), linear in between; the first is at time 0, the last at 1.
Schedule = Sequence[tuple[float, float]]

#: Mean weights 3, 1 and 2: the first kind fades out, the second is steady, the third grows.
FADE_STEADY_GROW: tuple[Schedule, ...] = (
    ((0.0, 4.0), (1.0, 2.0)), ((0.0, 1.0), (1.0, 1.0)), ((0.0, 1.0), (1.0, 3.0)))

DOCS_PER_BUCKET = 20_000


def integrate(schedule: Schedule) -> tuple[float, list[tuple[float, float, float, float]]]:
    """The schedule's integral, and (start time, start weight, slope, integral so far) of each piece."""
    area, pieces = 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        if t1 <= t0 or w0 < 0 or w1 < 0:
            raise ValueError("a schedule needs rising times and weights of at least 0")
        pieces.append((t0, w0, (w1 - w0) / (t1 - t0), area))
        area += (w0 + w1) / 2 * (t1 - t0)
    if not pieces or schedule[0][0] != 0 or schedule[-1][0] != 1 or area <= 0:
        raise ValueError("a schedule must run from 0 to 1 and have a positive integral")
    return area, pieces


def _by_rank(values: list[Column]) -> Column:
    """Schedules are dealt to the sources in turn, so the rank picks one of the values."""
    return F.element_at(F.array(*values), (F.pmod(F.col("rank"), F.lit(len(values))) + 1).cast("int"))


def source_targets(totals: DataFrame, schedules: Sequence[Schedule], budget: float,
                   max_repeats: int) -> DataFrame:
    """Words to take per source: ``budget`` times all words, shared by mean weight.

    ``totals`` has one row per source with ``source`` and ``source_size``.  No target
    exceeds ``max_repeats`` times its source; what is cut off is shared again by weight.
    With sources sorted by the level at which they are full, one running sum finds the
    common level.  The windows see one row per source.
    """
    means = [integrate(s)[0] for s in schedules]
    ranked = totals.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last())) - 1).withColumn("weight", _by_rank([F.lit(m) for m in means]))
    full = F.col("source_size") * max_repeats
    by_level = Window.orderBy("full_at", "rank")
    everything = by_level.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    after = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (ranked.withColumn("full_at", full / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) * budget
                                  - F.coalesce(F.sum(full).over(before), F.lit(0)))
                        / F.sum("weight").over(after))
            .withColumn("level", F.first(F.when(F.col("full_at") > F.col("level"), F.col("level")),
                                         ignorenulls=True).over(everything))
            .select("source", "source_size", "rank",
                    F.least(full.cast("double"), F.coalesce(F.col("level") * F.col("weight"), full.cast("double")))
                    .alias("target")))


def _time_at(share: Column, schedules: Sequence[Schedule]) -> Column:
    """Training time at which a source has been asked for ``share`` of its words."""
    integrals = [integrate(s) for s in schedules]
    piece = "array<struct<t:double,w:double,slope:double,area:double>>"
    pieces = _by_rank([F.array(*[F.struct(*map(F.lit, p)) for p in own]).cast(piece) for _, own in integrals])
    area = share * _by_rank([F.lit(total) for total, _ in integrals])

    def solve(p: Column) -> Column:
        rest = area - p["area"]
        root = F.sqrt(F.greatest(p["w"] * p["w"] + 2 * p["slope"] * rest, F.lit(0.0)))
        return F.least(p["t"] + 2 * rest / F.greatest(p["w"] + root, F.lit(1e-300)), F.lit(1.0))

    return let(F.element_at(F.filter(pieces, lambda p: p["area"] <= area), -1), solve)


def assign_positions(docs: DataFrame, schedules: Sequence[Schedule] = FADE_STEADY_GROW,
                     budget: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; its other columns are kept, but for
    those five names, which are replaced.  ``positions`` are the training times at which
    the document is read, ``taken`` its words times their number.  A document is read
    when the middle of its place in the source comes before the target, so a source
    misses its target by half a document at most.  Texts that are null or without words
    have size 0; rows without a source form one of their own; repeated rows are
    documents of their own.
    """
    checkpoint_root(docs.sparkSession)
    buckets = max(256, -(-docs.count() // DOCS_PER_BUCKET))
    order = F.xxhash64(F.lit("training order"), "doc_id")
    docs, back = set_aside(docs.drop("size", "source_size", "target", "taken", "positions"),
                           "rank", "bucket_size", "_source", "_order", "_bucket", "_before", "_within")
    sized = docs.withColumns({
        "size": word_count(F.col("text")), "_source": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "_order": order, "_bucket": F.pmod(order, F.lit(buckets))})
    # One row per source and bucket; it cuts the lineage, so texts are read twice, not more.
    sums = sized.groupBy("_source", "_bucket").agg(F.sum("size").alias("bucket_size"),
                                                   F.first("source").alias("source")).checkpoint()
    targets = source_targets(sums.groupBy("_source").agg(F.first("source").alias("source"),
                                                         F.sum("bucket_size").alias("source_size")),
                             schedules, budget, max_repeats)
    targets = targets.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    earlier = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    places = (sums.withColumn("_before", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
              .drop("bucket_size", "source").join(targets, "_source"))
    within = (Window.partitionBy("_source", "_bucket").orderBy("_order", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("_before") + F.col("_within") - F.col("size") / 2
    place = lambda r: middle + r * F.col("source_size")
    reads = F.filter(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda r: place(r) < F.col("target"))
    return (sized.withColumn("_within", F.sum("size").over(within)).join(places, ["_source", "_bucket"])
            .withColumn("positions", F.transform(reads, lambda r: _time_at(place(r) / F.col("target"), schedules)))
            .withColumn("taken", F.col("size") * F.size("positions"))
            .drop("_source", "_bucket", "_order", "_before", "_within", "rank").withColumnsRenamed(back))


def mixed_sizes(docs: DataFrame, schedules: Sequence[Schedule] = FADE_STEADY_GROW) -> DataFrame:
    """What the mix takes of each document, in training order; unread documents come last."""
    return (assign_positions(docs.select("doc_id", "text", "source"), schedules)
            .select("doc_id", "source", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id")))


def training_sequence(docs: DataFrame, schedules: Sequence[Schedule] = FADE_STEADY_GROW) -> DataFrame:
    """The documents as they are read, sorted by ``position``; a document read twice has two rows."""
    columns = [c for c in docs.columns if c != "position"]
    return (assign_positions(docs, schedules)
            .select(*columns, F.explode("positions").alias("position")).orderBy("position"))
