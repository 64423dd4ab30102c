"""Exact links of sets that may be alike, without comparing all pairs of them.

Sets link if their Jaccard similarity reaches a limit, that is, if the number of elements that only one
of them has is at most a certain share t of their joint size.  Sets that buckets lead to from one to the next are a
family, and each set is in one family only.  Small families are compared pair by pair.  A large one gets a core: the
elements that most of a few of its sets have.  Let D(X) be the elements that either X or the core has, but not both,
and f(X) = |D(X)| - t |X|.  The set with the smallest f is the centre, C.  Two sets X and Y of the family
link if D(X) and D(Y) have at least (f(X) + f(Y)) / 2 elements in common, so there are two cases:

- f(X) + f(C) <= 0 and f(Y) + f(C) <= 0.  Then both link with C, which needs no comparison.
- Otherwise f(X) + f(Y) > 0, so D(X) and D(Y) share an element.  Elements of one D alone cannot be shared, which leaves
  out most sets that are not alike enough to link with any other.  The rest meet in buckets, one for each of
  the rarest elements of D.  The place of the first one that they share limits how many it can be.

Few pairs are left to compare.  Buckets that are still large get cores of their own in the next round.  No link is lost,
whatever the core.

Sets that are in one component already are not compared, since further links there
change nothing.  The result is thus not every link, but enough to give the same components.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodstream.llm.components import connected_components
from moodstream.operators.training import stable

#: Families of up to so many sets are compared pair by pair.
SMALL = 16
#: The same for buckets around a core, where only what lies beyond the core is compared.
NARROW = 512
#: About so many sets of a family make its core.
CORE = 16


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes`` with the ``component`` of their ``node``, itself if it has no edge."""
    return (nodes.join(connected_components(edges), "node", "left")
            .withColumn("component", F.coalesce("component", "node")))


def _families(buckets: DataFrame) -> DataFrame:
    """Per set that shares a bucket: ``node``, its family as ``key`` and the ``size`` of that."""
    first = buckets.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last").select("key", "b")
    edges = buckets.join(first, "key").where("node != b").select(F.col("node").alias("a"), "b").distinct()
    found = stable(connected_components(edges).withColumnRenamed("component", "key"))
    return found.join(found.groupBy("key").agg(F.count(F.lit(1)).alias("size")), "key")


def pairs_within(met: DataFrame, percent: int, *keys: str) -> DataFrame:
    """Different pairs ``a``, ``b`` of each small bucket that are in different components and could still link.

    Each set is stood for by ``parts`` elements, in an order common to all.  The one that made the bucket is the first
    that the pair shares, and with it a set has ``left`` of them, so the pair shares no more than the smaller ``left``.
    """
    return (met.groupBy(*keys, "key").agg(F.array_sort(F.collect_list(F.struct("n", "node", "component", "parts", "left"))).alias("m"))
            .select(*keys, F.expr("inline(flatten(transform(m, (x, i) -> transform(filter(slice(m, i + 2, size(m)), y -> x.component != y.component "
                                  f"AND {100 + percent}L * (x.parts + y.parts - 2 * least(x.left, y.left)) <= {100 - percent}L * (x.n + y.n)), "
                                  "y -> struct(x.node AS a, y.node AS b)))))")).distinct())


def _linked_pairs(met: DataFrame, around: DataFrame, percent: int) -> DataFrame:
    """Links within small buckets, each pair compared once by what its sets and the ``core`` do not share."""
    pairs = pairs_within(met, percent, "core")
    one, two = (around.select(F.col("key").alias("core"), F.col("node").alias(k), F.col("n").alias(f"n_{k}"), F.col("d").alias(f"d_{k}")) for k in "ab")
    apart = F.expr("size(d_a) + size(d_b) - 2L * size(array_intersect(d_a, d_b))")
    return (pairs.join(one, ["core", "a"]).join(two, ["core", "b"])
            .where((100 + percent) * apart <= (100 - percent) * (F.col("n_a") + F.col("n_b"))).select("a", "b"))


def _around_cores(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``met`` with D as ``d`` and f times 100 + percent.  Small families have no core, so D is the set itself."""
    chosen = met.where((F.col("size") > SMALL) & (F.pmod(F.xxhash64("key", "node"), F.col("size")) < CORE)).select("key", "node")
    # A null beside the elements of each chosen set counts these sets.
    elements = chosen.join(sets, "node").select("key", F.explode(F.array_append("found", F.lit(None))).alias("element"))
    cores = (elements.groupBy("key", "element").agg(F.count(F.lit(1)).alias("times")).groupBy("key")
             .agg(F.collect_list(F.struct("element", "times")).alias("e"), F.max(F.when(F.col("element").isNull(), F.col("times"))).alias("of"))
             .select("key", F.expr("transform(filter(e, x -> x.element IS NOT NULL AND 2 * x.times > of), x -> x.element)").alias("core")))
    core = F.coalesce("core", F.array().cast("array<bigint>"))
    return (met.join(sets, "node").join(cores, "key", "left")
            .select("key", "size", "node", "component", "n", F.concat(F.array_except("found", core), F.array_except(core, "found")).alias("d"))
            .withColumn("f", F.expr(f"{100 + percent}L * size(d) - {100 - percent}L * n")))


def _near_centres(around: DataFrame) -> DataFrame:
    """The sets of large families with their ``centre`` if they link with it by f(X) + f(C) <= 0; these take its component."""
    wide = around.where(F.col("size") > SMALL)
    centres = wide.groupBy("key").agg(F.min(F.struct("f", "node", "component")).alias("c"))
    near = F.expr("f + c.f <= 0")
    return wide.join(centres, "key").select("key", "node", "n", "d", "f", F.when(near, F.col("c.node")).alias("centre"),
                                            F.when(near, F.col("c.component")).otherwise(F.col("component")).alias("component"))


def _further(near: DataFrame, percent: int) -> DataFrame:
    """Buckets for the elements of D, the rarest ones of each set that can still link with one of another component."""
    whole = 100 + percent
    elements = near.select("key", "node", "n", "f", "component", F.col("centre").isNotNull().alias("near"), F.size("d").alias("parts"), F.explode("d").alias("element"))
    times = F.count(F.lit(1)).over(Window.partitionBy("key", "element"))
    # Elements of one set alone come first and meet nothing, so their number is enough.
    often = (elements.withColumn("times", times).where("times > 1").groupBy("key", "node", "n", "f", "component", "near", "parts")
             .agg(F.array_sort(F.collect_list(F.struct("times", "element"))).alias("often"))
             .withColumn("reach", F.expr(f"{2 * whole}L * size(often) - f")))
    # Two sets link only if f of each is within the reach of the other.  Of those near the centre, one at most is in such a pair.
    limits = often.groupBy("key").agg(F.min("f").alias("f_any"), F.min(F.expr("IF(near, NULL, f)")).alias("f_far"),
                                      F.max("reach").alias("reach_any"), F.max(F.expr("IF(near, NULL, reach)")).alias("reach_far"))
    placed = (often.join(limits, "key").withColumn("least", F.expr("IF(near, f_far, f_any)"))
              .where("least <= reach AND f <= IF(near, reach_far, reach_any)")
              .withColumn("common", F.expr(f"greatest(1L, CAST(ceil((f + least) / {2 * whole}.0D - 1e-6) AS bigint))"))
              .withColumn("alone", F.expr("parts - size(often)"))
              .select("key", "node", "n", "component", "parts", "alone",
                      F.posexplode(F.expr("slice(often, 1, CAST(greatest(0L, parts - common + 1 - alone) AS int))"))))
    bucket = Window.partitionBy("core", "key")
    return (placed.select(F.col("key").alias("core"), F.xxhash64("key", "col.element").alias("key"), "node", "n", "component", "parts",
                          F.expr("parts - alone - pos").alias("left"))
            .withColumns({"size": F.count(F.lit(1)).over(bucket), "low": F.min("component").over(bucket), "high": F.max("component").over(bucket)})
            .where("low < high").drop("low", "high"))


def link_buckets(buckets: DataFrame, components: DataFrame, percent: int,
                 sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``components`` joined further, as all links within buckets do.

    ``buckets`` has ``key``, ``node`` and the size ``n`` of its set, no row twice; ``components`` the
    ``node`` and ``component`` known so far.  ``sets_of`` gives ``node``, ``n`` and the array
    ``found`` for a table of nodes.  A set is an array of distinct longs.
    """
    families = stable(_families(buckets).join(components, "node"))
    if families.isEmpty():
        return components
    sets = stable(sets_of(families.select("node")).select("node", "n", "found"))
    links = components.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
    around = stable(_around_cores(families, sets, percent))
    small = around.where(F.col("size") <= SMALL).select(
        F.col("key").alias("core"), "key", "node", "n", "component", F.size("d").alias("parts"), F.size("d").alias("left"))
    while True:
        near = stable(_near_centres(around))
        met = stable(_further(near, percent))
        narrow = met.where(F.col("size") <= NARROW).drop("size")
        links = links.union(near.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")))
        links = links.union(_linked_pairs(narrow if small is None else narrow.unionByName(small), around, percent))
        wide = met.where(F.col("size") > NARROW).select("key", "node", "component", "size")
        if wide.isEmpty():
            return stable(with_components(components.select("node"), links))
        around, small = stable(_around_cores(wide, sets, percent)), None
