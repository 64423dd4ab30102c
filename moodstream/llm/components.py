"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodstream.operators.training import stable


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as one side of a join for which both sides are dealt over the tasks.

    Otherwise Spark gathers each side that looks small on the driver and sends it to all tasks.
    Jobs of many joins then hold many such tables there at once, and these grow with the input.
    """
    return df.hint("merge")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Each round a node takes the smallest parent among its neighbours, then its parent's
    parent, so paths shrink by halves.  Edges and parents stay distributed; only the
    number of changed nodes reaches the driver.  Equal ends, repeated edges and
    an empty table are fine.
    """
    both = stable(edges.select("a", "b").union(edges.select("b", "a")))
    parents = stable(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
        "node", F.least("node", "low").alias("component")))
    while True:
        # A node's own parent and those of its neighbours meet in one aggregate.
        near = both.join(shuffled(parents), both["b"] == parents["node"]).select(F.col("a").alias("node"), "component", F.lit(None).alias("own"))
        lower = (near.union(parents.select("node", "component", F.col("component").alias("own"))).groupBy("node")
                 .agg(F.min("component").alias("lower"), F.max("own").alias("own")))
        above = parents.select(F.col("node").alias("lower"), F.col("component").alias("above"))
        lowest = F.least("lower", "above")
        moved = stable(lower.join(shuffled(above), "lower", "left").select(
            "node", lowest.alias("component"), (lowest != F.col("own")).alias("changed")))
        parents = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return parents
