"""Connected components of a graph given as an edge table.

Every node points at a smaller node of its component (at first at itself).  A
round lets each node, and the node it points at, take the least grandparent
among the node's neighbours, and replaces every pointer by its own pointer.
Pointers therefore jump ever further, and long chains need few rounds.

No node's edges are gathered in one place: a round is joins, whose hot keys
adaptive execution splits because both sides are read from stored tables, and
grouped minimums, which are reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.tables import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an edge; component is its least node.

    Edges count in both directions.  Edges with a NULL end are ignored, loops
    and repeats do no harm.  An edge table without rows gives no rows.
    """
    ends = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).filter("a IS NOT NULL AND b IS NOT NULL")
    both = stored(ends.union(ends.select("b", "a")).distinct(), "component-edges")
    pointers = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("parent")), "component-round")
    while True:
        above = pointers.select(F.col("node").alias("parent"), F.col("parent").alias("grandparent"))
        known = stored(pointers.join(above, "parent"), "component-round")
        offers = stored(
            both.join(known.select(F.col("node").alias("b"), "grandparent"), "b").groupBy("a").agg(F.min("grandparent").alias("offer")),
            "component-offers",
        )
        met = known.join(offers.withColumnRenamed("a", "node"), "node")
        taken = met.select("node", F.least("offer", "grandparent").alias("parent"), F.col("parent").alias("before"))
        hooked = met.select(F.col("parent").alias("node"), F.col("offer").alias("parent"), F.lit(None).cast(met.schema["node"].dataType).alias("before"))
        pointers = stored(
            taken.union(hooked).groupBy("node").agg(F.min("parent").alias("parent"), F.max("before").alias("before")),
            "component-round",
        )
        if pointers.filter("parent < before").limit(1).count() == 0:
            return pointers.select("node", F.col("parent").alias("component"))
