"""Positions in an order over all rows of a table, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimflow.sources.tables import stored

#: monotonically_increasing_id() has the partition above this many bits and the row below.
ROW_BITS = 33


def ranked(rows: DataFrame, order: list[Column], rank: str = "rank") -> DataFrame:
    """``rows`` with their position, from 1, in ``order``.

    Spark sorts by ranges.  A row's position is its place in its range and the
    number of rows in the ranges before, of which there is one row each.
    """
    placed = stored(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ranked-rows")
    part = F.shiftright("_place", ROW_BITS)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    inside = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    joined = placed.join(F.broadcast(offsets), part == F.col("_part"))
    return joined.select(*rows.columns, (inside + F.col("_before") + 1).alias(rank))
