"""Keyed upsert of a batch of claims into a stored claim table.

Stock Spark has no ``MERGE`` on Parquet, so the new table is
``target`` without the rows whose key the batch wins, plus the batch's
winning rows.  Both sides are shuffled on the key (or the batch is broadcast
when the planner finds it small), and the result is written as a new
snapshot by the caller.

Deliveries carry an ordering struct ``_delivery`` so that a batch row
replaces a stored row only when it was delivered later; applying batches out
of order, or the same batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.operators.dedup import DELIVERY_ORDER, KEY, latest_per_key


def with_delivery(claims: DataFrame, order: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Pack the delivery ordering columns into one comparable struct ``_delivery``."""
    return claims.withColumn("_delivery", F.struct(*[F.col(c) for c in order if c in claims.columns]))


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Merge ``batch`` into ``target``; both have the same columns including ``_delivery``.

    The batch must already hold one row per non-NULL key (see
    :func:`claimflow.operators.dedup.latest_per_key`).  A matched key keeps
    whichever row has the greater ``_delivery``; unmatched keys of either side
    stay; NULL-id rows never match and are appended.
    """
    id_col = key[0]
    keyed_batch = batch.filter(F.col(id_col).isNotNull())
    null_batch = batch.filter(F.col(id_col).isNull())
    # NULL-id rows never match; routing them around the join keeps them from
    # all hashing to one shuffle partition.
    null_target = target.filter(F.col(id_col).isNull())
    keyed_target = target.filter(F.col(id_col).isNotNull())
    t = keyed_target.withColumn("_in_target", F.lit(True)).alias("t")
    b = keyed_batch.withColumn("_in_batch", F.lit(True)).alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in key]
    joined = t.join(b, cond, "full_outer")
    take_batch = F.col("t._in_target").isNull() | (
        F.col("b._in_batch").isNotNull() & (F.col("b._delivery") > F.col("t._delivery"))
    )
    merged = joined.select(
        *[F.when(take_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in target.columns]
    )
    return merged.unionByName(null_target).unionByName(null_batch)


def dedupe_batch(claims: DataFrame) -> DataFrame:
    """Reduce a batch of harmonised claims to one winning delivery per key, with ``_delivery``."""
    latest = latest_per_key(claims).drop("deliveries")
    return with_delivery(latest)
