"""Silver as a table of appended deliveries.

A batch of claims is reduced to its latest delivery per claim key and added to
the table; nothing stored before is read or written.  Readers take the latest
delivery of each key over all additions.  ``compact`` writes that result as one
snapshot, which readers then take as it is.

Deliveries carry an ordering struct ``_delivery``, so batches may come in any
order.  A batch of one source adds only rows of that source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators.dedup import KEY, latest_per_key
from claimflow.operators.harmonise import CLAIM_COLUMNS
from claimflow.operators.upsert import dedupe_batch
from claimflow.sources.tables import SnapshotTable

SILVER_STORED_COLUMNS = (*CLAIM_COLUMNS, "_delivery", "_silver_processed_at")


def stored_claims(claims: DataFrame) -> DataFrame:
    """The latest delivery per key of harmonised claims, in the columns of the Silver table."""
    return dedupe_batch(claims).withColumn("_silver_processed_at", F.current_timestamp()).select(*SILVER_STORED_COLUMNS)


def add_claims(spark: SparkSession, claims: DataFrame, silver_path: str, batch: str) -> SnapshotTable:
    """Add a batch of harmonised claims to the Silver table at ``silver_path``, which the first batch creates.

    ``batch`` names what was loaded; adding the same batch again does nothing.
    """
    table = SnapshotTable(spark, silver_path)
    head = table.head()
    if head is None or not table.has_batch(batch):
        rows = stored_claims(claims)
        if head is None:
            table.commit(rows, batch)
        else:
            table.append(rows, batch)
    return table


def latest_deliveries(rows: DataFrame) -> DataFrame:
    """The latest delivery of each key among stored rows, and every row without an id."""
    return latest_per_key(rows, order=("_delivery",)).select(*SILVER_STORED_COLUMNS)


def current_claims(table: SnapshotTable) -> DataFrame:
    """One row per claim key and every row without an id, as stored."""
    return table.read() if len(table.snapshots()) == 1 else latest_deliveries(table.read())


def replaced_claims(table: SnapshotTable, batch: str) -> DataFrame:
    """Claims (CLAIM_COLUMNS) that stopped counting, or never did, because of the batch ``batch``.

    For each key of the batch that was stored before, that is the earlier one
    of the delivery that counted until then and the batch's own.
    """
    new = table.added(batch).select(*KEY, F.col("_delivery").alias("_new"))
    # A delivery holds the claim's values, so only keys and deliveries are shuffled.
    met = table.read(before=batch).select(*KEY, F.col("_delivery").alias("_old")).join(new, list(KEY))
    both = met.groupBy(*KEY).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    earlier = both.withColumn("_earlier", F.when(F.col("_old") < F.col("_new"), F.col("_old")).otherwise(F.col("_new")))
    return earlier.select(*[c if c in KEY else F.col(f"_earlier.{c}").alias(c) for c in CLAIM_COLUMNS])


def compact(table: SnapshotTable) -> None:
    """Store the current claims as one snapshot, so that reading them takes no shuffle."""
    if len(table.snapshots()) > 1:
        table.commit(current_claims(table).select(*SILVER_STORED_COLUMNS))


def public_silver(stored: DataFrame) -> DataFrame:
    """Stored claims without their delivery bookkeeping."""
    return stored.select(*CLAIM_COLUMNS, "_silver_processed_at")
