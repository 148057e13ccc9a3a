"""Keep the latest delivery of every claim key.

The key is ``(unified_claim_id, source_system)``.  Deliveries of one key are
ordered by ``_ingested_at``, ``landed_at``, ``landing_file``, then the value
columns, all descending with NULL lowest, and the greatest wins.  Remaining
ties are broken by the source fields in ``_tiebreak``.

This is written as an aggregate rather than a window: ``max`` over a struct
of the ordering columns picks the winner and is computed partially on the
map side, so a key delivered millions of times is reduced before the shuffle
instead of landing whole in one task.  Rows without an id are never merged:
identical copies are grouped only to count them and are expanded again in
bounded chunks, so a huge group of copies never becomes one array.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ("unified_claim_id", "source_system")
DELIVERY_ORDER = (
    "_ingested_at",
    "landed_at",
    "landing_file",
    "patient_id",
    "service_date",
    "total_amount",
    "_tiebreak",
)

# Copies of a NULL-id row are expanded at most this many per generated row.
COPY_CHUNK = 4096


def latest_per_key(
    claims: DataFrame,
    order: Sequence[str] = DELIVERY_ORDER,
    key: Sequence[str] = KEY,
) -> DataFrame:
    """One row per non-NULL key (its winning delivery) plus every NULL-id row.

    Adds ``deliveries``: the key's input row count, or 1 for a NULL-id row.
    Columns of ``claims`` beyond the key and ``order`` ride along with the
    winning delivery.
    """
    id_col = key[0]
    order = [c for c in order if c in claims.columns]
    rest = [c for c in claims.columns if c not in key and c not in order]
    payload = [*order, *rest]
    no_id = F.col(id_col).isNull()
    # NULL-id rows group only with their exact copies.
    copy_of = F.when(no_id, F.struct(*payload)).alias("_copy_of")
    grouped = claims.groupBy(*key, copy_of).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max(F.struct(*payload)).alias("_w"),
    )
    copies = F.when(no_id, F.col("_n")).otherwise(F.lit(1))
    chunked = grouped.select(
        *key,
        "_w",
        "_n",
        copies.alias("_copies"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((copies - 1) / F.lit(COPY_CHUNK)))).alias("_chunk"),
    )
    expanded = chunked.select(
        *key,
        "_w",
        F.when(no_id, F.lit(1).cast("bigint")).otherwise(F.col("_n")).alias("deliveries"),
        F.explode(
            F.array_repeat(
                F.lit(True),
                F.least(F.lit(COPY_CHUNK), F.col("_copies") - F.col("_chunk") * F.lit(COPY_CHUNK)).cast("int"),
            )
        ).alias("_one"),
    )
    return expanded.select(*key, *[F.col(f"_w.{c}").alias(c) for c in payload], "deliveries")
