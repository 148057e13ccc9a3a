"""Jobs that store layers as tables: Gold refresh and SQL registry.

Tables are committed snapshots (see :mod:`claimflow.sources.tables`), so a
reader never sees a half-written table and a rerun with nothing new changes
no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import summaries
from claimflow.sources.silver import current_claims, public_silver
from claimflow.sources.tables import SnapshotTable, register_tables


def not_yet_stored(claims: DataFrame, silver: SnapshotTable) -> DataFrame:
    """The claims of load runs after the latest one that the stored Silver table holds.

    Rows without an id match nothing, so offering stored ones again would add them again.
    """
    if not silver.exists():
        return claims
    newest = silver.read().agg(F.max("_delivery._ingested_at")).first()[0]
    return claims if newest is None else claims.filter(F.col("_ingested_at") > F.lit(newest))


def refresh_gold(spark: SparkSession, silver: SnapshotTable, gold_root: str) -> dict[str, SnapshotTable]:
    """Rebuild both Gold tables in full from the current Silver, with one shared stamp."""
    current = public_silver(current_claims(silver))
    now = F.lit(spark.range(1).select(F.current_timestamp()).first()[0])
    tables = {
        "gold_financial_summary_daily": summaries.financial_summary_daily(current, now),
        "gold_patient_summary": summaries.patient_summary(current, now),
    }
    out = {}
    for name, df in tables.items():
        table = SnapshotTable(spark, f"{gold_root}/{name}")
        table.commit(df)
        out[name] = table
    return out


def table_versions(spark: SparkSession, tables: dict[str, SnapshotTable]) -> DataFrame:
    """One row per table with its current version, row count and snapshot folder."""
    parts = [
        t.commits().orderBy(F.desc("version")).limit(1).select(
            F.lit(name).alias("table_name"), "version", "rows", F.col("snapshot").alias("location"), "committed_at"
        )
        for name, t in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def expose_to_sql(spark: SparkSession, tables: dict[str, SnapshotTable], schema: str = "claims") -> DataFrame:
    """Register every table under ``schema`` and count each one through SQL."""
    listing = register_tables(spark, {name: t.path for name, t in tables.items()}, schema)
    counts = [
        spark.sql(f"SELECT '{name}' AS table_name, count(*) AS sql_rows FROM {schema}.{name}") for name in tables
    ]
    counted = counts[0]
    for c in counts[1:]:
        counted = counted.unionByName(c)
    return listing.join(counted, "table_name")
