"""Jobs that build stored Silver from stored Bronze: a release behind a check of every file, a fresh start, and SQL access."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import checks
from claimflow.operators.harmonise import harmonise_clinic, harmonise_edi, harmonise_hospital, unify_claims
from claimflow.plans import claims as claim_plans
from claimflow.plans.tables_jobs import refresh_gold
from claimflow.sources import bronze
from claimflow.sources.landing import CLINIC_VALUE_COLUMNS, EDI_837, HOSPITAL, LandingLog, LoadReplay, fresh_load, replay
from claimflow.sources.silver import add_claims, current_claims, public_silver, stored_claims
from claimflow.sources.tables import SnapshotTable, fresh_dir, register_tables, session_schema, stored


def gated_release_by_file(spark: SparkSession, data_dir: str, limit: float = 0.03, root: str | None = None) -> DataFrame:
    """Every loaded file with its faulty rows, whether it is released, and the Silver rows that come from it.

    Bronze keeps all files.  A file with more than ``limit`` of its rows
    faulty is held back whole; Silver and Gold are built from the others.
    """
    root = root or fresh_dir(spark, "gated-release")
    loads = replay(LandingLog.read(spark, data_dir))
    loaded = bronze.loaded_files(bronze.load_feeds(loads, root))
    faulty = checks.split_quarantine(claim_plans.claims_with_facts(loads))[1].groupBy("landing_file").agg(F.count(F.lit(1)).alias("faulty_rows"))
    audit = loaded.join(faulty, "landing_file", "left").select(
        "feed", "landing_file", "row_count", F.coalesce("faulty_rows", F.lit(0)).cast("long").alias("faulty_rows")
    )
    audit = stored(audit.withColumn("released", F.col("faulty_rows") / F.col("row_count") <= limit), "file-audit")
    released = audit.filter("released").select("landing_file")
    silver = SnapshotTable(spark, f"{root}/silver")
    silver.commit(stored_claims(claim_plans.unified_claims(loads).join(released, "landing_file", "left_semi")))
    refresh_gold(spark, silver, f"{root}/gold")
    published = silver.read().groupBy(F.col("_delivery.landing_file").alias("landing_file")).agg(F.count(F.lit(1)).alias("published_rows"))
    return audit.join(published, "landing_file", "left").select(
        "feed", "landing_file", "row_count", "faulty_rows", "released", F.coalesce("published_rows", F.lit(0)).alias("published_rows")
    )


def build_silver(spark: SparkSession, tables: dict[str, SnapshotTable], silver_path: str) -> SnapshotTable:
    """Add to Silver what was added to the feeds' Bronze tables and isn't there yet, as one batch.

    The batch is named after the additions it holds, so none is taken twice.
    """
    silver = SnapshotTable(spark, silver_path)
    taken = {name for r in silver.commits().collect() for name in (r["batch"] or "").split()}
    new, parts = [], []
    for feed, table in tables.items():
        additions = {f"{feed}-{r['version']}": r["snapshot"] for r in table.commits().orderBy("version").collect()}
        folders = [folder for name, folder in additions.items() if name not in taken]
        if folders:
            new += [name for name in additions if name not in taken]
            rows = spark.read.parquet(*folders).withColumns({"landing_file": F.col("_ingested_file_name"), "_malformed": F.lit(False)})
            parts.append({HOSPITAL: harmonise_hospital, EDI_837: harmonise_edi}.get(feed, harmonise_clinic)(rows))
    return add_claims(spark, unify_claims(*parts), silver_path, " ".join(new)) if parts else silver


def reset(spark: SparkSession, root: str) -> str:
    """An empty folder for all tables, recorded files and schemas under ``root``, in place of the one before.

    They are wiped together, as none of them makes sense without the others.
    Whoever reads the old tables can go on; their folder is the owner's to clear.
    """
    folder = f"{root}/layers-{uuid.uuid4().hex[:12]}"
    SnapshotTable(spark, f"{root}/current").commit(spark.createDataFrame([(folder,)], "folder string"))
    return folder


def current_folder(spark: SparkSession, root: str) -> str:
    """The folder that holds the tables since the last reset."""
    return SnapshotTable(spark, f"{root}/current").read().first()["folder"]


def silver_reload_after_reset(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Silver after wiping every table and loading everything now in the landing area once."""
    folder = reset(spark, root or fresh_dir(spark, "reset"))
    tables = bronze.load_feeds(fresh_load(LandingLog.read(spark, data_dir)), folder)
    return public_silver(current_claims(build_silver(spark, tables, f"{folder}/silver")))


def _sql_tables(spark: SparkSession, loads: LoadReplay, root: str) -> dict[str, str]:
    """Bronze tables under the names that SQL users know."""
    clinic = SnapshotTable(spark, f"{root}/bronze_clinic")
    clinic.commit(loads.clinic_combined().select(*CLINIC_VALUE_COLUMNS, "_source_format", "_ingested_file_name", "_ingested_at"))
    others = {feed: bronze.load_feed(loads, feed, f"{root}/bronze_{feed}").path for feed in (HOSPITAL, EDI_837)}
    return {"bronze_clinic_claims": clinic.path, "bronze_hospital_claims": others[HOSPITAL], "bronze_edi_837_claims": others[EDI_837]}


def sql_session_schema(spark: SparkSession, data_dir: str, schema: str = "bronze", root: str | None = None) -> DataFrame:
    """Select a SQL schema, count its Bronze tables by their short names, and select the schema before again."""
    tables = _sql_tables(spark, replay(LandingLog.read(spark, data_dir)), root or fresh_dir(spark, "sql-bronze"))
    register_tables(spark, tables, schema)
    with session_schema(spark, schema):
        # The current schema is looked up when a query runs, so the counts are taken here: one row a table.
        rows = [spark.sql(f"SELECT current_schema(), '{name}', count(*) FROM {name}").first() for name in tables]
    return spark.createDataFrame(rows, "current_schema string, table_name string, row_count long")
