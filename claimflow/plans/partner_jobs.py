"""Jobs over the files of partner clinics.

Each takes a Spark session and the folder with the tables ``partner_feeds``
and ``partner_file_lines``.  Tables are stored under a path that may be given;
a job that finds its table there loads only what is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.edi import CORRUPT
from claimflow.operators.harmonise import PARTNER, harmonise_clinic
from claimflow.plans.tables_jobs import refresh_gold
from claimflow.sources import partners
from claimflow.sources.silver import add_claims, current_claims, public_silver
from claimflow.sources.tables import SnapshotTable, fresh_dir


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    lines, feeds = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("partner_file_lines", "partner_feeds"))
    return lines, feeds


def partner_file_ingest(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The Bronze table of all partner files, each read with its feed's options, columns bound by header name."""
    table = partners.load_partner_files(spark, *_tables(spark, data_dir), table_path or fresh_dir(spark, "bronze-partners"))
    return table.read().drop("landed_at")


def partner_schema_inference(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """The typed schema of each partner feed, widened by files that add columns or wider values."""
    return partners.partner_schemas(partners.widen_schemas(spark, *_tables(spark, data_dir), table_path or fresh_dir(spark, "partner-schemas")))


def partner_claims_silver(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Partner claims as they stand in Silver after loading new files; both Gold tables follow.

    ``root`` may hold the Silver table of other sources, whose rows stay as
    they are.  Each addition to Bronze is one batch for Silver, so a job that
    stopped in between goes on where it was.
    """
    root = root or fresh_dir(spark, "partner-claims")
    bronze = partners.load_partner_files(spark, *_tables(spark, data_dir), f"{root}/bronze_partners")
    silver = SnapshotTable(spark, f"{root}/silver")
    for addition in bronze.commits().orderBy("version").collect():
        rows = spark.read.parquet(addition["snapshot"]).filter(F.col(CORRUPT).isNull())
        # A partner's deliveries are ordered by arrival, whenever they were loaded.
        rows = rows.withColumns({"landing_file": F.col("_ingested_file_name"), "_ingested_at": F.col("landed_at")})
        silver = add_claims(spark, harmonise_clinic(rows, source=PARTNER), silver.path, f"partners-{addition['version']}")
    refresh_gold(spark, silver, f"{root}/gold")
    return public_silver(current_claims(silver)).filter(F.col("source_system") == F.lit(PARTNER))
