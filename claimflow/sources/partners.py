"""Delimited text files of partner clinics, each partner with reader options of its own.

``lines`` has the text lines of the files (landing_file, line_no, landed_at,
line) and ``feeds`` the options of each partner's folder (folder, delimiter,
quote, null_text).  Line 1 of a file is its header, and values bind to columns
by the names there, ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.delimited import split_line
from claimflow.functions.edi import CORRUPT
from claimflow.functions.parsing import PLAIN_DECIMAL_PATTERN, strict_date
from claimflow.sources.tables import SnapshotTable, stored

PARTNER_COLUMNS = ("claim_id", "patient_id", "doctor_id", "encounter_date", "diagnosis_code", "claim_amount", "visit_type", "remark")
WHOLE_NUMBER_PATTERN = r"^-?[0-9]+\z"
#: Column types from narrow to wide; every value fits the last.
TYPES = ("bigint", "double", "date", "string")


def partner_files(lines: DataFrame, feeds: DataFrame) -> DataFrame:
    """The first version of every file in a partner's folder, with the column names of its header and the feed's options."""
    headers = lines.filter("line_no = 1").groupBy("landing_file").agg(F.min(F.struct("landed_at", F.col("line").alias("header"))).alias("first"))
    folder = F.regexp_extract("landing_file", "^(.*)/[^/]*$", 1)
    files = headers.select("landing_file", "first.*", folder.alias("folder")).join(feeds, "folder")
    names = split_line(F.col("header"), F.col("delimiter"), F.col("quote"))
    return files.withColumn("names", F.transform(names, F.lower)).drop("header")


def partner_fields(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per data line of ``files``: its values in header order, or the line in ``_corrupt_record``.

    A line is corrupt with an unclosed quote or another number of fields than
    the header.  Empty fields and the feed's text for a missing value are NULL.
    Empty lines are left out.
    """
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != "")).join(files, ["landing_file", "landed_at"])
    # An explode between the split and later conditions keeps these from splitting each line again.
    data = data.withColumn("fields", F.explode(F.array(split_line(F.col("line"), F.col("delimiter"), F.col("quote")))))
    fits = F.coalesce(F.size("fields") == F.size("names"), F.lit(False))

    def value(text: Column) -> Column:
        return F.when((text != "") & ~text.eqNullSafe(F.col("null_text")), text)

    return data.select(
        "folder", "landing_file", "landed_at", "names", F.when(fits, F.transform("fields", value)).alias("values"), F.when(~fits, F.col("line")).alias(CORRUPT)
    )


def load_partner_files(spark: SparkSession, lines: DataFrame, feeds: DataFrame, path: str) -> SnapshotTable:
    """Add the rows of all partner files not loaded before to the Bronze table at ``path``.

    All values are text.  Besides the claim columns and ``_corrupt_record``, a
    row has its feed, file, load time and the file's arrival.
    """
    table = SnapshotTable(spark, path)
    files = partner_files(lines, feeds)
    if table.exists():
        files = files.join(table.loaded_files().withColumnRenamed("path", "landing_file"), "landing_file", "left_anti")
    files = stored(files, "partner-files")
    if table.exists() and files.isEmpty():
        return table
    values = [F.get("values", F.array_position("names", F.lit(c)).cast("int") - 1).alias(c) for c in PARTNER_COLUMNS]
    rows = partner_fields(lines, files).select(
        *values,
        CORRUPT,
        F.col("folder").alias("_source_feed"),
        F.col("landing_file").alias("_ingested_file_name"),
        F.current_timestamp().alias("_ingested_at"),
        "landed_at",
    )
    table.append(rows, files=files.select(F.col("landing_file").alias("path")))
    return table


def _column_facts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Per feed and column of ``files``: which types hold all its values, how many there are, and the files that name it."""
    values = partner_fields(lines, files).filter(F.col(CORRUPT).isNull())
    value = F.col("pair.value")
    pairs = values.select(F.col("folder").alias("feed"), F.explode(F.arrays_zip(F.col("names").alias("name"), F.col("values").alias("value"))).alias("pair"))
    whole = value.rlike(WHOLE_NUMBER_PATTERN) & value.try_cast("bigint").isNotNull()
    in_rows = pairs.filter(value.isNotNull()).groupBy("feed", F.col("pair.name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("non_null"),
        F.bool_and(whole).alias("bigint"),
        F.bool_and(value.rlike(PLAIN_DECIMAL_PATTERN)).alias("double"),
        F.bool_and(strict_date(value).isNotNull()).alias("date"),
    )
    in_headers = files.select(F.col("folder").alias("feed"), "landed_at", F.explode(F.array_distinct("names")).alias("column_name"))
    in_headers = in_headers.groupBy("feed", "column_name").agg(F.count(F.lit(1)).alias("files"), F.min("landed_at").alias("first_landed_at"))
    return in_headers.join(in_rows, ["feed", "column_name"], "left")


def widen_schemas(spark: SparkSession, lines: DataFrame, feeds: DataFrame, path: str) -> SnapshotTable:
    """Add what partner files not seen before tell about their columns to the schema table at ``path``.

    Only new files are read.  See :func:`partner_schemas` for the schemas.
    """
    table = SnapshotTable(spark, path)
    files = partner_files(lines, feeds)
    if table.exists():
        files = files.join(table.loaded_files().withColumnRenamed("path", "landing_file"), "landing_file", "left_anti")
    files = stored(files, "partner-files")
    if not table.exists() or not files.isEmpty():
        table.append(_column_facts(lines, files), files=files.select(F.col("landing_file").alias("path")))
    return table


def partner_schemas(table: SnapshotTable) -> DataFrame:
    """feed, column_name, data_type, non_null, files and first_landed_at from all that a schema table holds.

    ``data_type`` is the narrowest type that holds every value of the column,
    or string when it has none.  What loads found is merged, so the result is
    the same whatever files came in one load, and in any order.
    """
    merged = table.read().groupBy("feed", "column_name").agg(
        *[F.bool_and(t).alias(t) for t in TYPES[:-1]],
        F.coalesce(F.sum("non_null"), F.lit(0)).alias("non_null"),
        F.sum("files").alias("files"),
        F.min("first_landed_at").alias("first_landed_at"),
    )
    narrowest = F.coalesce(*[F.when(F.col(t), F.lit(t)) for t in TYPES[:-1]], F.lit(TYPES[-1]))
    return merged.select("feed", "column_name", narrowest.alias("data_type"), "non_null", "files", "first_landed_at")


def typed_feed(bronze: DataFrame, schemas: DataFrame, feed: str) -> DataFrame:
    """One partner's Bronze rows without corrupt ones, its columns in the types of its schema."""
    types = {r["column_name"]: r["data_type"] for r in schemas.filter(F.col("feed") == F.lit(feed)).collect()}
    rows = bronze.filter((F.col("_source_feed") == F.lit(feed)) & F.col(CORRUPT).isNull())
    return rows.select(*[F.col(c).cast(types[c]).alias(c) for c in PARTNER_COLUMNS if c in types], *[c for c in bronze.columns if c.startswith("_") and c != CORRUPT])
