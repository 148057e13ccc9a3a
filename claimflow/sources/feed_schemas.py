"""Schemas found in the rows of each feed, stored per load run and widened by later ones.

Types of the columnar feeds are those of their files, and a column belongs to
the schema once a row has a value for it.  The fields and types of JSON lines
come from the lines themselves, so a field that no code knows is found too.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.sources.landing import EDI_837, LoadReplay
from claimflow.sources.tables import SnapshotTable

#: Columns of the landing log that are not part of a feed's files.
_LOG_COLUMNS = ("landing_file", "landed_at", "source_format", "run_id", "run_at")


def widest(a: T.DataType, b: T.DataType) -> T.DataType:
    """The narrowest type that holds values of both; text when they have nothing else in common."""
    if a == b or isinstance(b, T.NullType):
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        new = {f.name: f.dataType for f in b.fields}
        merged = [T.StructField(f.name, widest(f.dataType, new.pop(f.name, f.dataType))) for f in a.fields]
        return T.StructType(merged + [T.StructField(name, kind) for name, kind in new.items()])
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        return T.ArrayType(widest(a.elementType, b.elementType))
    if isinstance(a, T.NumericType) and isinstance(b, T.NumericType):
        return T.DoubleType()
    return T.StringType()


def _plain(kind: T.DataType) -> T.DataType:
    """A type found in JSON as one to store: decimals are doubles, and mixed values text."""
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name, _plain(f.dataType)) for f in kind.fields])
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_plain(kind.elementType))
    if isinstance(kind, T.VariantType):
        return T.StringType()
    return T.DoubleType() if isinstance(kind, T.DecimalType) else kind


def found_by_run(replay: LoadReplay, feed: str, after_run: int) -> list[tuple[int, T.StructType]]:
    """For each load run after ``after_run``: the schema of the rows it took of a feed.  One small row a run reaches the driver."""
    rows = replay.log.rows_of(feed).join(replay.loaded_versions().drop("feed"), ["landing_file", "landed_at"]).filter(F.col("run_id") > after_run)
    if feed == EDI_837:
        record = F.try_parse_json("line")
        whole = rows.filter(F.schema_of_variant(record).startswith("OBJECT"))
        found = whole.groupBy("run_id").agg(F.schema_of_variant_agg(record).alias("schema")).orderBy("run_id").collect()
        return [(r["run_id"], _plain(T.DataType.fromDDL(r["schema"].replace("OBJECT<", "STRUCT<")))) for r in found]
    columns = [f for f in rows.schema.fields if f.name not in _LOG_COLUMNS]
    present = rows.groupBy("run_id").agg(*[F.bool_or(F.col(f.name).isNotNull()).alias(f.name) for f in columns]).orderBy("run_id").collect()
    return [(r["run_id"], T.StructType([T.StructField(f.name, f.dataType) for f in columns if r[f.name]])) for r in present]


def widen_schemas(replay: LoadReplay, path: str) -> SnapshotTable:
    """Add the schema of each feed after each new load run to the table at ``path`` (feed, run_id, schema as JSON).

    The stored schema is the starting point, and only rows of later runs are read.
    """
    spark = replay.log.runs.sparkSession
    table = SnapshotTable(spark, path)
    latest = {}
    if table.exists():
        newest = table.read().groupBy("feed").agg(F.max_by(F.struct("run_id", "schema"), "run_id").alias("last"))
        latest = {r["feed"]: (r["last"]["run_id"], T.StructType.fromJson(json.loads(r["last"]["schema"]))) for r in newest.collect()}
    rows = []
    for feed in replay.feeds:
        last_run, schema = latest.get(feed, (-1, T.StructType()))
        for run_id, found in found_by_run(replay, feed, last_run):
            schema = widest(schema, found)
            rows.append((feed, run_id, schema.json()))
    if rows or not table.exists():
        table.append(spark.createDataFrame(rows, "feed string, run_id long, schema string").coalesce(1))
    return table


def _leaves(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.StructType):
            out += _leaves(f.dataType, f"{prefix}{f.name}.")
        else:
            out.append((f"{prefix}{f.name}", f.dataType.simpleString()))
    return out


def schema_fields(table: SnapshotTable) -> DataFrame:
    """feed, field, data_type and first_run_id of every field in the stored schemas, nested ones by their path."""
    first: dict[tuple[str, str], int] = {}
    types: dict[tuple[str, str], str] = {}
    for row in table.read().orderBy("run_id").collect():
        for field, kind in _leaves(T.StructType.fromJson(json.loads(row["schema"]))):
            first.setdefault((row["feed"], field), row["run_id"])
            types[row["feed"], field] = kind
    rows = [(feed, field, types[feed, field], run) for (feed, field), run in first.items()]
    return table.spark.createDataFrame(rows, "feed string, field string, data_type string, first_run_id long")
