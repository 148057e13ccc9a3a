"""File feeds in a landing folder: configuration, listing and schema inference.

A feed is a folder plus a file-name pattern and a format.  Clinic CSV and
Parquet files share one folder and are told apart by extension, so stray
files there (``.txt``) belong to no feed.

Each feed's schema is inferred from its files before a load and stored next
to its Bronze table, so runs reuse it:

* CSV: every column is text, named by the file's header;
* Parquet: the files' own schemas, merged by name;
* JSON: the known EDI record, plus any new fields the files bring.

A new column widens the stored schema.  A Parquet column whose type differs
from the stored one stops the feed with an error before anything is written.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.edi import CORRUPT, EDI_RECORD


@dataclass(frozen=True)
class FileFeed:
    """One landing feed: where its files are and how to read them."""

    name: str
    folder: str
    fmt: str
    pattern: str
    options: dict[str, str] = field(default_factory=dict)


def default_feeds(landing_root: str) -> dict[str, FileFeed]:
    """The four feeds of the claims landing area, in load order."""
    root = landing_root.rstrip("/")
    return {
        "clinic_csv": FileFeed("clinic_csv", f"{root}/clinic", "csv", "*.csv", {"header": "true"}),
        "clinic_parquet": FileFeed("clinic_parquet", f"{root}/clinic", "parquet", "*.parquet"),
        "hospital": FileFeed("hospital", f"{root}/hospital", "parquet", "*.parquet"),
        "edi_837": FileFeed("edi_837", f"{root}/edi_837", "json", "*.json", {"multiLine": "false"}),
    }


def list_files(spark: SparkSession, feed: FileFeed) -> DataFrame:
    """Path, size and modification time of the feed's files (contents are not read).

    Zero-byte files are not listed by the binary file source.
    """
    try:
        listing = spark.read.format("binaryFile").option("pathGlobFilter", feed.pattern).load(feed.folder)
    except AnalysisException:
        return spark.createDataFrame([], "path string, length bigint, modificationTime timestamp")
    return listing.select("path", "length", "modificationTime")


def landing_listing(spark: SparkSession, feeds: dict[str, FileFeed]) -> DataFrame:
    """Files currently in each feed folder, as a directory listing would show them."""
    parts = [list_files(spark, f).withColumn("feed", F.lit(name)) for name, f in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _csv_header(spark: SparkSession, path: str, options: dict[str, str]) -> list[str]:
    return spark.read.options(**{**options, "header": "true"}).csv(path).columns


def merge_schemas(stored: T.StructType | None, found: T.StructType, feed: str) -> T.StructType:
    """Add ``found``'s new fields to ``stored``; a changed type is an error."""
    if stored is None:
        return found
    fields = list(stored.fields)
    known = {f.name: f for f in stored.fields}
    for f in found.fields:
        if f.name not in known:
            fields.append(f)
        elif known[f.name].dataType != f.dataType and not isinstance(known[f.name].dataType, T.StructType):
            raise ValueError(
                f"feed {feed}: column {f.name} is {f.dataType.simpleString()} in new files "
                f"but {known[f.name].dataType.simpleString()} in the stored schema"
            )
    return T.StructType(fields)


def infer_schema(spark: SparkSession, feed: FileFeed, paths: list[str], stored: T.StructType | None) -> T.StructType:
    """The feed's schema after seeing ``paths``, widened from ``stored``."""
    if feed.fmt == "csv":
        names: list[str] = [f.name for f in stored.fields] if stored else []
        for p in paths:
            for c in _csv_header(spark, p, feed.options):
                if c not in names:
                    names.append(c)
        return T.StructType([T.StructField(n, T.StringType()) for n in names])
    if feed.fmt == "parquet":
        schema = stored
        for p in paths:
            schema = merge_schemas(schema, spark.read.parquet(p).schema, feed.name)
        return schema if schema is not None else T.StructType([])
    base = stored if stored is not None else T.StructType(EDI_RECORD.fields + [T.StructField(CORRUPT, T.StringType())])
    if not paths:
        return base
    seen = spark.read.option("multiLine", "false").json(paths).schema
    extra = [f for f in _nested_new_fields(base, seen)]
    return _widen(base, extra)


def _nested_new_fields(base: T.StructType, seen: T.StructType) -> list[tuple[tuple[str, ...], T.StructField]]:
    """Fields present in ``seen`` but not in ``base``, with their parent path."""
    out: list[tuple[tuple[str, ...], T.StructField]] = []

    def walk(b: T.StructType, s: T.StructType, prefix: tuple[str, ...]) -> None:
        known = {f.name: f for f in b.fields}
        for f in s.fields:
            if f.name not in known:
                if f.name != CORRUPT:
                    out.append((prefix, f))
            elif isinstance(known[f.name].dataType, T.StructType) and isinstance(f.dataType, T.StructType):
                walk(known[f.name].dataType, f.dataType, prefix + (f.name,))

    walk(base, seen, ())
    return out


def _widen(base: T.StructType, extra: list[tuple[tuple[str, ...], T.StructField]]) -> T.StructType:
    def add(st: T.StructType, prefix: tuple[str, ...], new: T.StructField) -> T.StructType:
        if not prefix:
            fields = [f for f in st.fields if f.name != CORRUPT] + [new]
            tail = [f for f in st.fields if f.name == CORRUPT]
            return T.StructType(fields + tail)
        fields = []
        for f in st.fields:
            if f.name == prefix[0] and isinstance(f.dataType, T.StructType):
                fields.append(T.StructField(f.name, add(f.dataType, prefix[1:], new), f.nullable))
            else:
                fields.append(f)
        return T.StructType(fields)

    out = base
    for prefix, new in extra:
        out = add(out, prefix, new)
    return out


@dataclass(frozen=True)
class SchemaStore:
    """Stored feed schemas, one small JSON text table per feed under ``root``."""

    spark: SparkSession
    root: str

    def load(self, feed: str) -> T.StructType | None:
        try:
            rows = self.spark.read.text(f"{self.root}/{feed}").collect()
        except AnalysisException:
            return None
        return T.StructType.fromJson(json.loads(rows[0]["value"])) if rows else None

    def save(self, feed: str, schema: T.StructType) -> None:
        self.spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.root}/{feed}"
        )
