"""Incremental Bronze ingestion from landing folders with Structured Streaming.

Each feed is one streaming query with its own checkpoint and its own Bronze
folder, run with ``availableNow``: it loads every file not loaded before and
stops.  The file source's checkpoint remembers loaded paths, so a rerun adds
nothing and a file rewritten under a loaded name is ignored.

* Parquet and JSON feeds stream straight into a Parquet sink, read with the
  feed's stored schema (JSON in permissive mode, keeping malformed lines in
  ``_corrupt_record``).
* CSV binds columns by header name, which the CSV reader does not do across
  files, so the stream carries only file paths (``binaryFile`` without
  contents); each micro-batch reads its files grouped by header, stacks
  them by name and overwrites its own ``_load_id`` partition, which makes a
  replayed batch harmless.

Every Bronze row gets ``_source_feed``, ``_ingested_file_name`` and
``_ingested_at`` (the micro-batch time).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimflow.functions.edi import CORRUPT
from claimflow.sources.files import FileFeed, SchemaStore, infer_schema, list_files

LOAD_PARTITION = "_load_id"

# Schema of Spark's binary file source; only ``path`` is selected, so contents are never read.
BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


@dataclass(frozen=True)
class BronzeLayout:
    """Where Bronze tables, checkpoints and stored schemas live."""

    root: str

    def table(self, feed: str) -> str:
        return f"{self.root}/tables/{feed}"

    def checkpoint(self, feed: str) -> str:
        return f"{self.root}/checkpoints/{feed}"

    def schemas(self) -> str:
        return f"{self.root}/schemas"


def read_bronze(spark: SparkSession, layout: BronzeLayout, feed: str) -> DataFrame:
    """A feed's Bronze table; columns added by later files read NULL in older rows."""
    df = spark.read.option("mergeSchema", "true").parquet(layout.table(feed))
    return df.drop(LOAD_PARTITION) if LOAD_PARTITION in df.columns else df


def _loaded_paths(spark: SparkSession, layout: BronzeLayout, feed: str) -> DataFrame:
    try:
        return read_bronze(spark, layout, feed).select(F.col("_ingested_file_name").alias("path")).distinct()
    except AnalysisException:
        return spark.createDataFrame([], "path string")


def new_files(spark: SparkSession, feed: FileFeed, layout: BronzeLayout) -> list[str]:
    """Paths of the feed not yet in its Bronze table (used for schema inference only)."""
    listing = list_files(spark, feed).select("path")
    fresh = listing.join(_loaded_paths(spark, layout, feed), "path", "left_anti")
    return [r["path"] for r in fresh.collect()]


def _audit(df: DataFrame, feed: str, file_col) -> DataFrame:
    return df.withColumns(
        {
            "_source_feed": F.lit(feed),
            "_ingested_file_name": file_col,
            "_ingested_at": F.current_timestamp(),
        }
    )


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def feed_stream(spark: SparkSession, feed: FileFeed, schema: T.StructType, max_files: int = 1000) -> DataFrame:
    """A Parquet or JSON feed as a streaming DataFrame with its audit columns; malformed JSON lines are kept as text."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", feed.pattern).option("maxFilesPerTrigger", max_files)
    reader = reader.options(**feed.options)
    if feed.fmt == "json":
        reader = reader.option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
    stream = reader.format(feed.fmt).load(feed.folder)
    return _audit(stream, feed.name, F.col("_metadata.file_path"))


def _ingest_columnar(spark: SparkSession, feed: FileFeed, layout: BronzeLayout, schema: T.StructType, max_files: int) -> None:
    query = (
        feed_stream(spark, feed, schema, max_files)
        .writeStream.format("parquet")
        .option("path", layout.table(feed.name))
        .option("checkpointLocation", layout.checkpoint(feed.name))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def _read_csv_by_header(spark: SparkSession, paths: list[str], options: dict[str, str]) -> tuple[DataFrame | None, list[str]]:
    """Read CSV files so that values bind to their own header names."""
    options = {**options, "header": "true"}
    groups: dict[tuple[str, ...], list[str]] = {}
    for p in paths:
        header = tuple(spark.read.options(**options).csv(p).columns)
        if header:
            groups.setdefault(header, []).append(p)
    parts = []
    names: list[str] = []
    for header, group in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        part = spark.read.options(**options).schema(schema).csv(group)
        parts.append(part.withColumn("_file", F.col("_metadata.file_path")))
        names.extend(c for c in header if c not in names)
    if not parts:
        return None, names
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out, names


def _ingest_csv(spark: SparkSession, feed: FileFeed, layout: BronzeLayout, store: SchemaStore, max_files: int) -> None:
    listing = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", feed.pattern)
        .option("maxFilesPerTrigger", max_files)
        .load(feed.folder)
        .select("path")
    )

    def load(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch holds at most ``max_files`` paths; only paths reach the driver.
        paths = [r["path"] for r in batch.collect()]
        rows, names = _read_csv_by_header(spark, paths, feed.options)
        if rows is None:
            return
        stored = store.load(feed.name)
        schema = infer_schema(spark, feed, [], stored)
        columns = [f.name for f in schema.fields] + [n for n in names if n not in {f.name for f in schema.fields}]
        store.save(feed.name, T.StructType([T.StructField(c, T.StringType()) for c in columns]))
        aligned = rows.select(
            *[(F.col(c) if c in rows.columns else F.lit(None).cast("string")).alias(c) for c in columns], "_file"
        )
        out = _audit(aligned, feed.name, F.col("_file")).drop("_file")
        out.write.mode("overwrite").parquet(f"{layout.table(feed.name)}/{LOAD_PARTITION}={batch_id}")

    query = (
        listing.writeStream.foreachBatch(load)
        .option("checkpointLocation", layout.checkpoint(feed.name))
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def ingest_feed(spark: SparkSession, feed: FileFeed, layout: BronzeLayout, max_files_per_trigger: int = 1000) -> bool:
    """Load the feed's new files into its Bronze table; False when the feed was skipped.

    The schema is inferred from files not loaded before, widened into the
    stored schema and saved before the stream starts; a conflicting Parquet
    type raises before anything is written.
    """
    store = SchemaStore(spark, layout.schemas())
    if feed.fmt == "csv":
        if store.load(feed.name) is None and list_files(spark, feed).limit(1).count() == 0:
            return False
        _ingest_csv(spark, feed, layout, store, max_files_per_trigger)
        return True
    stored = store.load(feed.name)
    fresh = new_files(spark, feed, layout)
    if not fresh and stored is None:
        return False
    schema = infer_schema(spark, feed, fresh, stored)
    store.save(feed.name, schema)
    _ingest_columnar(spark, feed, layout, schema, max_files_per_trigger)
    return True


def ingest_feeds(
    spark: SparkSession, feeds: dict[str, FileFeed], layout: BronzeLayout, names: list[str] | None = None
) -> dict[str, bool]:
    """Load the named feeds (all by default) in order; feeds without files are skipped."""
    chosen = names if names is not None else list(feeds)
    return {name: ingest_feed(spark, feeds[name], layout) for name in chosen}


def read_clinic_combined(spark: SparkSession, layout: BronzeLayout) -> DataFrame:
    """Both clinic Bronze tables as one, tagged ``_source_format`` in place of ``_source_feed``.

    Value columns are read as text; columns one feed lacks (an added column
    seen only in CSV files, say) read NULL there.
    """
    formats = {"clinic_csv": "CSV", "clinic_parquet": "PARQUET"}
    parts = []
    for feed, fmt in formats.items():
        try:
            part = read_bronze(spark, layout, feed)
        except AnalysisException:
            continue
        # Values stay text: an ANSI union of CSV text with typed Parquet columns
        # would cast the text and fail on bad values.
        values = [F.col(c).cast("string").alias(c) for c in part.columns if not c.startswith("_")]
        audit = [c for c in part.columns if c.startswith("_") and c != "_source_feed"]
        parts.append(part.select(*values, *audit).withColumn("_source_format", F.lit(fmt)))
    if not parts:
        raise FileNotFoundError(f"no clinic Bronze table under {layout.root}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out
