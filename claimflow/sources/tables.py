"""Stored tables as committed Parquet snapshots, and SQL access to them.

Overwriting a Parquet directory that the same plan reads destroys its input,
so a table is a set of snapshot folders plus a small commit log::

    <table>/v=00000001-<unique>/part-*.parquet
    <table>/files/v=00000001-<unique>/part-*.parquet   (paths that the version's rows came from)
    <table>/_commits/part-*.parquet      (version, snapshot, batch, committed_at, rows, adds)

A writer first writes a new snapshot folder, then appends one commit row.  A
version either replaces the table or adds to it.  Readers take the last
replacing version and all additions since, so they never see a half-written
table.  A failed write leaves an uncommitted folder that no reader looks at.
The log also records which input batch produced a version, so a replayed
batch is recognised and skipped.  One writer per table is assumed.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("snapshot", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("adds", T.BooleanType()),
    ]
)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from the session's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context).  Only a local-mode session without one gets
    a fresh temporary folder; a cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        # Remote (Connect) sessions have no context here; the setting must be given.
        context = None
    current = context.getCheckpointDir() if context is not None else None
    if configured:
        if context is not None and not current:
            context.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if context is not None and context.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="claimflow-")
        context.setCheckpointDir(folder)
        return context.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a fresh folder under the work folder, and read back.

    Later steps read the files instead of repeating the work, any executor can
    read them again after another is lost, and Spark plans joins with their
    real size.  The folder stays until the owner of the work folder clears it,
    because the returned DataFrame reads it lazily.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class SnapshotTable:
    """A table kept as committed snapshots under ``path``."""

    spark: SparkSession
    path: str

    @property
    def _log_path(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> DataFrame:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).parquet(self._log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def head(self) -> T.Row | None:
        """The latest commit row, or None for a table not created yet (a tiny read)."""
        rows = self.commits().orderBy(F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def exists(self) -> bool:
        return self.head() is not None

    def has_batch(self, batch: str) -> bool:
        return self.commits().filter(F.col("batch") == F.lit(batch)).limit(1).count() > 0

    def snapshots(self, before: str | None = None) -> list[str]:
        """Folders that make up the table (just before the commit tagged ``before``): one for each addition since it was last replaced."""
        log = self.commits()
        if before is not None:
            log = log.filter(F.col("version") < F.lit(log.filter(F.col("batch") == F.lit(before)).agg(F.min("version")).first()[0]))
        replaced = log.filter(~F.coalesce("adds", F.lit(False))).agg(F.max("version")).first()[0]
        return [r["snapshot"] for r in log.filter(F.col("version") >= F.lit(replaced or 0)).orderBy("version").collect()]

    def read(self, before: str | None = None, widened: bool = False) -> DataFrame:
        """The current table, or as it was before the batch ``before``.

        With ``widened``, columns that only some additions have are NULL in
        the others; else all must have the same.
        """
        folders = self.snapshots(before)
        if not folders:
            raise FileNotFoundError(f"table at {self.path} has no committed snapshot")
        return self.spark.read.option("mergeSchema", widened).parquet(*folders)

    def added(self, batch: str) -> DataFrame:
        """The rows that the batch ``batch`` brought."""
        return self.spark.read.parquet(self.commits().filter(F.col("batch") == F.lit(batch)).first()["snapshot"])

    def loaded_files(self) -> DataFrame:
        """Paths (column ``path``) that the table's additions named as their files."""
        folders = [s.replace(f"{self.path}/v=", f"{self.path}/files/v=") for s in self.snapshots()]
        return self.spark.read.schema("path string").parquet(*folders) if folders else self.spark.createDataFrame([], "path string")

    def commit(self, df: DataFrame, batch: str | None = None, head: T.Row | None = None) -> str:
        """Replace the table by ``df``; returns the snapshot path.

        ``head`` is the latest commit when the caller has just read it.
        """
        return self._write(df, batch, head, adds=False)

    def append(self, df: DataFrame, batch: str | None = None, files: DataFrame | None = None) -> str:
        """Add ``df`` to the table, and ``files`` (column ``path``) to the files it came from; returns the new folder."""
        return self._write(df, batch, None, adds=True, files=files)

    def _write(self, df: DataFrame, batch: str | None, head: T.Row | None, adds: bool, files: DataFrame | None = None) -> str:
        head = head if head is not None else self.head()
        version = 1 if head is None else head["version"] + 1
        # A write that failed may have left its folder behind, so each one has a name of its own.
        folder = f"v={version:08d}-{uuid.uuid4().hex[:8]}"
        snapshot = f"{self.path}/{folder}"
        # Tables are written once and kept, so the denser compression pays.
        df.write.option("compression", "zstd").parquet(snapshot)
        if files is not None:
            files.select("path").write.parquet(f"{self.path}/files/{folder}")
        rows = self.spark.read.parquet(snapshot).count()
        entry = self.spark.createDataFrame(
            [(version, snapshot, batch, None, rows, adds)], COMMIT_SCHEMA
        ).withColumn("committed_at", F.current_timestamp())
        entry.coalesce(1).write.mode("append").parquet(self._log_path)
        return snapshot


def write_snapshot(spark: SparkSession, df: DataFrame, path: str, batch: str | None = None) -> str:
    """Replace the table at ``path`` with ``df`` as a new committed snapshot."""
    return SnapshotTable(spark, path).commit(df, batch)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current snapshot of a stored table."""
    return SnapshotTable(spark, path).read()


def _select(table: SnapshotTable) -> str:
    """A statement for the rows of a table; columns that an addition lacks are NULL there."""
    folders, fields = table.snapshots(), table.read(widened=True).schema.fields
    parts = []
    for folder in folders:
        present = table.spark.read.parquet(folder).columns if len(folders) > 1 else [f.name for f in fields]
        values = [f"`{f.name}`" if f.name in present else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields]
        parts.append(f"SELECT {', '.join(values)} FROM parquet.`{folder}`")
    return " UNION ALL ".join(parts)


def register_tables(spark: SparkSession, tables: dict[str, str], schema: str = "claims") -> DataFrame:
    """Expose stored tables to SQL under ``schema``, each as a view of its current snapshots.

    A table that is there already is replaced in one step, so it can be read
    at any time.  The views show the tables as they are now; register them
    again after a refresh.  Returns one row per table with its folder and
    version.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    rows = []
    for name, path in tables.items():
        table = SnapshotTable(spark, path)
        head = table.head()
        if head is None:
            continue
        spark.sql(f"CREATE OR REPLACE VIEW {schema}.{name} AS {_select(table)}")
        rows.append((schema, name, path, int(head["version"])))
    listing = "schema string, table_name string, location string, version bigint"
    return spark.createDataFrame(rows, listing)


@contextmanager
def session_schema(spark: SparkSession, schema: str) -> Iterator[str]:
    """Make ``schema`` the session's current SQL schema (created if missing) for a while, then the one before again.

    Gives the name that SQL reports.  Short table names mean the schema's
    tables while it is selected; queries planned then keep that meaning.
    """
    before = spark.catalog.currentDatabase()
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    spark.sql(f"USE {schema}")
    try:
        yield spark.sql("SELECT current_schema()").first()[0]
    finally:
        spark.sql(f"USE {before}")
