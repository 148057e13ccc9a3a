"""Bronze tables stored by their loads: each adds the rows of files not loaded before."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.landing import LoadReplay
from claimflow.sources.tables import SnapshotTable

#: Columns of a replayed feed that its stored table leaves out.
_NOT_STORED = ("landing_file", "line", "line_no", "_malformed")


def load_feed(replay: LoadReplay, feed: str, path: str) -> SnapshotTable:
    """Add to the Bronze table at ``path`` what the load runs took of a feed and the table does not have.

    Loaded files are recorded with the table, those without rows too, so a
    rerun adds nothing and later runs add only their own files.  A feed
    without files gets an empty table.
    """
    table = SnapshotTable(replay.log.runs.sparkSession, path)
    files = replay.loaded_versions().filter(F.col("feed") == F.lit(feed)).select(F.col("landing_file").alias("path"))
    rows = replay.bronze(feed)
    if table.exists():
        files = files.join(table.loaded_files(), "path", "left_anti")
        if files.isEmpty():
            return table
        rows = rows.join(files, F.col("landing_file") == F.col("path"), "left_semi")
    table.append(rows.drop(*_NOT_STORED), files=files)
    return table


def load_feeds(replay: LoadReplay, root: str) -> dict[str, SnapshotTable]:
    """Load every feed of a replay into its Bronze table under ``root``."""
    return {feed: load_feed(replay, feed, f"{root}/bronze_{feed}") for feed in replay.feeds}


def loaded_files(tables: dict[str, SnapshotTable]) -> DataFrame:
    """One row per file with rows in one of the Bronze tables, with the run that loaded it."""
    parts = [
        table.read()
        .groupBy(
            F.col("_source_feed").alias("feed"),
            F.col("_ingested_file_name").alias("landing_file"),
            "landed_at",
            F.col("_run_id").alias("run_id"),
            F.col("_ingested_at").alias("run_at"),
        )
        .agg(F.count(F.lit(1)).alias("row_count"))
        for table in tables.values()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
