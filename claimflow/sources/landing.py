"""Replay of scheduled incremental loads over a landing-area log.

The landing area is described by five tables: one row per landed data row of
each feed (tagged with its file path and arrival time), one row per file
version that arrived, and the schedule of load runs.  Loading semantics match
an incremental file source with a checkpoint:

* runs are taken in ``run_at`` order; each loads its feeds in list order, and a
  stopped run only its first ``feeds_done`` feeds;
* a feed load takes every path not loaded before whose *first* version arrived
  at or before the run; later versions of a path are never read;
* a path with no rows (an empty file) is consumed without adding rows.

Everything here is a Spark plan.  Matching a file to the run that loads it is
an as-of lookup ("first run at or after arrival"); it is expressed as an
equi-join on (feed, day) against the run intervals exploded per calendar day,
so the lookup side grows with the calendar, not with the data, and no
per-file range scan over all runs is needed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from claimflow.functions.edi import CORRUPT, DATA_FIELDS, malformed_line, parse_edi_line
from claimflow.functions.parsing import utc_date
from claimflow.sources.tables import stored

CLINIC_CSV = "clinic_csv"
CLINIC_PARQUET = "clinic_parquet"
HOSPITAL = "hospital"
EDI_837 = "edi_837"

# Feed names in the order a run loads them when it names no list.
FEEDS: tuple[str, ...] = (CLINIC_CSV, CLINIC_PARQUET, HOSPITAL, EDI_837)

# Clinic files of both formats share one folder; the row's format picks the feed.
CLINIC_FORMAT_OF_FEED = {CLINIC_CSV: "CSV", CLINIC_PARQUET: "PARQUET"}

CLINIC_VALUE_COLUMNS = (
    "claim_id",
    "patient_id",
    "doctor_id",
    "encounter_date",
    "diagnosis_code",
    "claim_amount",
    "visit_type",
)
HOSPITAL_VALUE_COLUMNS = (
    "hospital_claim_id",
    "patient_id",
    "facility_id",
    "admission_date",
    "discharge_date",
    "drg_code",
    "total_facility_charges",
)
AUDIT_COLUMNS = ("_source_feed", "_ingested_file_name", "_ingested_at")


@dataclass(frozen=True)
class LandingLog:
    """The five landing-area tables as DataFrames."""

    clinic_rows: DataFrame
    hospital_rows: DataFrame
    edi_lines: DataFrame
    files: DataFrame
    runs: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LandingLog:
        def table(name: str) -> DataFrame:
            return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

        return cls(
            clinic_rows=table("clinic_claim_rows"),
            hospital_rows=table("hospital_claim_rows"),
            edi_lines=table("edi_claim_lines"),
            files=table("landing_files"),
            runs=table("load_runs"),
        )

    def rows_of(self, feed: str) -> DataFrame:
        """Landed rows of one feed, each carrying ``landing_file`` and ``landed_at``."""
        if feed == CLINIC_CSV:
            return self.clinic_rows.filter(F.col("source_format") == F.lit("CSV"))
        if feed == CLINIC_PARQUET:
            # Every clinic row that is not from a CSV file belongs to the Parquet feed.
            return self.clinic_rows.filter(~F.col("source_format").eqNullSafe(F.lit("CSV")))
        if feed == HOSPITAL:
            return self.hospital_rows
        if feed == EDI_837:
            return self.edi_lines
        raise ValueError(f"unknown feed {feed!r}")


def _check_feeds(feeds: Iterable[str] | None) -> tuple[str, ...]:
    if feeds is None:
        return FEEDS
    chosen = tuple(feeds)
    unknown = [f for f in chosen if f not in FEEDS]
    if unknown:
        raise ValueError(f"unknown feeds {unknown}; expected some of {FEEDS}")
    return chosen


def feed_loads(runs: DataFrame, feeds: Sequence[str] | None = None) -> DataFrame:
    """One row per (run, feed) that the run actually loaded.

    Columns: feed, run_id, run_at, position (the feed's place in the run's list).
    """
    chosen = _check_feeds(feeds)
    default = F.array(*[F.lit(f) for f in FEEDS])
    listed = runs.select(
        "run_id",
        "run_at",
        "status",
        "feeds_done",
        F.posexplode(F.coalesce(F.col("feeds"), default)).alias("position", "feed"),
    )
    finished = (F.col("status") != F.lit("stopped")) | (
        F.col("position") < F.coalesce(F.col("feeds_done"), F.lit(0))
    )
    return listed.filter(finished & F.col("feed").isin(list(chosen))).select(
        "feed", "run_id", "run_at", "position"
    )


def first_versions(files: DataFrame) -> DataFrame:
    """One row per path of a feed: its first arrival and whether that version had bytes.

    Stray files (no feed) are left out.
    """
    return (
        files.filter(F.col("feed").isNotNull())
        .groupBy("feed", "file_path")
        .agg(
            F.min("landed_at").alias("first_landed_at"),
            F.count(F.lit(1)).alias("versions"),
        )
    )


def _run_intervals(loads: DataFrame) -> DataFrame:
    """Per feed, the arrival interval (prev_run_at, run_at] each load run picks up.

    ``loads`` has one row per (feed, run) and is bounded by the schedule, so
    the window over it is small.
    """
    w = Window.partitionBy("feed").orderBy("run_at", "run_id")
    return loads.select(
        "feed",
        "run_id",
        "run_at",
        F.lag("run_at").over(w).alias("prev_run_at"),
        F.min(utc_date(F.col("run_at"))).over(Window.partitionBy("feed")).alias("first_day"),
    )


def assign_loads(paths: DataFrame, loads: DataFrame) -> DataFrame:
    """Attach to each path the run that first loads it (NULL when no run reaches it).

    ``paths`` needs feed, file_path and first_landed_at.  The run is the
    earliest load of the path's feed with ``run_at >= first_landed_at``.
    Runs cut the time line of each feed into intervals; each interval is
    exploded into the calendar days it touches and matched on (feed, day).
    A path that arrived before a feed's first run is matched on the day of
    that first run, whose interval is open below.
    """
    intervals = _run_intervals(loads)
    bins = intervals.select(
        "feed",
        "run_id",
        "run_at",
        "prev_run_at",
        F.explode(
            F.sequence(
                F.coalesce(utc_date(F.col("prev_run_at")), F.col("first_day")),
                utc_date(F.col("run_at")),
            )
        ).alias("day"),
    )
    first_day = intervals.groupBy("feed").agg(F.min("first_day").alias("first_day"))
    keyed = paths.join(first_day, "feed", "left").withColumn(
        "day", F.greatest(utc_date(F.col("first_landed_at")), F.col("first_day"))
    )
    inside = (
        (F.col("p.first_landed_at") <= F.col("b.run_at"))
        & (F.col("b.prev_run_at").isNull() | (F.col("p.first_landed_at") > F.col("b.prev_run_at")))
    )
    joined = keyed.alias("p").join(
        bins.alias("b"),
        (F.col("p.feed") == F.col("b.feed")) & (F.col("p.day") == F.col("b.day")) & inside,
        "left",
    )
    return joined.select(
        *[F.col(f"p.{c}") for c in paths.columns],
        F.col("b.run_id").alias("run_id"),
        F.col("b.run_at").alias("run_at"),
    )


def _row_counts(log: LandingLog, feeds: Sequence[str]) -> DataFrame:
    """Rows per landed file version, per feed (partial aggregation on two columns)."""
    parts = []
    for feed in feeds:
        parts.append(
            log.rows_of(feed)
            .groupBy("landing_file", "landed_at")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .withColumn("feed", F.lit(feed))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass(frozen=True)
class LoadReplay:
    """The outcome of replaying the load schedule over a landing log."""

    log: LandingLog
    feeds: tuple[str, ...]
    max_run_id: int | None = None

    @property
    def loads(self) -> DataFrame:
        loads = feed_loads(self.log.runs, self.feeds)
        if self.max_run_id is not None:
            loads = loads.filter(F.col("run_id") <= F.lit(self.max_run_id))
        return loads

    def path_assignment(self) -> DataFrame:
        """Every path of the chosen feeds with its first arrival and loading run (or NULL)."""
        paths = first_versions(self.log.files).filter(F.col("feed").isin(list(self.feeds)))
        return assign_loads(paths, self.loads)

    @cached_property
    def _loaded(self) -> DataFrame:
        # The loaded file versions are derived once per replay through many
        # small schedule-side stages.  Stored as a table, Spark knows their real
        # size and picks the join to the row scans by it.
        plan = (
            self.path_assignment()
            .filter(F.col("run_id").isNotNull())
            .select(
                "feed",
                F.col("file_path").alias("landing_file"),
                F.col("first_landed_at").alias("landed_at"),
                "run_id",
                "run_at",
            )
        )
        return stored(plan, "loaded-files")

    def loaded_versions(self) -> DataFrame:
        """The first version of every loaded path with its run, keyed by (feed, landing_file, landed_at).

        A stored table: Spark broadcasts it or shuffles both sides by its size.
        """
        return self._loaded

    def loaded_files(self) -> DataFrame:
        """One row per loaded path that has rows.

        Columns: feed, landing_file, landed_at (first version), run_id, run_at, row_count.
        """
        assigned = self.path_assignment().filter(F.col("run_id").isNotNull())
        counts = _row_counts(self.log, self.feeds)
        return assigned.join(
            counts,
            (assigned.feed == counts.feed)
            & (assigned.file_path == counts.landing_file)
            & (assigned.first_landed_at == counts.landed_at),
            "inner",
        ).select(
            assigned.feed,
            counts.landing_file,
            counts.landed_at,
            assigned.run_id,
            assigned.run_at,
            counts.row_count,
        )

    def bronze(self, feed: str, by_run: bool = False) -> DataFrame:
        """Rows of one feed's Bronze table, with audit columns and load bookkeeping.

        Besides the feed's value columns and the audit columns, the frame keeps
        ``landed_at`` and ``_run_id`` for downstream ordering; EDI keeps the raw
        ``line`` and ``line_no`` and a ``_malformed`` flag.  With ``by_run``,
        few tasks hold the rows of each run.
        """
        if feed not in self.feeds:
            raise ValueError(f"feed {feed!r} is not part of this replay")
        # A path belongs to one feed, so the file version alone identifies it.
        # Joining without the feed keeps the broadcast side identical for all
        # feeds, and Spark builds it once.
        rows = self.log.rows_of(feed).join(
            self.loaded_versions().drop("feed"), ["landing_file", "landed_at"], "inner"
        )
        if by_run:
            # Shuffled as they landed: parsed fields and audit columns would repeat what a row holds.
            rows = rows.hint("rebalance", F.col("run_id"))
        audit = [
            F.lit(feed).alias("_source_feed"),
            F.col("landing_file").alias("_ingested_file_name"),
            F.col("run_at").alias("_ingested_at"),
            "landing_file",
            "landed_at",
            F.col("run_id").alias("_run_id"),
        ]
        if feed in CLINIC_FORMAT_OF_FEED:
            return rows.select(*CLINIC_VALUE_COLUMNS, *audit)
        if feed == HOSPITAL:
            return rows.select(*HOSPITAL_VALUE_COLUMNS, *audit)
        # Exploding a one-element array puts a Generate between the parse and
        # later filters; predicate pushdown would otherwise copy the JSON parse
        # into every filter on the parsed fields and parse each line again.
        parsed = rows.withColumn("_j", F.explode(F.array(parse_edi_line(F.col("line")))))
        # The parser can fill fields of a truncated line that came before the cut.
        malformed = malformed_line(F.col(f"_j.{CORRUPT}"), F.col("line"))
        return parsed.select(
            *[F.when(~malformed, F.col(f"_j.{c}")).alias(c) for c in DATA_FIELDS],
            F.col(f"_j.{CORRUPT}").alias(CORRUPT),
            *audit,
            "line_no",
            "line",
            malformed.alias("_malformed"),
        )

    def clinic_combined(self) -> DataFrame:
        """Both clinic feeds as one table, tagged with ``_source_format`` and ``_source_feed``.

        The clinic rows are scanned once for both feeds: a row's format picks
        its feed, and its file version picks the loading run.
        """
        chosen = [f for f in CLINIC_FORMAT_OF_FEED if f in self.feeds]
        if not chosen:
            raise ValueError("no clinic feed is part of this replay")
        source = self.log.clinic_rows if len(chosen) == 2 else self.log.rows_of(chosen[0])
        rows = source.join(self.loaded_versions().drop("feed"), ["landing_file", "landed_at"], "inner")
        is_csv = F.coalesce(F.col("source_format") == F.lit("CSV"), F.lit(False))
        feed_of = F.when(is_csv, F.lit(CLINIC_CSV)).otherwise(F.lit(CLINIC_PARQUET))
        return rows.select(
            *CLINIC_VALUE_COLUMNS,
            feed_of.alias("_source_feed"),
            F.col("landing_file").alias("_ingested_file_name"),
            F.col("run_at").alias("_ingested_at"),
            "landing_file",
            "landed_at",
            F.col("run_id").alias("_run_id"),
            F.when(is_csv, F.lit("CSV")).otherwise(F.lit("PARQUET")).alias("_source_format"),
        )


def replay(log: LandingLog, feeds: Iterable[str] | None = None, max_run_id: int | None = None) -> LoadReplay:
    """Replay the load schedule, optionally for some feeds or up to a run."""
    return LoadReplay(log, _check_feeds(feeds), max_run_id)


@dataclass(frozen=True)
class FreshLoad(LoadReplay):
    """One load of all feeds into empty tables at the time of the last run.

    Each path has only its latest version by then, for earlier ones were overwritten.
    """

    @cached_property
    def _loaded(self) -> DataFrame:
        # One row of the fixed-size schedule.
        last = self.log.runs.orderBy(F.desc("run_at"), F.desc("run_id")).first()
        there = self.log.files.filter(F.col("feed").isin(list(self.feeds)) & (F.col("landed_at") <= F.lit(last["run_at"])))
        latest = there.groupBy("feed", F.col("file_path").alias("landing_file")).agg(F.max("landed_at").alias("landed_at"))
        return stored(latest.withColumns({"run_id": F.lit(last["run_id"]), "run_at": F.lit(last["run_at"])}), "files-now")


def fresh_load(log: LandingLog) -> FreshLoad:
    """Load everything now in the landing area in one go."""
    return FreshLoad(log, FEEDS)
