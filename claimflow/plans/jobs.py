"""Named jobs over a landing-area log folder.

Each job takes a Spark session and the folder holding the landing tables
(``clinic_claim_rows``, ``hospital_claim_rows``, ``edi_claim_lines``,
``landing_files``, ``load_runs`` as Parquet) and returns a DataFrame.  Jobs
replay the load schedule to get Bronze, then build Silver and Gold from it,
so each job's work grows with the landing tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.edi import CORRUPT, DATA_FIELDS
from claimflow.operators import (
    checks,
    edi,
    graph,
    harmonise,
    hospital,
    landing_checks,
    patients,
    reports,
    summaries,
    trends,
)
from claimflow.operators.dedup import DELIVERY_ORDER, latest_per_key
from claimflow.operators.harmonise import UNIFIED_COLUMNS
from claimflow.plans import claims as claim_plans
from claimflow.plans import history, tables_jobs
from claimflow.sources import bronze, feed_schemas
from claimflow.sources.silver import add_claims, current_claims, public_silver
from claimflow.sources.tables import SnapshotTable, fresh_dir
from claimflow.streaming import arrivals, bronze_store, silver_stream
from claimflow.sources.landing import (
    CLINIC_CSV,
    CLINIC_PARQUET,
    CLINIC_VALUE_COLUMNS,
    EDI_837,
    FEEDS,
    HOSPITAL,
    HOSPITAL_VALUE_COLUMNS,
    LandingLog,
    LoadReplay,
    replay,
)


def _replay(spark: SparkSession, data_dir: str, feeds=None, max_run_id: int | None = None) -> LoadReplay:
    return replay(LandingLog.read(spark, data_dir), feeds, max_run_id)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_plans.silver_claims(_replay(spark, data_dir))


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.financial_summary_daily(_silver(spark, data_dir))


def _replaced(spark: SparkSession, rows: DataFrame, table_path: str | None, name: str) -> DataFrame:
    """Commit ``rows`` as the next snapshot of a table (a fresh one without a path) and read it back."""
    table = SnapshotTable(spark, table_path or fresh_dir(spark, name))
    table.commit(rows)
    return table.read()


# ---------------------------------------------------------------- Bronze


def bronze_ingest_all_feeds(spark: SparkSession, data_dir: str, feeds=None, root: str | None = None, max_run_id: int | None = None) -> DataFrame:
    """Load every feed into its stored Bronze table; lists which run loaded which file path, with the rows it held."""
    return bronze.loaded_files(bronze.load_feeds(_replay(spark, data_dir, feeds, max_run_id), root or fresh_dir(spark, "bronze")))


def _bronze_table(spark: SparkSession, data_dir: str, feed: str, columns, table_path: str | None, max_run_id: int | None) -> DataFrame:
    table = bronze.load_feed(_replay(spark, data_dir, [feed], max_run_id), feed, table_path or fresh_dir(spark, f"bronze-{feed}"))
    return table.read().select(*columns, "_source_feed", "_ingested_file_name", "_ingested_at")


def bronze_ingest_clinic_csv(spark: SparkSession, data_dir: str, table_path: str | None = None, max_run_id: int | None = None) -> DataFrame:
    """The stored clinic CSV Bronze table after all runs."""
    return _bronze_table(spark, data_dir, CLINIC_CSV, CLINIC_VALUE_COLUMNS, table_path, max_run_id)


def bronze_ingest_clinic_parquet(spark: SparkSession, data_dir: str, table_path: str | None = None, max_run_id: int | None = None) -> DataFrame:
    """The stored clinic Parquet Bronze table after all runs."""
    return _bronze_table(spark, data_dir, CLINIC_PARQUET, CLINIC_VALUE_COLUMNS, table_path, max_run_id)


def bronze_ingest_hospital(spark: SparkSession, data_dir: str, table_path: str | None = None, max_run_id: int | None = None) -> DataFrame:
    """The stored hospital Bronze table after all runs."""
    return _bronze_table(spark, data_dir, HOSPITAL, HOSPITAL_VALUE_COLUMNS, table_path, max_run_id)


def bronze_ingest_edi_837(spark: SparkSession, data_dir: str, table_path: str | None = None, max_run_id: int | None = None) -> DataFrame:
    """The stored nested EDI-837 Bronze table after all runs, malformed lines kept as corrupt records."""
    return _bronze_table(spark, data_dir, EDI_837, [*DATA_FIELDS, CORRUPT], table_path, max_run_id)


def bronze_clinic_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both clinic feeds as one table tagged with the source format."""
    combined = _replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET]).clinic_combined()
    return combined.select(*CLINIC_VALUE_COLUMNS, "_source_format", "_ingested_file_name", "_ingested_at")


# ---------------------------------------------------------------- Silver


def harmonise_clinic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic rows of both formats in the unified claim shape."""
    return claim_plans.clinic_claims(_replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET])).select(*UNIFIED_COLUMNS)


def harmonise_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital rows in the unified claim shape."""
    return claim_plans.hospital_claims(_replay(spark, data_dir, [HOSPITAL])).select(*UNIFIED_COLUMNS)


def harmonise_edi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened EDI claims in the unified claim shape."""
    return claim_plans.edi_claims(_replay(spark, data_dir, [EDI_837])).select(*UNIFIED_COLUMNS)


def unified_claims_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three harmonised sources stacked."""
    return claim_plans.unified_claims(_replay(spark, data_dir)).select(*UNIFIED_COLUMNS)


def latest_claim_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivery per claim key with its delivery count."""
    return claim_plans.latest_claims(_replay(spark, data_dir)).select(*UNIFIED_COLUMNS, "deliveries")


def silver_unified_claims(
    spark: SparkSession, data_dir: str, silver_path: str | None = None, max_run_id: int | None = None
) -> DataFrame:
    """Build the stored Silver table from every loaded row and return its claims.

    The first build creates the table; building again into an existing
    ``silver_path`` adds what is new, and a rerun with nothing new is skipped.
    """
    r = _replay(spark, data_dir, max_run_id=max_run_id)
    path = silver_path or f"{fresh_dir(spark, 'silver')}/silver"
    batch = f"through-run-{_last_run_id(r.log) if max_run_id is None else max_run_id}"
    claims = tables_jobs.not_yet_stored(claim_plans.unified_claims(r), SnapshotTable(spark, path))
    return public_silver(current_claims(add_claims(spark, claims, path, batch)))


def silver_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten Silver rows for a quick look."""
    return reports.preview(_silver(spark, data_dir))


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver totals per source system, largest count first."""
    return summaries.source_totals(_silver(spark, data_dir))


def duplicate_claim_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver claim keys that occur more than once."""
    return summaries.duplicate_keys(_silver(spark, data_dir))


# ---------------------------------------------------------------- Gold


def gold_financial_summary_daily(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Claim count, revenue and largest claim per service date and source, as a new snapshot of the Gold table."""
    return _replaced(spark, _daily(spark, data_dir), table_path, "gold-daily")


def gold_patient_summary(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Lifetime visits, spend and first/last visit per patient, as a new snapshot of the Gold table."""
    return _replaced(spark, summaries.patient_summary(_silver(spark, data_dir)), table_path, "gold-patients")


def latest_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily Gold rows of the most recent service date."""
    return reports.latest_day_metrics(_daily(spark, data_dir))


def latest_day_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest-day digest: date, subject and HTML table."""
    return reports.daily_digest(reports.latest_day_metrics(_daily(spark, data_dir)))


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded daily revenue report, newest first."""
    return reports.daily_report(_daily(spark, data_dir))


def top_patients_by_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten patients with the highest lifetime spend."""
    return reports.top_patients(summaries.patient_summary(_silver(spark, data_dir)))


def daily_active_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct patients per service date and source."""
    return summaries.daily_active_patients(_silver(spark, data_dir))


def approx_distinct_patients_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per service date and source."""
    return summaries.approx_distinct_patients_daily(_silver(spark, data_dir))


def monthly_revenue_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claims, revenue and patients per source with month and grand totals."""
    return summaries.monthly_revenue_rollup(_silver(spark, data_dir))




def approx_claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile claim amount per source."""
    return summaries.approx_amount_quantiles(_silver(spark, data_dir))


# ---------------------------------------------------------------- Bronze checks


def clinic_format_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the combined clinic Bronze table per source format."""
    return checks.format_counts(_replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET]).clinic_combined())


def clinic_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinic amount profile per source format."""
    return checks.amount_profile(_replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET]).clinic_combined())


def distinct_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct claim ids in the clinic and hospital Bronze tables."""
    r = _replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET, HOSPITAL])
    return checks.distinct_claim_ids(r.clinic_combined(), r.bronze(HOSPITAL))


def bronze_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in each feed's Bronze table."""
    return landing_checks.bronze_row_counts(spark, _replay(spark, data_dir).loaded_files())


def bronze_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files and rows each run added to each Bronze table."""
    return landing_checks.load_history(_replay(spark, data_dir).loaded_files())


def clinic_claim_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing of loaded clinic claims."""
    combined = _replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET]).clinic_combined()
    return combined.select("claim_id", "patient_id", "claim_amount", "diagnosis_code", "_source_format", "_ingested_at")


def edi_claim_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """EDI claim details read from the loaded JSON text, arrays kept whole."""
    return edi.claim_details(_replay(spark, data_dir, [EDI_837]).bronze(EDI_837))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files present in the landing folders after the last arrival."""
    return landing_checks.landing_inventory(LandingLog.read(spark, data_dir).files)


def rewritten_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paths that arrived more than once."""
    return landing_checks.rewritten_files(LandingLog.read(spark, data_dir).files)


def _last_run_id(log: LandingLog) -> int:
    # One scalar from the fixed-size schedule table, used as a plan parameter.
    return int(log.runs.agg(F.max("run_id")).first()[0])


def pending_landing_files(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Files waiting to be loaded as of run ``run_id`` (default: the last run)."""
    log = LandingLog.read(spark, data_dir)
    r = run_id if run_id is not None else _last_run_id(log)
    return landing_checks.pending_files(replay(log, None, r), r)


def feed_freshness_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours since each feed's last arrival at every run, flagging stalled feeds."""
    log = LandingLog.read(spark, data_dir)
    return landing_checks.feed_freshness(log.files, log.runs)


def bronze_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which later run picked up each feed a stopped run left unfinished."""
    return landing_checks.restart_after_stop(_replay(spark, data_dir))


# ---------------------------------------------------------------- data quality


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed data-quality counts of loaded rows."""
    return checks.data_quality(spark, claim_plans.claims_with_facts(_replay(spark, data_dir)))


def claim_quarantine(spark: SparkSession, data_dir: str, table_path: str | None = None, silver_path: str | None = None) -> DataFrame:
    """Loaded claims with faults and their reasons, stored in a table of their own; clean rows go on to Silver."""
    r = _replay(spark, data_dir)
    clean, quarantined = checks.split_quarantine(claim_plans.claims_with_facts(r))
    add_claims(spark, clean.select(*UNIFIED_COLUMNS), silver_path or fresh_dir(spark, "clean-silver"), f"through-run-{_last_run_id(r.log)}")
    return _replaced(spark, quarantined, table_path, "quarantine")


def claim_corrections_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys delivered more than once with differing values: first and final delivery."""
    return checks.corrections_audit(claim_plans.unified_claims(_replay(spark, data_dir)), DELIVERY_ORDER)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and dollars per source across Silver and both Gold tables."""
    silver = _silver(spark, data_dir)
    return checks.reconcile_amounts(silver, summaries.financial_summary_daily(silver))


# ---------------------------------------------------------------- source-row analytics


def _kept_hospital(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _replay(spark, data_dir, [HOSPITAL])
    return latest_per_key(claim_plans.hospital_claims(r, hospital.STAY_COLUMNS))


def _kept_clinic(spark: SparkSession, data_dir: str, carry) -> DataFrame:
    r = _replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET])
    return latest_per_key(claim_plans.clinic_claims(r, carry))


def _kept_edi(spark: SparkSession, data_dir: str, carry) -> DataFrame:
    r = _replay(spark, data_dir, [EDI_837])
    return latest_per_key(claim_plans.edi_claims(r, carry))


def hospital_length_of_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of stay per facility and DRG from kept hospital claims."""
    return hospital.length_of_stay(_kept_hospital(spark, data_dir))


def hospital_readmissions_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays beginning within 30 days after the same patient's previous discharge."""
    return hospital.readmissions(_kept_hospital(spark, data_dir))


def facility_daily_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily admissions and charges per facility."""
    return hospital.facility_daily(_kept_hospital(spark, data_dir))


def doctor_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-doctor clinic workload and revenue."""
    return trends.doctor_summary(_kept_clinic(spark, data_dir, ["doctor_id"]))


def clinic_visit_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mix of clinic visit types."""
    return trends.visit_type_mix(_kept_clinic(spark, data_dir, ["visit_type"]))


def diagnosis_code_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and patients per diagnosis code on kept clinic and EDI claims."""
    r = _replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET, EDI_837])
    clinic = latest_per_key(claim_plans.clinic_claims(r, ["diagnosis_code"]))
    edi_kept = latest_per_key(
        claim_plans.edi_claims(r, [F.col("claim_information.diagnosis_codes").alias("diagnosis_codes")])
    )
    return trends.diagnosis_frequency(clinic, edi_kept)


def edi_service_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per service line of each kept EDI claim."""
    kept = _kept_edi(spark, data_dir, [F.col("claim_information.service_lines").alias("service_lines")])
    return edi.service_lines(kept)


def edi_procedure_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service line volume and billed amounts per procedure code."""
    return edi.procedure_totals(edi_service_lines(spark, data_dir))


def provider_claim_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims and billed charges per EDI billing provider."""
    return edi.provider_summary(_kept_edi(spark, data_dir, ["billing_provider"]))


def edi_charge_line_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept EDI claims whose charge differs from the sum of their line prices."""
    kept = _kept_edi(spark, data_dir, [F.col("claim_information.service_lines").alias("service_lines")])
    return edi.charge_line_mismatch(kept)


def edi_place_of_service_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly EDI claims and charges per place of service."""
    kept = _kept_edi(spark, data_dir, [F.col("claim_information.place_of_service").alias("place_of_service")])
    return edi.place_of_service_mix(kept)


def late_arriving_claims(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Clinic and hospital claims whose file arrived more than ``days`` days after service."""
    return trends.late_arrivals(claim_plans.latest_claims(_replay(spark, data_dir, [CLINIC_CSV, CLINIC_PARQUET, HOSPITAL])), days)


# ---------------------------------------------------------------- Silver analytics


def patients_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients seen in more than one source system."""
    return patients.across_sources(_silver(spark, data_dir))


def patient_first_visit_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """New patients per first-visit month and how many returned later."""
    return patients.first_visit_cohorts(_silver(spark, data_dir))


def patient_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's claims with running visit count and spend."""
    return patients.running_spend(_silver(spark, data_dir))


def revenue_7day_moving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing revenue and claims per source and date."""
    return trends.revenue_moving(_daily(spark, data_dir))


def patient_member_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient ids grouped into components linked through shared member ids."""
    lines = _replay(spark, data_dir, [EDI_837]).bronze(EDI_837).filter(~F.col("_malformed"))
    pairs = lines.select(F.col("subscriber.patient_id").alias("patient_id"), F.col("subscriber.member_id").alias("member_id"))
    edges = pairs.filter(F.col("patient_id").isNotNull() & F.col("member_id").isNotNull()).distinct()
    nodes = pairs.filter(F.col("patient_id").isNotNull()).select("patient_id").distinct()
    return graph.link_components(edges, nodes)


# ---------------------------------------------------------------- history


def silver_as_of_run(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Silver as it stood right after run ``run_id`` (default: the last run)."""
    log = LandingLog.read(spark, data_dir)
    r = run_id if run_id is not None else _last_run_id(log)
    return claim_plans.silver_claims(replay(log, None, r))


def _changes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    r = _replay(spark, data_dir)
    deliveries = claim_plans.unified_claims_with_run(r)
    return history.changes_by_run(deliveries), r.log.runs


def silver_changes_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows each run inserted into or updated in Silver."""
    changes, _ = _changes(spark, data_dir)
    return changes.select(
        "run_id", "change", "unified_claim_id", "source_system", "patient_id", "service_date", "total_amount"
    )


def silver_state_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows, keys, total amount, inserts and updates after every run."""
    changes, runs = _changes(spark, data_dir)
    return history.state_by_run(changes, runs)


def digest_history_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-day digest figures as they would have been sent after every run."""
    changes, runs = _changes(spark, data_dir)
    return history.digest_by_run(changes, runs)


# ---------------------------------------------------------------- streaming


def _claim_streams(spark: SparkSession, data_dir: str, root: str, max_files_per_trigger: int) -> DataFrame:
    """Store the four Bronze tables under ``root`` and read their harmonised claims as one stream."""
    bronze_store.write_bronze_by_run(_replay(spark, data_dir), f"{root}/bronze", as_landed=True)
    return _claim_streams_from(spark, root, max_files_per_trigger)


def _claim_streams_from(spark: SparkSession, root: str, max_files_per_trigger: int) -> DataFrame:
    """Harmonised claims of the Bronze tables stored under ``root``, read as one stream."""
    streams = []
    for feed in FEEDS:
        path = f"{root}/bronze/{feed}"
        rows = bronze_store.stream_bronze(spark, path, max_files_per_trigger)
        if feed in (CLINIC_CSV, CLINIC_PARQUET):
            streams.append(harmonise.harmonise_clinic(rows))
        elif feed == HOSPITAL:
            streams.append(harmonise.harmonise_hospital(rows))
        else:
            streams.append(harmonise.harmonise_edi(rows))
    return harmonise.unify_claims(*streams)


def streaming_silver_upsert(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Silver kept current by streaming the Bronze tables and upserting each micro-batch."""
    root = fresh_dir(spark, "silver-stream")
    stream = _claim_streams(spark, data_dir, root, max_files_per_trigger)
    silver_stream.run_silver_stream(spark, stream, f"{root}/silver", f"{root}/checkpoint")
    return public_silver(current_claims(SnapshotTable(spark, f"{root}/silver")))


def _streamed_view(spark: SparkSession, data_dir: str, view: silver_stream.View, max_files_per_trigger: int) -> DataFrame:
    root = fresh_dir(spark, f"{view.name}-stream")
    stream = _claim_streams(spark, data_dir, root, max_files_per_trigger)
    views = {view.name: (view, f"{root}/{view.name}")}
    silver_stream.run_silver_stream(spark, stream, f"{root}/silver", f"{root}/checkpoint", views)
    return silver_stream.read_view(SnapshotTable(spark, f"{root}/{view.name}"), view).drop("_gold_processed_at")


def streaming_daily_summary(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The daily financial summary maintained per micro-batch, corrections retracting old values."""
    return _streamed_view(spark, data_dir, silver_stream.DAILY_VIEW, max_files_per_trigger)


def streaming_patient_summary(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """The patient summary maintained per micro-batch, corrections replacing earlier deliveries."""
    return _streamed_view(spark, data_dir, silver_stream.PATIENT_VIEW, max_files_per_trigger)


def arrival_volume_hourly(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Files, empty files and rows arriving per feed per hour, from a streamed landing log."""
    log = LandingLog.read(spark, data_dir)
    root = fresh_dir(spark, "arrivals-stream")
    source = arrivals.write_arrival_log(log, f"{root}/arrivals")
    table = arrivals.run_arrival_monitor(
        spark, log, source, f"{root}/hourly", f"{root}/checkpoint", max_files_per_trigger
    )
    return table.read()


# ---------------------------------------------------------------- stored tables


def _stored_layers(spark: SparkSession, data_dir: str, root: str):
    r = _replay(spark, data_dir)
    last = _last_run_id(r.log)
    silver = add_claims(spark, claim_plans.unified_claims(r), f"{root}/silver", f"through-run-{last}")
    gold = tables_jobs.refresh_gold(spark, silver, f"{root}/gold")
    return r, silver, gold


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Silver from every loaded row, then rebuild both Gold tables; lists the new snapshots."""
    root = fresh_dir(spark, "layers")
    _, silver, gold = _stored_layers(spark, data_dir, root)
    return tables_jobs.table_versions(spark, {"silver_unified_claims": silver, **gold})


def sql_table_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Bronze, Silver and Gold, expose them to SQL under schema ``claims``, and count them through SQL."""
    root = fresh_dir(spark, "registry")
    r, silver, gold = _stored_layers(spark, data_dir, root)
    stored = {f"bronze_{feed}": table for feed, table in bronze.load_feeds(r, root).items()}
    return tables_jobs.expose_to_sql(spark, {**stored, "silver_unified_claims": silver, **gold})


def bronze_schema_inference(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Fields and types found in each feed's rows, stored per load run, with the run that first brought each field."""
    return feed_schemas.schema_fields(feed_schemas.widen_schemas(_replay(spark, data_dir), table_path or fresh_dir(spark, "feed-schemas")))


# ---------------------------------------------------------------- further checks and trends


def feed_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed file version with its landed rows, whether it is listed, and whether a run loaded it."""
    r = _replay(spark, data_dir)
    counts = arrivals.rows_per_file_version(r.log)
    return landing_checks.file_reconciliation(r.log.files, counts, r.loaded_files())


def provider_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly claims and billed dollars per EDI billing provider with month-over-month change."""
    return edi.provider_monthly_trend(_kept_edi(spark, data_dir, ["billing_provider"]))


def claim_delivery_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivery of every claim key in delivery order, with the fields each one changed."""
    return checks.delivery_history(claim_plans.unified_claims(_replay(spark, data_dir)))
