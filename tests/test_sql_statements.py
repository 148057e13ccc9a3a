"""Each job agrees with its plain-SQL statement on the sample tables."""

from __future__ import annotations

import pytest

from claimflow.plans import jobs, sql_statements
from tests.compare import assert_same_rows, run_duckdb

CHECKED = [
    ("bronze_ingest_all_feeds", False),
    ("bronze_ingest_clinic_csv", False),
    ("bronze_ingest_clinic_parquet", False),
    ("bronze_ingest_hospital", False),
    ("bronze_clinic_combined", False),
    ("harmonise_clinic", False),
    ("harmonise_hospital", False),
    ("harmonise_edi", False),
    ("unified_claims_union", False),
    ("latest_claim_per_key", False),
    ("silver_unified_claims", False),
    ("gold_financial_summary_daily", False),
    ("gold_patient_summary", False),
    ("latest_day_metrics", False),
    ("daily_revenue_report", True),
    ("top_patients_by_spend", True),
    ("source_totals", True),
    ("duplicate_claim_keys", False),
    ("daily_active_patients", False),
    ("monthly_revenue_by_source", False),
    ("clinic_format_counts", False),
    ("clinic_amount_profile", False),
    ("distinct_claim_ids", False),
    ("bronze_row_counts", False),
    ("bronze_load_history", False),
    ("clinic_claim_details", False),
    ("landing_file_inventory", False),
    ("rewritten_landing_files", False),
    ("pending_landing_files", False),
    ("feed_freshness_by_run", False),
    ("bronze_restart_after_stop", False),
    ("data_quality_report", False),
    ("claim_quarantine", False),
    ("claim_corrections_audit", False),
    ("amount_reconciliation", False),
    ("hospital_length_of_stay", False),
    ("hospital_readmissions_30d", False),
    ("facility_daily_charges", False),
    ("doctor_claim_summary", False),
    ("clinic_visit_type_mix", False),
    ("diagnosis_code_frequency", False),
    ("edi_service_lines", False),
    ("edi_procedure_line_totals", False),
    ("provider_claim_summary", False),
    ("edi_charge_line_mismatch", False),
    ("edi_place_of_service_mix", False),
    ("late_arriving_claims", False),
    ("patients_across_sources", False),
    ("patient_first_visit_cohorts", False),
    ("patient_running_spend", False),
    ("revenue_7day_moving", False),
    ("silver_as_of_run", False),
    ("silver_changes_by_run", False),
    ("silver_state_by_run", False),
    ("digest_history_by_run", False),
    ("streaming_daily_summary", False),
    ("streaming_patient_summary", False),
    ("arrival_volume_hourly", False),
    ("feed_file_reconciliation", False),
    ("provider_monthly_trend", False),
    ("claim_delivery_history", False),
]

DROP_STAMPS = {"_silver_processed_at", "_gold_processed_at"}


@pytest.mark.parametrize("name,ordered", CHECKED)
@pytest.mark.parametrize("folder", ["sf_small", "odd"])
def test_matches_sql(spark, request, folder, name, ordered):
    data_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, data_dir)
    df = df.drop(*[c for c in df.columns if c in DROP_STAMPS])
    expected = run_duckdb(data_dir, getattr(sql_statements, name.upper()))
    assert_same_rows(df, expected, ordered=ordered)
