"""Hand-built landing log with the awkward cases, checked against worked-out values.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from claimflow.plans import claims as claim_plans
from claimflow.plans import jobs
from claimflow.sources.landing import LandingLog, replay
from claimflow.sources.silver import add_claims, current_claims
from claimflow.sources.tables import SnapshotTable

T0 = dt.datetime(2024, 3, 5, 10, 0)
T1 = dt.datetime(2024, 3, 6, 10, 0)


def _edi_line(claim_id, patient, amount):
    return json.dumps(
        {
            "transaction_type": "837P",
            "billing_provider": {"npi": "1000000001", "organization_name": "Example Provider"},
            "subscriber": {"member_id": "SUB-1", "patient_id": patient},
            "claim_information": {
                "claim_id": claim_id,
                "total_claim_charge_amount": amount,
                "diagnosis_codes": ["I10"],
                "service_lines": [{"line_number": 1, "procedure_code": "99213", "unit_price": amount}],
            },
        }
    )


@pytest.fixture(scope="module")
def edge_dir(spark):
    root = tempfile.mkdtemp(prefix="edge-log-")
    clinic = [
        ("CLN-1", "PAT-1", "DOC-1", "2024-03-01", "I10", "100.10", None, "CSV", "landing/clinic/c1.csv", T0),
        ("CLN-2", "PAT-2", "DOC-1", "2024-03-01", "I10", "-20.00", None, "CSV", "landing/clinic/c1.csv", T0),
        ("CLN-3", "PAT-1", "DOC-1", "2024-13-45", "I10", "abc", None, "CSV", "landing/clinic/c1.csv", T0),
        (None, "PAT-2", "DOC-1", "2024-03-01", "I10", "5.00", None, "CSV", "landing/clinic/c1.csv", T0),
        ("CLN-4", "PAT-1", "DOC-2", "2024-03-02", "E11.9", "200.20", None, "PARQUET", "landing/clinic/p1.parquet", T0),
        ("CLN-1", "PAT-1", "DOC-1", "2024-03-01", "I10", "150.10", None, "CSV", "landing/clinic/c2.csv", T1),
    ]
    spark.createDataFrame(
        clinic,
        "claim_id string, patient_id string, doctor_id string, encounter_date string, diagnosis_code string, "
        "claim_amount string, visit_type string, source_format string, landing_file string, landed_at timestamp",
    ).write.parquet(f"{root}/clinic_claim_rows.parquet")
    spark.createDataFrame(
        [("CLN-1", "PAT-1", "FAC-1", "2024-02-20", "2024-02-25", "DRG-470", 5000.0, "landing/hospital/h1.parquet", T0)],
        "hospital_claim_id string, patient_id string, facility_id string, admission_date string, discharge_date string, "
        "drg_code string, total_facility_charges double, landing_file string, landed_at timestamp",
    ).write.parquet(f"{root}/hospital_claim_rows.parquet")
    spark.createDataFrame(
        [("landing/edi_837/e1.json", 1, T0, _edi_line("EDI837-1", "PAT-3", 300.30))],
        "landing_file string, line_no bigint, landed_at timestamp, line string",
    ).write.parquet(f"{root}/edi_claim_lines.parquet")
    files = [
        ("landing/clinic/c1.csv", "clinic_csv", "csv", 100, T0),
        ("landing/clinic/p1.parquet", "clinic_parquet", "parquet", 100, T0),
        ("landing/hospital/h1.parquet", "hospital", "parquet", 100, T0),
        ("landing/edi_837/e1.json", "edi_837", "json", 100, T0),
        ("landing/clinic/c2.csv", "clinic_csv", "csv", 100, T1),
    ]
    spark.createDataFrame(
        files, "file_path string, feed string, file_format string, size_bytes bigint, landed_at timestamp"
    ).write.parquet(f"{root}/landing_files.parquet")
    runs = [
        (1, dt.datetime(2024, 3, 5, 12, 0), None, "completed", None),
        (2, dt.datetime(2024, 3, 6, 12, 0), None, "completed", None),
        (3, dt.datetime(2024, 3, 6, 12, 20), None, "completed", None),
    ]
    spark.createDataFrame(
        runs, "run_id bigint, run_at timestamp, feeds array<string>, status string, feeds_done bigint"
    ).write.parquet(f"{root}/load_runs.parquet")
    return root


def test_silver_has_seven_rows_after_each_load(spark, edge_dir):
    assert jobs.silver_as_of_run(spark, edge_dir, 1).count() == 7
    assert jobs.silver_as_of_run(spark, edge_dir, 2).count() == 7
    assert jobs.silver_unified_claims(spark, edge_dir).count() == 7


def test_gold_daily_after_load_two(spark, edge_dir):
    rows = {
        (r["service_date"], r["source_system"]): (r["total_claim_count"], r["total_revenue"], r["max_single_claim_amount"])
        for r in jobs.gold_financial_summary_daily(spark, edge_dir).collect()
    }
    assert rows == {
        (dt.date(2024, 3, 5), "EDI-837"): (1, 300.30, 300.30),
        (dt.date(2024, 3, 2), "CLINIC"): (1, 200.20, 200.20),
        (dt.date(2024, 3, 1), "CLINIC"): (2, 135.10, 150.10),
        (dt.date(2024, 2, 20), "HOSPITAL"): (1, 5000.0, 5000.0),
        (None, "CLINIC"): (1, None, None),
    }


def test_gold_patients_after_load_two(spark, edge_dir):
    rows = {
        r["patient_id"]: (r["lifetime_visits"], r["lifetime_spend"], r["first_visit_date"], r["last_visit_date"])
        for r in jobs.gold_patient_summary(spark, edge_dir).collect()
    }
    assert rows == {
        "PAT-1": (4, 5350.30, dt.date(2024, 2, 20), dt.date(2024, 3, 2)),
        "PAT-3": (1, 300.30, dt.date(2024, 3, 5), dt.date(2024, 3, 5)),
        "PAT-2": (1, -15.0, dt.date(2024, 3, 1), dt.date(2024, 3, 1)),
    }


def test_digest_lists_only_the_latest_day(spark, edge_dir):
    [digest] = jobs.latest_day_digest(spark, edge_dir).collect()
    assert digest["digest_date"] == dt.date(2024, 3, 5)
    assert digest["subject"] == "Automated Alert: Gold Layer Financial Summary (2024-03-05)"
    assert "<td>EDI-837</td><td>1</td><td>300.30</td>" in digest["html"]
    assert "CLINIC" not in digest["html"]


def test_upserting_run_by_run_equals_one_build_and_is_idempotent(spark, edge_dir):
    log = LandingLog.read(spark, edge_dir)
    path = f"{tempfile.mkdtemp(prefix='edge-silver-')}/silver"
    for run in (1, 2, 3):
        loaded = claim_plans.unified_claims_with_run(replay(log, None, run)).filter(F.col("_run_id") == run)
        add_claims(spark, loaded.drop("_run_id"), path, f"run-{run}")
    # Applying run 2 again changes nothing.
    again = claim_plans.unified_claims_with_run(replay(log, None, 2)).filter(F.col("_run_id") == 2)
    add_claims(spark, again.drop("_run_id"), path, "run-2")
    cols = ["unified_claim_id", "patient_id", "service_date", "total_amount", "source_system"]
    stepwise = sorted(map(tuple, current_claims(SnapshotTable(spark, path)).select(*cols).collect()), key=str)
    one_build = sorted(map(tuple, jobs.silver_unified_claims(spark, edge_dir).select(*cols).collect()), key=str)
    assert stepwise == one_build


def test_changes_and_state_by_run(spark, edge_dir):
    changes = {(r["run_id"], r["change"], r["unified_claim_id"]) for r in jobs.silver_changes_by_run(spark, edge_dir).collect()}
    assert (2, "update", "CLN-1") in changes
    assert (1, "insert", None) in changes
    state = {r["run_id"]: r for r in jobs.silver_state_by_run(spark, edge_dir).collect()}
    assert state[1]["rows"] == 7 and state[1]["keys"] == 6
    assert state[2]["updated"] == 1 and state[2]["inserted"] == 0
    assert state[3]["updated"] == 0 and state[3]["rows"] == 7


def test_quarantine_reasons(spark, edge_dir):
    reasons = {r["unified_claim_id"]: r["reasons"] for r in jobs.claim_quarantine(spark, edge_dir).collect()}
    assert reasons["CLN-3"] == ["bad_date", "bad_amount"]
    assert reasons["CLN-2"] == ["negative_amount"]
    assert reasons[None] == ["null_id"]


def test_rebuilding_silver_in_place_changes_nothing(spark, edge_dir):
    path = f"{tempfile.mkdtemp(prefix='edge-rerun-')}/silver"
    first = jobs.silver_unified_claims(spark, edge_dir, path).drop("_silver_processed_at")
    before = sorted(map(tuple, first.collect()), key=str)
    second = jobs.silver_unified_claims(spark, edge_dir, path).drop("_silver_processed_at")
    assert sorted(map(tuple, second.collect()), key=str) == before
    assert SnapshotTable(spark, path).head()["version"] == 1
