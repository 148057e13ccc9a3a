"""Incremental file ingestion on real files in a fresh folder.

All claim rows below are made up for the tests.
"""

from __future__ import annotations

import json
import os
import tempfile
import time
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from claimflow.sources.files import default_feeds, landing_listing
from claimflow.streaming.ingest import BronzeLayout, ingest_feed, ingest_feeds, read_bronze, read_clinic_combined


@pytest.fixture()
def area():
    root = tempfile.mkdtemp(prefix="landing-test-")
    for sub in ("landing/clinic", "landing/hospital", "landing/edi_837"):
        os.makedirs(os.path.join(root, sub))
    return root


def _csv(path: str, header: list[str], rows: list[list[str]]) -> None:
    with open(path, "w") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join(r) + "\n")
    time.sleep(0.01)


def _parquet(path: str, columns: dict[str, list]) -> None:
    pq.write_table(pa.table(columns), path)
    time.sleep(0.01)


def _feeds(area):
    return default_feeds(os.path.join(area, "landing"))


def _layout(area):
    return BronzeLayout(os.path.join(area, "bronze"))


HEADER = ["claim_id", "patient_id", "doctor_id", "encounter_date", "diagnosis_code", "claim_amount"]


def test_rerun_adds_nothing_and_new_file_adds_its_rows(spark, area):
    feeds, layout = _feeds(area), _layout(area)
    clinic = os.path.join(area, "landing/clinic")
    _csv(f"{clinic}/a.csv", HEADER, [["CLN-1", "PAT-1", "DOC-1", "2024-03-01", "I10", "100.10"]])
    assert ingest_feed(spark, feeds["clinic_csv"], layout)
    assert read_bronze(spark, layout, "clinic_csv").count() == 1
    ingest_feed(spark, feeds["clinic_csv"], layout)
    assert read_bronze(spark, layout, "clinic_csv").count() == 1
    _csv(f"{clinic}/b.csv", HEADER, [["CLN-2", "PAT-2", "DOC-1", "2024-03-02", "I10", "5.00"]] * 2)
    ingest_feed(spark, feeds["clinic_csv"], layout)
    bronze = read_bronze(spark, layout, "clinic_csv")
    assert bronze.count() == 3
    assert bronze.filter(F.col("_ingested_file_name").endswith("b.csv")).count() == 2


def test_rewritten_file_is_ignored(spark, area):
    feeds, layout = _feeds(area), _layout(area)
    hospital = os.path.join(area, "landing/hospital")
    cols = {"hospital_claim_id": ["HOSP-1"], "patient_id": ["PAT-1"], "total_facility_charges": [5000.0]}
    _parquet(f"{hospital}/h1.parquet", cols)
    ingest_feed(spark, feeds["hospital"], layout)
    _parquet(f"{hospital}/h1.parquet", {**cols, "total_facility_charges": [9999.0]})
    ingest_feed(spark, feeds["hospital"], layout)
    rows = read_bronze(spark, layout, "hospital").collect()
    assert [r["total_facility_charges"] for r in rows] == [5000.0]


def test_shared_folder_each_feed_reads_its_own_files(spark, area):
    feeds, layout = _feeds(area), _layout(area)
    clinic = os.path.join(area, "landing/clinic")
    _csv(f"{clinic}/c.csv", HEADER, [["CLN-1", "PAT-1", "DOC-1", "2024-03-01", "I10", "abc"]])
    _parquet(f"{clinic}/p.parquet", {"claim_id": ["CLN-4"], "patient_id": ["PAT-1"], "claim_amount": [200.2]})
    with open(f"{clinic}/notes.txt", "w") as f:
        f.write("not a claim file\n")
    ingest_feeds(spark, feeds, layout, ["clinic_csv", "clinic_parquet"])
    assert [r["claim_id"] for r in read_bronze(spark, layout, "clinic_csv").collect()] == ["CLN-1"]
    assert [r["claim_id"] for r in read_bronze(spark, layout, "clinic_parquet").collect()] == ["CLN-4"]
    combined = {r["claim_id"]: r["_source_format"] for r in read_clinic_combined(spark, layout).collect()}
    assert combined == {"CLN-1": "CSV", "CLN-4": "PARQUET"}


def test_added_column_widens_and_reordered_header_binds_by_name(spark, area):
    feeds, layout = _feeds(area), _layout(area)
    clinic = os.path.join(area, "landing/clinic")
    _csv(f"{clinic}/old.csv", HEADER, [["CLN-1", "PAT-1", "DOC-1", "2024-03-01", "I10", "100.10"]])
    ingest_feed(spark, feeds["clinic_csv"], layout)
    reordered = ["claim_amount", "visit_type", "claim_id", "patient_id", "doctor_id", "encounter_date", "diagnosis_code"]
    _csv(f"{clinic}/new.csv", reordered, [["42.00", "office", "CLN-9", "PAT-9", "DOC-2", "2024-04-01", "E11.9"]])
    ingest_feed(spark, feeds["clinic_csv"], layout)
    rows = {r["claim_id"]: r for r in read_bronze(spark, layout, "clinic_csv").collect()}
    assert rows["CLN-9"]["claim_amount"] == "42.00"
    assert rows["CLN-9"]["visit_type"] == "office"
    assert rows["CLN-1"]["visit_type"] is None


def test_conflicting_parquet_type_stops_the_feed(spark, area):
    feeds, layout = _feeds(area), _layout(area)
    hospital = os.path.join(area, "landing/hospital")
    _parquet(f"{hospital}/h1.parquet", {"hospital_claim_id": ["HOSP-1"], "total_facility_charges": [1.0]})
    ingest_feed(spark, feeds["hospital"], layout)
    _parquet(f"{hospital}/h2.parquet", {"hospital_claim_id": ["HOSP-2"], "total_facility_charges": ["12.50"]})
    with pytest.raises(ValueError, match="total_facility_charges"):
        ingest_feed(spark, feeds["hospital"], layout)
    assert read_bronze(spark, layout, "hospital").count() == 1


def test_malformed_json_line_kept_as_corrupt_record(spark, area):
    feeds, layout = _feeds(area), _layout(area)
    edi = os.path.join(area, "landing/edi_837")
    good = {
        "transaction_type": "837P",
        "subscriber": {"member_id": "SUB-1", "patient_id": "PAT-3"},
        "claim_information": {"claim_id": "EDI837-1", "total_claim_charge_amount": 300.3, "place_of_service": "11"},
    }
    quoted = {"claim_information": {"claim_id": "EDI837-2", "total_claim_charge_amount": "12.00"}}
    with open(f"{edi}/e1.json", "w") as f:
        f.write(json.dumps(good) + "\n")
        f.write(json.dumps(quoted) + "\n")
        f.write('{"transaction_type":"837P","subscri\n')
    ingest_feed(spark, feeds["edi_837"], layout)
    rows = read_bronze(spark, layout, "edi_837").collect()
    by_id = {r["claim_information"]["claim_id"] if r["claim_information"] else None: r for r in rows}
    assert by_id["EDI837-1"]["_corrupt_record"] is None
    assert by_id["EDI837-1"]["claim_information"]["place_of_service"] == "11"
    assert by_id["EDI837-2"]["claim_information"]["total_claim_charge_amount"] is None
    assert by_id["EDI837-2"]["_corrupt_record"] is not None
    assert by_id[None]["_corrupt_record"].startswith('{"transaction_type"')


def test_feed_without_files_is_skipped(spark, area):
    feeds, layout = _feeds(area), _layout(area)
    _parquet(
        os.path.join(area, "landing/hospital/h.parquet"), {"hospital_claim_id": ["HOSP-1"], "patient_id": ["PAT-1"]}
    )
    done = ingest_feeds(spark, feeds, layout)
    assert done == {"clinic_csv": False, "clinic_parquet": False, "hospital": True, "edi_837": False}
    assert read_bronze(spark, layout, "hospital").count() == 1


def test_listing_shows_each_feed_folder_without_empty_files(spark, area):
    clinic = os.path.join(area, "landing/clinic")
    _csv(f"{clinic}/a.csv", HEADER, [["CLN-1", "PAT-1", "DOC-1", "2024-03-01", "I10", "1.00"]])
    open(f"{clinic}/empty.csv", "w").close()
    listed = {(r["feed"], os.path.basename(r["path"])) for r in landing_listing(spark, _feeds(area)).collect()}
    assert listed == {("clinic_csv", "a.csv")}


def test_a_feed_with_another_delimiter_loads_by_its_options(spark, area):
    feed = replace(_feeds(area)["clinic_csv"], options={"sep": ";"})
    with open(os.path.join(area, "landing/clinic/a.csv"), "w") as f:
        f.write("claim_id;claim_amount\nCLN-1;100,10\n")
    assert ingest_feed(spark, feed, _layout(area))
    row = read_bronze(spark, _layout(area), "clinic_csv").first()
    assert (row["claim_id"], row["claim_amount"]) == ("CLN-1", "100,10")
