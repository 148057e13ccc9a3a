"""Stored Bronze, and the jobs that build Silver from it."""

from __future__ import annotations

import dataclasses
import json

import pytest
from pyspark.sql import functions as F

from claimflow.functions.parsing import round_half_up
from claimflow.operators import edi
from claimflow.plans import jobs, release_jobs, release_sql
from claimflow.sources import bronze, feed_schemas
from claimflow.sources.landing import CLINIC_CSV, EDI_837, LandingLog, fresh_load, replay
from claimflow.sources.silver import current_claims, public_silver
from claimflow.sources.tables import SnapshotTable, fresh_dir, register_tables, session_schema
from tests.compare import assert_same_rows, run_duckdb

VALUES = ["unified_claim_id", "patient_id", "service_date", "total_amount", "source_system"]


@pytest.mark.parametrize("name", ["gated_release_by_file", "silver_reload_after_reset", "sql_session_schema"])
def test_matches_sql(spark, odd, name):
    found = getattr(release_jobs, name)(spark, odd)
    assert_same_rows(found.drop("_silver_processed_at"), run_duckdb(odd, getattr(release_sql, name.upper())))


def test_without_a_limit_the_release_is_all_of_silver(spark, sf_small):
    root = fresh_dir(spark, "open-gate")
    files = release_jobs.gated_release_by_file(spark, sf_small, limit=1, root=root)
    released = public_silver(SnapshotTable(spark, f"{root}/silver").read()).select(VALUES)
    assert_same_rows(released, jobs.silver_unified_claims(spark, sf_small).select(VALUES).toPandas())
    assert files.agg(F.sum("published_rows")).first()[0] == released.count()


def test_bronze_takes_each_file_once(spark, sf_small):
    path = fresh_dir(spark, "bronze-in-steps")
    first = jobs.bronze_ingest_clinic_csv(spark, sf_small, path, max_run_id=100).count()
    steps = jobs.bronze_ingest_clinic_csv(spark, sf_small, path)
    jobs.bronze_ingest_clinic_csv(spark, sf_small, path)
    table = SnapshotTable(spark, path)
    assert 0 < first < steps.count() and len(table.snapshots()) == 2
    assert_same_rows(steps, jobs.bronze_ingest_clinic_csv(spark, sf_small).toPandas())
    # Files without rows are recorded as well.
    loads = replay(LandingLog.read(spark, sf_small), [CLINIC_CSV])
    assert table.loaded_files().count() == loads.loaded_versions().count()


def test_a_second_build_from_the_same_bronze_adds_nothing(spark, sf_small):
    root = fresh_dir(spark, "built-twice")
    release_jobs.silver_reload_after_reset(spark, sf_small, root)
    folder = release_jobs.current_folder(spark, root)
    tables = {f: SnapshotTable(spark, f"{folder}/bronze_{f}") for f in ("clinic_csv", "clinic_parquet", "hospital", "edi_837")}
    silver = SnapshotTable(spark, f"{folder}/silver")
    before = current_claims(silver)
    assert before.filter("unified_claim_id IS NULL").count() > 0
    release_jobs.build_silver(spark, tables, silver.path)
    assert len(silver.snapshots()) == 1
    bronze.load_feeds(fresh_load(LandingLog.read(spark, sf_small)), folder)
    assert all(len(t.snapshots()) == 1 for t in tables.values())
    release_jobs.reset(spark, root)
    assert not SnapshotTable(spark, f"{release_jobs.current_folder(spark, root)}/silver").exists()


def test_a_table_can_be_read_while_it_is_registered_again(spark):
    table = SnapshotTable(spark, fresh_dir(spark, "registered"))
    table.commit(spark.range(3))
    register_tables(spark, {"numbers": table.path}, "short_names")
    before = spark.catalog.currentDatabase()
    with session_schema(spark, "short_names") as name:
        reader = spark.sql("SELECT * FROM numbers")
        table.append(spark.range(2).withColumn("added", F.lit("x")))
        register_tables(spark, {"numbers": table.path}, "short_names")
        assert name == "short_names" and reader.count() == 3
        assert spark.sql("SELECT count(*), count(added) FROM numbers").first() == (5, 2)
    assert spark.catalog.currentDatabase() == before


def test_an_unknown_json_field_enters_the_stored_schema(spark, sf_small):
    log = LandingLog.read(spark, sf_small)
    loads = replay(log, [EDI_837])
    runs = [r[0] for r in loads.loaded_versions().select("run_id").distinct().orderBy("run_id").collect()]
    path = fresh_dir(spark, "schemas")
    feed_schemas.widen_schemas(replay(log, [EDI_837], max_run_id=runs[-2]), path)
    # A made-up line with fields that the feed does not have.
    last = loads.loaded_versions().filter(F.col("run_id") == runs[-1]).first()
    line = json.dumps({"claim_information": {"copay": 1.5, "notes": [{"by": "x"}]}})
    added = spark.createDataFrame([(last["landing_file"], 10**6, last["landed_at"], line)], "landing_file string, line_no long, landed_at timestamp, line string")
    wider = replay(dataclasses.replace(log, edi_lines=log.edi_lines.unionByName(added)), [EDI_837])
    rows = {r["field"]: (r["data_type"], r["first_run_id"]) for r in feed_schemas.schema_fields(feed_schemas.widen_schemas(wider, path)).collect()}
    assert rows["claim_information.copay"] == ("double", runs[-1])
    assert rows["claim_information.notes"] == ("array<struct<by:string>>", runs[-1])
    assert rows["subscriber.patient_id"][1] == runs[0]
    feed_schemas.widen_schemas(wider, path)
    assert len(SnapshotTable(spark, path).snapshots()) == 2


def test_clean_rows_go_on_to_silver(spark, sf_small):
    path = fresh_dir(spark, "clean")
    faulty = jobs.claim_quarantine(spark, sf_small, silver_path=path)
    clean = SnapshotTable(spark, path).read()
    assert faulty.count() > 0 and clean.filter("unified_claim_id IS NULL OR total_amount < 0 OR service_date IS NULL").count() == 0
    keys = jobs.silver_unified_claims(spark, sf_small).filter("total_amount >= 0").select("unified_claim_id").distinct().count()
    assert 0 < clean.count() <= keys * 1.05


def test_very_large_amounts_are_reported(spark):
    row = spark.createDataFrame([(1e30, 2.345)], "big double, small double")
    assert tuple(row.select(round_half_up(F.col("big")), round_half_up(F.col("small"))).first()) == (1e30, 2.35)
    lines = "array<struct<line_number:bigint,procedure_code:string,unit_price:double>>"
    claim = spark.createDataFrame([("E-1", 5.0, [(1, "a", 6e25), (2, "b", 6e25)])], f"unified_claim_id string, total_amount double, service_lines {lines}")
    [found] = edi.charge_line_mismatch(claim).collect()
    assert found["line_total"] == pytest.approx(1.2e26) and found["line_count"] == 2
