"""Building Silver in steps, and values that parsers must refuse or survive."""

from __future__ import annotations

import dataclasses

from pyspark.sql import functions as F

from claimflow.functions.edi import DATA_FIELDS
from claimflow.functions.parsing import exact_sum, plain_decimal, strict_date
from claimflow.plans import jobs
from claimflow.sources.landing import EDI_837, LandingLog, replay
from claimflow.sources.tables import SnapshotTable, fresh_dir


def test_two_builds_equal_one(spark, sf_small):
    path = f"{fresh_dir(spark, 'two-builds')}/silver"
    columns = ["unified_claim_id", "patient_id", "service_date", "total_amount", "source_system"]
    jobs.silver_unified_claims(spark, sf_small, path, max_run_id=100)
    twice = jobs.silver_unified_claims(spark, sf_small, path).select(columns)
    once = jobs.silver_unified_claims(spark, sf_small).select(columns)
    assert once.filter("unified_claim_id IS NULL").count() > 0
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_numbers_and_dates_end_where_the_text_ends(spark):
    row = spark.createDataFrame([("12\n", "2026-01-02\n", "99999999999999999999")], "n string, d string, big string")
    found = row.select(plain_decimal(F.col("n")), strict_date(F.col("d")), plain_decimal(F.col("big"))).first()
    assert tuple(found) == (None, None, 1e20)
    assert row.select(exact_sum(plain_decimal(F.col("big")))).first()[0] == 1e20


def test_a_line_cut_anywhere_has_no_data(spark, sf_small):
    log = LandingLog.read(spark, sf_small)
    first = replay(log, [EDI_837]).bronze(EDI_837).filter("NOT _malformed").select("line", "landing_file", "landed_at").first()
    # Deliberately cut lines, made for the test.
    cut = [(first.landing_file, i, first.landed_at, first.line[:i]) for i in range(1, len(first.line))]
    lines = spark.createDataFrame(cut, "landing_file string, line_no long, landed_at timestamp, line string")
    bronze = replay(dataclasses.replace(log, edi_lines=lines), [EDI_837]).bronze(EDI_837)
    assert bronze.count() == len(cut)
    assert bronze.filter(" OR ".join(f"{c} IS NOT NULL" for c in DATA_FIELDS)).count() == 0


def test_gold_jobs_replace_their_table_by_a_new_snapshot(spark, sf_small):
    path = fresh_dir(spark, "gold-twice")
    first = jobs.gold_patient_summary(spark, sf_small, path).drop("_gold_processed_at")
    second = jobs.gold_patient_summary(spark, sf_small, path).drop("_gold_processed_at")
    assert sorted(r["version"] for r in SnapshotTable(spark, path).commits().collect()) == [1, 2]
    # Who read the first snapshot can still do so.
    assert first.count() == second.count() > 0 and first.exceptAll(second).count() == 0
