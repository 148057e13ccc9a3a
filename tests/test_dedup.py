"""Keep-latest-per-key on built rows: winners, delivery counts and large groups of copies.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators.dedup import COPY_CHUNK, latest_per_key

SCHEMA = (
    "unified_claim_id string, patient_id string, service_date date, total_amount double, source_system string, "
    "landing_file string, landed_at timestamp, _ingested_at timestamp"
)
T1 = dt.datetime(2024, 1, 1, 6)
T2 = dt.datetime(2024, 1, 2, 6)


def test_later_load_wins_and_deliveries_are_counted(spark):
    rows = [
        ("C-1", "P-1", dt.date(2024, 1, 1), 10.0, "CLINIC", "a.csv", T1, T1),
        ("C-1", "P-1", dt.date(2024, 1, 1), 12.0, "CLINIC", "b.csv", T2, T2),
        ("C-1", "P-1", dt.date(2024, 1, 1), 12.0, "CLINIC", "b.csv", T2, T2),
        ("C-1", "P-9", dt.date(2024, 1, 5), 99.0, "HOSPITAL", "h.parquet", T1, T1),
    ]
    out = {(r["unified_claim_id"], r["source_system"]): r for r in latest_per_key(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out[("C-1", "CLINIC")]["total_amount"] == 12.0
    assert out[("C-1", "CLINIC")]["deliveries"] == 3
    assert out[("C-1", "HOSPITAL")]["deliveries"] == 1


def test_null_amount_is_lowest_among_tied_deliveries(spark):
    rows = [
        ("C-2", "P-1", dt.date(2024, 1, 1), None, "CLINIC", "a.csv", T1, T1),
        ("C-2", "P-1", dt.date(2024, 1, 1), 5.0, "CLINIC", "a.csv", T1, T1),
    ]
    [row] = latest_per_key(spark.createDataFrame(rows, SCHEMA)).collect()
    assert row["total_amount"] == 5.0


def test_many_copies_of_a_null_id_row_are_all_kept(spark):
    copies = COPY_CHUNK * 2 + 17
    many = spark.range(copies).select(
        F.lit(None).cast("string").alias("unified_claim_id"),
        F.lit("P-1").alias("patient_id"),
        F.lit(dt.date(2024, 1, 1)).alias("service_date"),
        F.lit(1.0).alias("total_amount"),
        F.lit("CLINIC").alias("source_system"),
        F.lit("a.csv").alias("landing_file"),
        F.lit(T1).alias("landed_at"),
        F.lit(T1).alias("_ingested_at"),
    )
    other = spark.createDataFrame([(None, "P-2", None, None, "CLINIC", "a.csv", T1, T1)], SCHEMA)
    out = latest_per_key(many.unionByName(other))
    assert out.count() == copies + 1
    assert out.filter(F.col("deliveries") != 1).count() == 0
    assert out.filter(F.col("patient_id") == "P-1").count() == copies
