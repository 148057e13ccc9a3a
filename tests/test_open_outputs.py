"""Jobs whose result is an estimate, a sample or a graph, checked by brute force."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from claimflow.plans import jobs
from tests.compare import run_duckdb
from claimflow.plans import sql_statements


def test_approx_distinct_patients_within_tolerance(spark, odd):
    approx = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_patients_daily(spark, odd).collect()}
    exact = {(r[0], r[1]): r[2] for r in jobs.daily_active_patients(spark, odd).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n
        else:
            assert abs(approx[key] - n) <= 0.05 * n


def test_approx_quantiles_rank_condition(spark, odd):
    amounts: dict[str, list[float]] = {}
    for r in jobs.silver_unified_claims(spark, odd).filter(F.col("total_amount").isNotNull()).collect():
        amounts.setdefault(r["source_system"], []).append(r["total_amount"])
    for row in jobs.approx_claim_amount_quantiles(spark, odd).collect():
        values = sorted(amounts[row["source_system"]])
        n = len(values)
        assert row["n"] == n
        for p, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not an amount of {row['source_system']}"
            assert min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1


def test_member_linkage_matches_union_find(spark, sf_small):
    lines = run_duckdb(sf_small, sql_statements.BASE_CTES + "SELECT line FROM bronze_edi WHERE is_object")["line"]
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    patients = set()
    for text in lines:
        sub = json.loads(text).get("subscriber") or {}
        p, m = sub.get("patient_id"), sub.get("member_id")
        if p is None:
            continue
        patients.add(p)
        find("P" + p)
        if m is not None:
            a, b = find("P" + p), find("M" + m)
            if a != b:
                parent[a] = b
    groups: dict[str, list[str]] = {}
    for p in patients:
        groups.setdefault(find("P" + p), []).append(p)
    members: dict[str, int] = {}
    for node in list(parent):
        if node.startswith("M"):
            root = find(node)
            members[root] = members.get(root, 0) + 1
    expected = {}
    for root, ps in groups.items():
        for p in ps:
            expected[p] = (min(ps), len(ps), members.get(root, 0))
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.patient_member_linkage(spark, sf_small).collect()}
    assert got == expected


def test_preview_rows_are_silver_rows(spark, odd):
    cols = ["unified_claim_id", "patient_id", "service_date", "total_amount", "source_system"]
    preview = jobs.silver_preview(spark, odd).select(*cols)
    assert preview.count() == 10
    assert preview.exceptAll(jobs.silver_unified_claims(spark, odd).select(*cols)).count() == 0


def test_edi_details_read_quoted_charges(spark, odd):
    details = jobs.edi_claim_details(spark, odd)
    expected = run_duckdb(
        odd,
        sql_statements.BASE_CTES
        + "SELECT count(*) AS n, count(TRY_CAST(line ->> '$.claim_information.total_claim_charge_amount' AS DOUBLE)) AS c "
        "FROM bronze_edi WHERE is_object",
    )
    assert details.count() == int(expected["n"][0])
    assert details.filter(F.col("total_amount").isNotNull()).count() == int(expected["c"][0])


def test_edi_bronze_keeps_every_line(spark, odd):
    bronze = jobs.bronze_ingest_edi_837(spark, odd)
    counts = run_duckdb(
        odd,
        sql_statements.BASE_CTES + "SELECT count(*) AS n, count(*) FILTER (WHERE NOT is_object) AS bad FROM bronze_edi",
    )
    assert bronze.count() == int(counts["n"][0])
    all_null = F.col("transaction_type").isNull() & F.col("claim_information").isNull() & F.col("subscriber").isNull()
    assert bronze.filter(all_null & F.col("_corrupt_record").isNotNull()).count() == int(counts["bad"][0])


def test_schema_log_finds_added_fields(spark, sf_small):
    fields = {(r["feed"], r["field"]) for r in jobs.bronze_schema_inference(spark, sf_small).collect()}
    assert ("clinic_csv", "visit_type") in fields
    assert ("edi_837", "claim_information.place_of_service") in fields
    assert ("hospital", "total_facility_charges") in fields


def test_gold_refresh_and_sql_registry(spark, sf_small):
    versions = {r["table_name"]: r for r in jobs.gold_refresh(spark, sf_small).collect()}
    assert versions["silver_unified_claims"]["rows"] == jobs.silver_unified_claims(spark, sf_small).count()
    assert versions["gold_patient_summary"]["rows"] == jobs.gold_patient_summary(spark, sf_small).count()
    registry = {r["table_name"]: r for r in jobs.sql_table_registry(spark, sf_small).collect()}
    assert set(registry) >= {"bronze_edi_837", "silver_unified_claims", "gold_financial_summary_daily"}
    assert registry["gold_financial_summary_daily"]["sql_rows"] == jobs.gold_financial_summary_daily(spark, sf_small).count()
