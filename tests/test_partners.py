"""Partner files against Python's own CSV reader, and loads in steps against one load."""

from __future__ import annotations

import csv
import datetime as dt
import re

from pyspark.sql import functions as F

from claimflow.functions.delimited import split_line
from claimflow.plans import jobs, partner_jobs
from claimflow.sources import partners
from claimflow.sources.silver import current_claims, public_silver
from claimflow.sources.tables import SnapshotTable, fresh_dir

VALUES = ["unified_claim_id", "patient_id", "service_date", "total_amount", "source_system"]


def expected_rows(spark, data_dir: str) -> list[dict]:
    """Rows of each file's first version, read line by line."""
    feeds = {r["folder"]: r for r in spark.read.parquet(f"{data_dir}/partner_feeds.parquet").collect()}
    versions: dict = {}
    for r in spark.read.parquet(f"{data_dir}/partner_file_lines.parquet").collect():
        if r["landing_file"].rsplit("/", 1)[0] in feeds:
            versions.setdefault(r["landing_file"], {}).setdefault(r["landed_at"], []).append((r["line_no"], r["line"]))
    out = []
    for path, by_time in versions.items():
        feed, at = feeds[path.rsplit("/", 1)[0]], min(by_time)

        def fields(line: str) -> list[str] | None:
            try:
                return next(csv.reader([line], delimiter=feed["delimiter"], quotechar=feed["quote"], strict=True))
            except csv.Error:
                return None

        (_, header), *lines = sorted(by_time[at])
        names = [n.lower() for n in fields(header)]
        for _, line in lines:
            if line:
                found = fields(line)
                good = found is not None and len(found) == len(names)
                row = {n: None if v in ("", feed["null_text"]) else v for n, v in zip(names, found)} if good else {}
                out.append({"feed": feed["folder"], "path": path, "at": at, "names": names, "corrupt": None if good else line, "row": row})
    return out


def test_fields_of_a_line(spark):
    lines = {
        "a,b,,": ["a", "b", "", ""],
        'a," b,c ",d': ["a", " b,c ", "d"],
        '"say ""no""",x': ['say "no"', "x"],
        '"""",""': ['"', ""],
        '"a,""b",c': ['a,"b', "c"],
        'x,"open': None,
        'x,"a,b,c""': None,
        '5" pipe,x': ['5" pipe', "x"],
        "": [""],
    }
    table = spark.createDataFrame([(line,) for line in lines], "line string")
    found = table.select("line", split_line(F.col("line"), F.lit(","), F.lit('"')).alias("fields")).collect()
    assert {r["line"]: r["fields"] for r in found} == lines


def test_rows_equal_those_of_a_csv_reader(spark, odd):
    columns = [*partners.PARTNER_COLUMNS, "_corrupt_record", "_source_feed", "_ingested_file_name"]
    found = partner_jobs.partner_file_ingest(spark, odd).select(columns).collect()
    expected = [(*[r["row"].get(c) for c in partners.PARTNER_COLUMNS], r["corrupt"], r["feed"], r["path"]) for r in expected_rows(spark, odd)]
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert any(r["_corrupt_record"] for r in found)


def narrowest(values: list[str]) -> str:
    def real_day(v: str) -> bool:
        try:
            return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v)) and bool(dt.date.fromisoformat(v))
        except ValueError:
            return False

    if not values:
        return "string"
    if all(re.fullmatch("-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values):
        return "bigint"
    if all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) for v in values):
        return "double"
    return "date" if all(map(real_day, values)) else "string"


def test_schemas_are_the_narrowest_and_widen_with_new_files(spark, odd):
    rows = expected_rows(spark, odd)
    names = {(r["feed"], n): None for r in rows for n in r["names"]}
    expected = {}
    for feed, name in names:
        values = [r["row"][name] for r in rows if r["feed"] == feed and r["row"].get(name) is not None]
        files = {r["path"]: r["at"] for r in rows if r["feed"] == feed and name in r["names"]}
        expected[feed, name] = (narrowest(values), len(values), len(files), min(files.values()))
    found = partner_jobs.partner_schema_inference(spark, odd).collect()
    assert {(r[0], r[1]): tuple(r[2:]) for r in found} == expected
    assert {"bigint", "double", "date", "string"} <= {r["data_type"] for r in found}

    lines, feeds = partner_jobs._tables(spark, odd)
    path = fresh_dir(spark, "schemas-in-steps")
    partners.widen_schemas(spark, lines.filter("landing_file LIKE '%_00000.csv'"), feeds, path)
    assert partners.partner_schemas(SnapshotTable(spark, path)).count() < len(expected)
    again = partner_jobs.partner_schema_inference(spark, odd, path).collect()
    assert sorted(again) == sorted(found)
    partner_jobs.partner_schema_inference(spark, odd, path)
    assert len(SnapshotTable(spark, path).snapshots()) == 2

    bronze = partner_jobs.partner_file_ingest(spark, odd)
    feed = found[0]["feed"]
    typed = partners.typed_feed(bronze, partners.partner_schemas(SnapshotTable(spark, path)), feed)
    types = dict(typed.dtypes)
    assert all(types[r["column_name"]] == r["data_type"] for r in found if r["feed"] == feed)
    assert typed.count() == bronze.filter((F.col("_source_feed") == feed) & F.col("_corrupt_record").isNull()).count()


def test_a_rerun_adds_nothing_and_new_files_add_their_rows(spark, odd):
    lines, feeds = partner_jobs._tables(spark, odd)
    path = fresh_dir(spark, "partners-in-steps")
    partners.load_partner_files(spark, lines.filter("landing_file LIKE '%_00000.csv'"), feeds, path)
    first = SnapshotTable(spark, path).read().count()
    steps = partner_jobs.partner_file_ingest(spark, odd, path).drop("_ingested_at")
    partner_jobs.partner_file_ingest(spark, odd, path)
    once = partner_jobs.partner_file_ingest(spark, odd).drop("_ingested_at")
    assert 0 < first < once.count()
    assert steps.exceptAll(once).count() == 0 and once.exceptAll(steps).count() == 0
    assert len(SnapshotTable(spark, path).snapshots()) == 2
    none = partners.load_partner_files(spark, lines.limit(0), feeds, fresh_dir(spark, "no-partners"))
    assert none.read().count() == 0


def test_partner_claims_join_silver_and_leave_other_sources_alone(spark, odd):
    root = fresh_dir(spark, "silver-with-partners")
    jobs.silver_unified_claims(spark, odd, f"{root}/silver")
    others = SnapshotTable(spark, f"{root}/silver")
    before, folders = public_silver(current_claims(others)), others.snapshots()
    found = partner_jobs.partner_claims_silver(spark, odd, root)
    again = partner_jobs.partner_claims_silver(spark, odd, root)
    assert found.exceptAll(again).count() == 0 and again.exceptAll(found).count() == 0
    after = public_silver(current_claims(others)).filter("source_system != 'PARTNER'")
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    assert others.snapshots()[:1] == folders

    def amount(text: str | None) -> float | None:
        return float(text) if text and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None

    def day(text: str | None) -> dt.date | None:
        return dt.date.fromisoformat(text) if text and narrowest([text]) == "date" else None

    kept: dict = {}
    for i, r in enumerate(r for r in expected_rows(spark, odd) if r["corrupt"] is None):
        row = r["row"]
        values = (row.get("patient_id"), day(row.get("encounter_date")), amount(row.get("claim_amount")))
        order = (r["at"], r["path"], *[(v is not None, v or 0) if v is not None else (False,) for v in values])
        key = row.get("claim_id") or i
        kept[key] = max(kept.get(key, (order, values)), (order, values), key=lambda x: x[0])
    expected = [(k if isinstance(k, str) else None, *v, "PARTNER") for k, (_, v) in kept.items()]
    assert sorted(map(tuple, found.select(VALUES).collect()), key=repr) == sorted(expected, key=repr)
    gold = SnapshotTable(spark, f"{root}/gold/gold_financial_summary_daily").read()
    assert {r[0] for r in gold.select("source_system").distinct().collect()} == {"CLINIC", "HOSPITAL", "EDI-837", "PARTNER"}
