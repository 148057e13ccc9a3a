"""Upserting deliveries in any batches and any order gives the one-shot latest per key.

The deliveries are generated; all values are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimflow.operators.dedup import latest_per_key
from claimflow.operators.upsert import dedupe_batch, upsert

SCHEMA = (
    "unified_claim_id string, patient_id string, service_date date, total_amount double, source_system string, "
    "landing_file string, landed_at timestamp, _ingested_at timestamp, _tiebreak struct<line_no:bigint>"
)
VALUES = ["unified_claim_id", "patient_id", "service_date", "total_amount", "source_system"]

delivery = st.tuples(
    st.sampled_from(["C-1", "C-2", "C-3", None]),
    st.sampled_from(["P-1", "P-2", None]),
    st.sampled_from([dt.date(2024, 1, 1), dt.date(2024, 1, 2), None]),
    st.sampled_from([10.0, 20.5, -3.0, None]),
    st.sampled_from(["CLINIC", "HOSPITAL"]),
    st.integers(min_value=1, max_value=4),
    st.integers(min_value=1, max_value=3),
)


def _rows(items):
    out = []
    for i, (cid, pid, day, amount, source, run, line) in enumerate(items):
        at = dt.datetime(2024, 2, run, 6, 0)
        out.append((cid, pid, day, amount, source, f"f{run}-{line}.csv", at, at, (line,)))
    return out


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(items=st.lists(delivery, min_size=1, max_size=12), cuts=st.integers(min_value=1, max_value=4), seed=st.integers(0, 99))
def test_batches_in_any_order_match_one_build(spark, items, cuts, seed):
    rows = _rows(items)
    expected = latest_per_key(spark.createDataFrame(rows, SCHEMA)).select(*VALUES)
    shuffled = rows[:]
    random.Random(seed).shuffle(shuffled)
    size = max(1, len(shuffled) // cuts)
    batches = [shuffled[i : i + size] for i in range(0, len(shuffled), size)]
    target = None
    for b in batches:
        batch = dedupe_batch(spark.createDataFrame(b, SCHEMA))
        target = batch if target is None else upsert(target, batch)
        target = spark.createDataFrame(target.collect(), target.schema)
    got = sorted(map(tuple, target.select(*VALUES).collect()), key=str)
    want = sorted(map(tuple, expected.collect()), key=str)
    assert got == want
    keyed = target.filter(F.col("unified_claim_id").isNotNull())
    assert keyed.count() == keyed.select("unified_claim_id", "source_system").distinct().count()
