"""The run that loads each file, against a brute-force lookup, on generated schedules.

Runs and files are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimflow.sources.landing import FEEDS, assign_loads, feed_loads

START = dt.datetime(2024, 1, 1)

run_strategy = st.lists(
    st.tuples(
        st.integers(min_value=0, max_value=20 * 24),
        st.sampled_from([None, ["clinic_csv", "clinic_parquet"], ["hospital", "edi_837"]]),
        st.sampled_from(["completed", "completed", "stopped"]),
        st.integers(min_value=0, max_value=3),
    ),
    min_size=1,
    max_size=12,
    unique_by=lambda r: r[0],
)
file_strategy = st.lists(
    st.tuples(st.sampled_from(FEEDS), st.integers(min_value=-48, max_value=22 * 24)),
    min_size=1,
    max_size=15,
)


def _brute_force(runs, files):
    loads = []
    for run_id, (hour, feeds, status, done) in enumerate(sorted(runs), start=1):
        listed = feeds if feeds is not None else list(FEEDS)
        for pos, feed in enumerate(listed):
            if status != "stopped" or pos < done:
                loads.append((feed, run_id, START + dt.timedelta(hours=hour)))
    out = {}
    for i, (feed, hour) in enumerate(files):
        arrived = START + dt.timedelta(hours=hour, minutes=i % 3 * 20)
        candidates = [(at, rid) for f, rid, at in loads if f == feed and at >= arrived]
        out[f"f{i}"] = min(candidates)[1] if candidates else None
    return out


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(runs=run_strategy, files=file_strategy)
def test_each_file_goes_to_the_first_run_at_or_after_it(spark, runs, files):
    run_rows = [
        (run_id, START + dt.timedelta(hours=hour), feeds, status, done if status == "stopped" else None)
        for run_id, (hour, feeds, status, done) in enumerate(sorted(runs), start=1)
    ]
    runs_df = spark.createDataFrame(
        run_rows, "run_id bigint, run_at timestamp, feeds array<string>, status string, feeds_done bigint"
    )
    path_rows = [
        (feed, f"f{i}", START + dt.timedelta(hours=hour, minutes=i % 3 * 20)) for i, (feed, hour) in enumerate(files)
    ]
    paths = spark.createDataFrame(path_rows, "feed string, file_path string, first_landed_at timestamp")
    got = {r["file_path"]: r["run_id"] for r in assign_loads(paths, feed_loads(runs_df)).collect()}
    assert got == _brute_force(runs, files)
