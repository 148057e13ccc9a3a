"""Streaming jobs end equal to their batch counterparts, however rows are batched."""

from __future__ import annotations

import datetime as dt

from claimflow.plans import jobs
from tests.compare import assert_same_rows

VALUES = ["unified_claim_id", "patient_id", "service_date", "total_amount", "source_system"]


def test_streamed_silver_equals_batch_silver_with_small_batches(spark, odd):
    streamed = jobs.streaming_silver_upsert(spark, odd, max_files_per_trigger=7).select(*VALUES)
    batch = jobs.silver_unified_claims(spark, odd).select(*VALUES)
    assert_same_rows(streamed, batch.toPandas())


def test_streamed_daily_summary_retracts_corrections(spark, odd):
    streamed = jobs.streaming_daily_summary(spark, odd, max_files_per_trigger=5)
    batch = jobs.gold_financial_summary_daily(spark, odd).drop("_gold_processed_at")
    assert_same_rows(streamed, batch.toPandas())


def test_rows_are_brought_together_before_they_are_parsed(spark, sf_small):
    replay = jobs.replay(jobs.LandingLog.read(spark, sf_small), [jobs.EDI_837])
    by_run = replay.bronze(jobs.EDI_837, by_run=True)
    plan = by_run._jdf.queryExecution().optimizedPlan().toString()
    assert -1 < plan.index("from_json") < plan.index("RebalancePartitions")
    assert by_run.exceptAll(replay.bronze(jobs.EDI_837)).count() == 0 and by_run.count() > 0
