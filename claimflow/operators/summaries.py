"""Gold summaries and Silver checks: grouped aggregates over unified claims.

Every aggregate here is partial-then-final (map-side combine), so a hot
group such as the placeholder patient or the one-day EDI backfill is reduced
before the shuffle.  Money is summed exactly in cents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import exact_sum, month_text


def _stamp(now: Column | None) -> Column:
    return now if now is not None else F.current_timestamp()


def _claim_count(copies: Column | None) -> Column:
    """Rows with an id, each counted ``copies`` times."""
    if copies is None:
        return F.count("unified_claim_id")
    return F.coalesce(F.sum(F.when(F.col("unified_claim_id").isNotNull(), copies)), F.lit(0)).cast("bigint")


def financial_summary_daily(silver: DataFrame, now: Column | None = None, copies: Column | None = None) -> DataFrame:
    """Per (service_date, source_system): claims with an id, revenue, largest claim.

    ``copies`` tells how many equal claims a row stands for (one without it).
    """
    return silver.groupBy("service_date", "source_system").agg(
        _claim_count(copies).alias("total_claim_count"),
        exact_sum(F.col("total_amount"), copies).alias("total_revenue"),
        F.max("total_amount").alias("max_single_claim_amount"),
        _stamp(now).alias("_gold_processed_at"),
    )


def patient_summary(silver: DataFrame, now: Column | None = None, copies: Column | None = None) -> DataFrame:
    """Per patient across sources: claims, spend, first and last visit date; ``copies`` as in the daily summary."""
    return silver.groupBy("patient_id").agg(
        _claim_count(copies).alias("lifetime_visits"),
        exact_sum(F.col("total_amount"), copies).alias("lifetime_spend"),
        F.min("service_date").alias("first_visit_date"),
        F.max("service_date").alias("last_visit_date"),
        _stamp(now).alias("_gold_processed_at"),
    )


def source_totals(silver: DataFrame) -> DataFrame:
    """Per source: all rows, dollars, most recent service; largest count first."""
    return (
        silver.groupBy("source_system")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            exact_sum(F.col("total_amount")).alias("total_dollars"),
            F.max("service_date").alias("most_recent_service"),
        )
        .orderBy(F.desc("total_claims"), F.asc("source_system"))
    )


def duplicate_keys(df: DataFrame, keys: tuple[str, ...] = ("unified_claim_id", "source_system")) -> DataFrame:
    """Keys occurring more than once, with ``duplicate_count``; NULL forms one group."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("duplicate_count"))
        .filter(F.col("duplicate_count") > 1)
    )


def daily_active_patients(silver: DataFrame) -> DataFrame:
    """Exact distinct patients and all rows per (service_date, source_system)."""
    return silver.groupBy("service_date", "source_system").agg(
        F.count_distinct("patient_id").alias("patients"),
        F.count(F.lit(1)).alias("claims"),
    )


def approx_distinct_patients_daily(silver: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimated distinct patients per (service_date, source_system).

    One theta sketch per group, merged on the map side.  It is exact up to
    ``2 ** log2_entries`` patients and within about 1% beyond.
    """
    return silver.groupBy("service_date", "source_system").agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", log2_entries)), F.lit(0)).cast("long").alias("approx_patients"),
        F.count(F.lit(1)).alias("claims"),
    )


def monthly_revenue_rollup(silver: DataFrame) -> DataFrame:
    """Claims, revenue and distinct patients per (month, source), per month, and overall.

    One ``rollup`` over (month, source): Spark expands each row into the three
    grouping levels before the partial aggregate, so it is a single shuffle.
    Grouping levels, not NULL values, decide where the 'ALL' labels go.
    """
    month = month_text(F.col("service_date")).alias("service_month")
    rolled = silver.rollup(month, F.col("source_system")).agg(
        F.count("unified_claim_id").alias("claim_count"),
        exact_sum(F.col("total_amount")).alias("revenue"),
        F.count_distinct("patient_id").alias("patients"),
        F.grouping_id().alias("_level"),
    )
    return rolled.select(
        F.when(F.col("_level") == 3, F.lit("ALL")).otherwise(F.col("service_month")).alias("service_month"),
        F.when(F.col("_level") >= 1, F.lit("ALL")).otherwise(F.col("source_system")).alias("source_system"),
        "claim_count",
        "revenue",
        "patients",
    )


def approx_amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile amount per source.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so the
    aggregate is partial on the map side; its rank error is at most
    n / ``accuracy``.
    """
    known = silver.filter(F.col("total_amount").isNotNull())
    q = known.groupBy("source_system").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return q.select("source_system", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])
