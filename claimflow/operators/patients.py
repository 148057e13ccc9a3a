"""Patient-level analytics over Silver claims and source rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import exact_sum, month_text
from claimflow.operators.sequence import running_totals


def across_sources(silver: DataFrame) -> DataFrame:
    """Patients with rows in two or more source systems.

    The set of sources per patient is bounded by the number of source
    systems, so collecting it per patient is safe even for a hot patient.
    """
    grouped = silver.filter(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.array_sort(F.collect_set("source_system")).alias("sources"),
        F.count("unified_claim_id").alias("claims"),
        exact_sum(F.col("total_amount")).alias("spend"),
    )
    return grouped.filter(F.size("sources") >= 2)


def first_visit_cohorts(silver: DataFrame) -> DataFrame:
    """New patients per first-visit month and how many came back in a later month."""
    dated = silver.filter(F.col("patient_id").isNotNull() & F.col("service_date").isNotNull())
    per_patient = dated.groupBy("patient_id").agg(
        F.min("service_date").alias("first_day"),
        F.max("service_date").alias("last_day"),
    )
    cohort = month_text(F.col("first_day"))
    returned = month_text(F.col("last_day")) > cohort
    return (
        per_patient.groupBy(cohort.alias("cohort_month"))
        .agg(
            F.count(F.lit(1)).alias("new_patients"),
            F.count(F.when(returned, F.lit(1))).alias("returned"),
        )
        .withColumn("return_rate", F.col("returned") / F.col("new_patients"))
    )


def running_spend(silver: DataFrame) -> DataFrame:
    """Each patient's dated claims in service order with running visit count and spend.

    Split by service month so that one patient's history is spread over
    tasks; month totals carry the running values across months.
    """
    dated = silver.filter(F.col("patient_id").isNotNull() & F.col("service_date").isNotNull())
    order = [
        F.col("service_date"),
        F.col("source_system"),
        F.col("unified_claim_id").asc_nulls_last(),
        F.col("total_amount").asc_nulls_last(),
    ]
    out = running_totals(
        dated,
        ["patient_id"],
        month_text(F.col("service_date")),
        order,
        "total_amount",
        count_name="visit_number",
        sum_name="running_spend",
    )
    return out.select(
        "patient_id", "service_date", "source_system", "unified_claim_id", "total_amount", "visit_number", "running_spend"
    )
