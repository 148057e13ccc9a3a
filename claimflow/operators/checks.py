"""Data checks over Bronze and harmonised claims.

Counts are conditional sums in one aggregate per feed, partial on the map
side.  Repeated rows are counted by grouping on every harmonised column, so
a huge group of copies collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.parsing import cents, plain_decimal
from claimflow.operators.harmonise import UNIFIED_COLUMNS
from claimflow.operators.sequence import previous_row
from claimflow.sources.landing import FEEDS


def _as_count(flag: Column) -> Column:
    return F.sum(F.when(flag, F.lit(1)).otherwise(F.lit(0))).cast("bigint")


def format_counts(clinic: DataFrame) -> DataFrame:
    """Rows of the combined clinic Bronze table per source format."""
    return clinic.groupBy("_source_format").agg(F.count(F.lit(1)).alias("total_records"))


def amount_profile(clinic: DataFrame) -> DataFrame:
    """Per source format: rows, exact mean of parsed amounts (2 places), negatives."""
    amount = plain_decimal(F.col("claim_amount"))
    exact = cents(amount)
    mean = F.sum(exact) / F.count(exact)
    return clinic.groupBy("_source_format").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.round(mean, 2).cast("double").alias("avg_claim_amount"),
        _as_count(amount < 0).alias("negative_claims_count"),
    )


def distinct_claim_ids(clinic: DataFrame, hospital: DataFrame) -> DataFrame:
    """Distinct clinic and hospital claim ids, NULL once per source if present."""
    c = clinic.select(F.lit("clinic").alias("source"), F.col("claim_id")).distinct()
    h = hospital.select(F.lit("hospital").alias("source"), F.col("hospital_claim_id").alias("claim_id")).distinct()
    return c.unionByName(h)


# Source-side facts carried next to each harmonised claim for the checks below.
def clinic_source_facts() -> list[Column]:
    return [
        F.col("_source_feed").alias("feed"),
        F.col("encounter_date").alias("date_text"),
        F.col("claim_amount").isNotNull().alias("amount_present"),
    ]


def hospital_source_facts() -> list[Column]:
    return [
        F.col("_source_feed").alias("feed"),
        F.col("admission_date").alias("date_text"),
        F.col("total_facility_charges").isNotNull().alias("amount_present"),
    ]


def edi_source_facts() -> list[Column]:
    # A charge the parser could not read (a quoted number, say) leaves the line
    # flagged as corrupt; only those lines are looked up again in the text.
    parsed = F.col("claim_information.total_claim_charge_amount")
    written = F.get_json_object(F.col("line"), "$.claim_information.total_claim_charge_amount").isNotNull()
    present = F.when(parsed.isNotNull(), F.lit(True)).when(F.col("_corrupt_record").isNull(), F.lit(False)).otherwise(written)
    return [
        F.col("_source_feed").alias("feed"),
        F.lit(None).cast("string").alias("date_text"),
        present.alias("amount_present"),
    ]


def _fault_flags(claims: DataFrame) -> DataFrame:
    bad_date = F.col("date_text").isNotNull() & F.col("service_date").isNull()
    bad_amount = F.col("amount_present") & F.col("total_amount").isNull()
    return claims.withColumns({"_bad_date": bad_date, "_bad_amount": bad_amount})


def data_quality(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Per feed counts of missing ids, bad dates and amounts, negatives, repeats, malformed lines.

    ``rows`` are harmonised loaded rows carrying the source facts above and a
    ``_malformed`` flag (set only on EDI lines that are not JSON objects).
    One grouping by every harmonised column and the fault flags collapses
    copies map-side; the per-feed counts and the repeat count are both
    rolled up from it, so the input is read once.
    """
    flagged = _fault_flags(rows)
    grouped = flagged.groupBy("feed", *UNIFIED_COLUMNS, "_bad_date", "_bad_amount", "_malformed").agg(
        F.count(F.lit(1)).alias("_n")
    )
    claim = ~F.col("_malformed")
    n = F.col("_n")

    def total(flag: Column) -> Column:
        return F.sum(F.when(flag, n).otherwise(F.lit(0))).cast("bigint")

    counts = grouped.groupBy("feed").agg(
        total(claim).alias("rows"),
        total(claim & F.col("unified_claim_id").isNull()).alias("null_id"),
        total(claim & F.col("_bad_date")).alias("bad_date"),
        total(claim & F.col("_bad_amount")).alias("bad_amount"),
        total(claim & (F.col("total_amount") < 0)).alias("negative_amount"),
        total(F.col("_malformed")).alias("malformed"),
    )
    repeats = (
        grouped.filter(claim)
        .groupBy("feed", *UNIFIED_COLUMNS)
        .agg(F.sum("_n").alias("_m"))
        .groupBy("feed")
        .agg(F.sum(F.col("_m") - 1).cast("bigint").alias("repeated_rows"))
    )
    names = spark.createDataFrame([(f,) for f in FEEDS], "feed string")
    joined = names.join(counts, "feed", "left").join(repeats, "feed", "left")
    cols = ["rows", "null_id", "bad_date", "bad_amount", "negative_amount", "repeated_rows", "malformed"]
    return joined.select("feed", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


REASONS = ("null_id", "null_patient", "bad_date", "null_date", "bad_amount", "null_amount", "negative_amount")


def quarantine_reasons(claims: DataFrame) -> Column:
    """Array of fault names that apply to a harmonised claim, in a fixed order."""
    flagged = {
        "null_id": F.col("unified_claim_id").isNull(),
        "null_patient": F.col("patient_id").isNull(),
        "bad_date": F.col("date_text").isNotNull() & F.col("service_date").isNull(),
        "null_date": F.col("service_date").isNull() & ~(F.col("date_text").isNotNull()),
        "bad_amount": F.col("amount_present") & F.col("total_amount").isNull(),
        "null_amount": F.col("total_amount").isNull() & ~F.col("amount_present"),
        "negative_amount": F.col("total_amount") < 0,
    }
    items = [F.when(F.coalesce(flagged[r], F.lit(False)), F.lit(r)) for r in REASONS]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def split_quarantine(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split harmonised rows into clean claims and quarantined rows with reasons.

    ``rows`` carry the source facts and the ``_malformed`` flag.  Returns
    ``(clean, quarantine)``; every input row lands in exactly one of them,
    and a malformed EDI line is quarantined with reason 'malformed' and only
    its file name.
    """
    malformed = F.col("_malformed")
    reasons = F.when(malformed, F.array(F.lit("malformed"))).otherwise(quarantine_reasons(rows))
    with_reasons = rows.withColumn("reasons", reasons)
    clean = with_reasons.filter(F.size("reasons") == 0).drop("reasons")
    blank = F.lit(None).cast("string")
    faulty = with_reasons.filter(F.size("reasons") > 0).select(
        F.when(~malformed, F.col("unified_claim_id")).alias("unified_claim_id"),
        F.when(~malformed, F.col("source_system")).otherwise(blank).alias("source_system"),
        F.when(~malformed, F.col("patient_id")).alias("patient_id"),
        "landing_file",
        "reasons",
    )
    return clean, faulty


def corrections_audit(claims: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """Keys delivered more than once with differing values: first and final delivery.

    The first and final deliveries are the minimum and maximum of the
    ordering struct, and "values differ" is the minimum and maximum of the
    value struct being unequal, so the whole check is one partial aggregate.
    """
    values = F.struct("patient_id", "service_date", "total_amount")
    ordered = F.struct(*[F.col(c) for c in order if c in claims.columns])
    grouped = (
        claims.filter(F.col("unified_claim_id").isNotNull())
        .groupBy("unified_claim_id", "source_system")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min(values).alias("_vlo"),
            F.max(values).alias("_vhi"),
            F.min(ordered).alias("_first"),
            F.max(ordered).alias("_final"),
        )
    )
    first_amount = F.col("_first.total_amount")
    final_amount = F.col("_final.total_amount")
    return grouped.filter(~F.col("_vlo").eqNullSafe(F.col("_vhi"))).select(
        "unified_claim_id",
        "source_system",
        "deliveries",
        first_amount.alias("first_amount"),
        final_amount.alias("final_amount"),
        (cents(final_amount) - cents(first_amount)).cast("double").alias("amount_change"),
        F.col("_first.service_date").alias("first_service_date"),
        F.col("_final.service_date").alias("final_service_date"),
    )


def reconcile_amounts(silver: DataFrame, daily: DataFrame) -> DataFrame:
    """Per source: Silver, daily Gold and per-source patient Gold counts and dollars, and whether they agree."""
    s = silver.groupBy("source_system").agg(
        F.count("unified_claim_id").alias("silver_claims"),
        F.sum(cents(F.col("total_amount"))).alias("_silver"),
    )
    d = daily.groupBy("source_system").agg(
        F.sum("total_claim_count").alias("daily_claims"),
        F.sum(cents(F.col("total_revenue"))).alias("_daily"),
    )
    per_patient = silver.groupBy("source_system", "patient_id").agg(F.sum(cents(F.col("total_amount"))).alias("spend"))
    p = per_patient.groupBy("source_system").agg(F.sum("spend").alias("_patient"))
    j = s.join(d, "source_system", "full_outer").join(p, "source_system", "full_outer")
    agree = (
        F.col("_silver").eqNullSafe(F.col("_daily"))
        & F.col("_silver").eqNullSafe(F.col("_patient"))
        & F.coalesce(F.col("silver_claims"), F.lit(0)).eqNullSafe(F.coalesce(F.col("daily_claims"), F.lit(0)))
    )
    return j.select(
        "source_system",
        "silver_claims",
        F.col("_silver").cast("double").alias("silver_amount"),
        F.col("daily_claims").cast("bigint").alias("daily_claims"),
        F.col("_daily").cast("double").alias("daily_amount"),
        F.col("_patient").cast("double").alias("patient_amount"),
        agree.alias("matches"),
    )


def delivery_history(claims: DataFrame) -> DataFrame:
    """Every delivery of every claim key in delivery order, with the fields that changed.

    Deliveries are ordered as for keeping the latest one (load time, arrival,
    file, then values, NULL lowest).  ``changed`` lists which of patient_id,
    service_date and total_amount differ from the previous delivery (NULL
    equals NULL); it is NULL for a key's first delivery.  The per-key scan is
    split by delivering file, so a key delivered in many files spreads over
    tasks.
    """
    keyed = claims.filter(F.col("unified_claim_id").isNotNull())
    key = ["unified_claim_id", "source_system"]
    bucket = F.struct("_ingested_at", "landed_at", "landing_file")
    order_key = F.struct("_ingested_at", "landed_at", "landing_file", "patient_id", "service_date", "total_amount")
    fields = ["patient_id", "service_date", "total_amount"]
    linked = previous_row(keyed, key, bucket, order_key, fields, prefix="_prev_", position="delivery_number")
    changes = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    return linked.select(
        *key,
        "delivery_number",
        "_ingested_at",
        "landed_at",
        "landing_file",
        *fields,
        F.when(F.col("delivery_number") > 1, changes).alias("changed"),
    )
