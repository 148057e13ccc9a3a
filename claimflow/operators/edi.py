"""EDI-837 claim analytics: details from raw text, service lines, providers.

Arrays stay arrays until a job needs one row per element; then ``inline``
expands them inside the same stage (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from claimflow.functions.edi import SERVICE_LINE
from claimflow.functions.parsing import cents, exact_sum, month_text

_CHARGE_PATH = "$.claim_information.total_claim_charge_amount"


def claim_details(bronze: DataFrame) -> DataFrame:
    """Claim details read from the JSON text of each loaded line that is an object.

    The charge is taken from the text, so a quoted number still gives a value;
    arrays are returned as given.
    """
    objects = bronze.filter(~F.col("_malformed"))
    return objects.select(
        F.col("claim_information.claim_id").alias("claim_id"),
        F.col("subscriber.member_id").alias("member_id"),
        F.col("billing_provider.organization_name").alias("provider"),
        F.get_json_object("line", _CHARGE_PATH).try_cast("double").alias("total_amount"),
        F.col("claim_information.diagnosis_codes").alias("diagnoses"),
        F.col("claim_information.service_lines").alias("service_lines"),
        "_ingested_at",
    )


def service_lines(kept: DataFrame) -> DataFrame:
    """One row per service line of each kept EDI delivery (needs ``service_lines``)."""
    return kept.select("unified_claim_id", "service_date", F.inline(F.col("service_lines")))


def procedure_totals(lines: DataFrame) -> DataFrame:
    """Per procedure code: lines, distinct claims, exact billed total and mean price."""
    price = cents(F.col("unit_price"))
    return lines.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("unified_claim_id").alias("claims"),
        F.sum(price).cast("double").alias("billed"),
        F.round(F.sum(price) / F.count(price), 2).cast("double").alias("avg_price"),
    )


def provider_summary(kept: DataFrame) -> DataFrame:
    """Per billing NPI: latest organisation name (trimmed), claims, patients, billed."""
    return kept.groupBy(F.col("billing_provider.npi").alias("npi")).agg(
        F.max(F.struct(F.col("landed_at"), F.col("billing_provider.organization_name").alias("name"))).alias("_n"),
        F.count("unified_claim_id").alias("claims"),
        F.count_distinct("patient_id").alias("patients"),
        exact_sum(F.col("total_amount")).alias("billed"),
    ).select("npi", F.trim(F.col("_n.name")).alias("organization_name"), "claims", "patients", "billed")


def provider_monthly_trend(kept: DataFrame) -> DataFrame:
    """Monthly claims and billed dollars per billing NPI, with the change from its previous month.

    The window runs over the monthly table, one row per provider and month,
    so a provider with a large share of claims still has only a row per month.
    """
    monthly = kept.groupBy(
        F.col("billing_provider.npi").alias("npi"), month_text(F.col("service_date")).alias("service_month")
    ).agg(
        F.count("unified_claim_id").alias("claims"),
        F.sum(cents(F.col("total_amount"))).alias("_billed"),
    )
    prior = Window.partitionBy("npi").orderBy("service_month")
    month_before = F.date_format(F.add_months(F.to_date(F.concat("service_month", F.lit("-01"))), -1), "yyyy-MM")
    # The row before may be an older month when the provider billed nothing in between.
    previous = F.when(F.lag("service_month").over(prior) == month_before, F.lag("_billed").over(prior))
    return monthly.select(
        "npi",
        "service_month",
        "claims",
        F.col("_billed").cast("double").alias("billed"),
        previous.cast("double").alias("previous_billed"),
        (F.col("_billed") - previous).cast("double").alias("billed_change"),
    )


def line_total(lines: Column) -> Column:
    """Exact sum of unit prices over a claim's service lines; 0 for none."""
    # Room for many prices of the largest size that counts as an amount.
    total = "decimal(38,2)"
    return F.aggregate(
        F.coalesce(lines, F.array().cast(T.ArrayType(SERVICE_LINE))),
        F.lit(0).cast(total),
        lambda acc, x: (acc + F.coalesce(cents(x["unit_price"]), F.lit(0).cast("decimal(18,2)"))).cast(total),
    )


def charge_line_mismatch(kept: DataFrame) -> DataFrame:
    """Kept EDI deliveries whose numeric charge differs from their line total by a cent or more."""
    total = line_total(F.col("service_lines"))
    charge = cents(F.col("total_amount"))
    diff = charge - total
    return (
        kept.filter(F.col("total_amount").isNotNull())
        .select(
            "unified_claim_id",
            F.col("total_amount").alias("charge"),
            total.cast("double").alias("line_total"),
            diff.cast("double").alias("difference"),
            F.when(F.col("service_lines").isNull(), F.lit(0)).otherwise(F.size("service_lines")).cast("bigint").alias("line_count"),
            F.abs(diff).alias("_gap"),
        )
        .filter(F.col("_gap") >= F.lit(0.01))
        .drop("_gap")
    )


def place_of_service_mix(kept: DataFrame) -> DataFrame:
    """Monthly claims and billed charges per place of service (kept deliveries with ``place_of_service``)."""
    return kept.groupBy(
        month_text(F.col("service_date")).alias("service_month"),
        F.col("place_of_service"),
    ).agg(F.count(F.lit(1)).alias("claims"), exact_sum(F.col("total_amount")).alias("billed"))
