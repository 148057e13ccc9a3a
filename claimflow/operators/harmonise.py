"""Map each feed's Bronze rows onto the unified claim shape.

A unified claim row has ``unified_claim_id, patient_id, service_date,
total_amount, source_system`` plus the delivery columns ``landing_file,
landed_at, _ingested_at`` that order repeated deliveries of one claim.  Any
further source columns a caller asks for ride along unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.parsing import plain_decimal, strict_date, utc_date

CLINIC = "CLINIC"
HOSPITAL = "HOSPITAL"
EDI = "EDI-837"
PARTNER = "PARTNER"

CLAIM_COLUMNS = ("unified_claim_id", "patient_id", "service_date", "total_amount", "source_system")
DELIVERY_COLUMNS = ("landing_file", "landed_at", "_ingested_at")
UNIFIED_COLUMNS = CLAIM_COLUMNS + DELIVERY_COLUMNS


# After the delivery ordering, ties between deliveries that differ only in
# other source fields are broken by those fields (EDI: the later line of the
# file), so every job that carries such fields keeps the same row.
CLINIC_TIEBREAK = ("doctor_id", "diagnosis_code", "visit_type", "encounter_date", "claim_amount")
HOSPITAL_TIEBREAK = ("facility_id", "drg_code", "discharge_date", "admission_date", "total_facility_charges")
EDI_TIEBREAK = ("line_no",)


def tiebreaker(carry: Sequence[str | Column], fields: Sequence[str]) -> list[Column]:
    """The ``_tiebreak`` column, needed only when other source fields ride along.

    Deliveries tied on every ordering column are equal in all unified
    columns, so without carried fields the winner does not matter and the
    source columns are not read at all.
    """
    return [F.struct(*[F.col(c) for c in fields]).alias("_tiebreak")] if carry else []


def _shape(
    df: DataFrame,
    claim_id: Column,
    patient_id: Column,
    service_date: Column,
    amount: Column,
    source: str,
    carry: Sequence[str | Column],
    tiebreak: Sequence[str],
) -> DataFrame:
    return df.select(
        claim_id.alias("unified_claim_id"),
        patient_id.alias("patient_id"),
        service_date.alias("service_date"),
        amount.cast("double").alias("total_amount"),
        F.lit(source).alias("source_system"),
        F.col("landing_file"),
        F.col("landed_at"),
        F.col("_ingested_at"),
        *tiebreaker(carry, tiebreak),
        *carry,
    )


def harmonise_clinic(bronze: DataFrame, carry: Sequence[str | Column] = (), source: str = CLINIC) -> DataFrame:
    """Clinic rows: encounter date and text amount parsed strictly; bad text becomes NULL."""
    return _shape(
        bronze,
        F.col("claim_id"),
        F.col("patient_id"),
        strict_date(F.col("encounter_date")),
        plain_decimal(F.col("claim_amount")),
        source,
        carry,
        CLINIC_TIEBREAK,
    )


def harmonise_hospital(bronze: DataFrame, carry: Sequence[str | Column] = ()) -> DataFrame:
    """Hospital rows: the admission date is the service date; charges kept as given."""
    return _shape(
        bronze,
        F.col("hospital_claim_id"),
        F.col("patient_id"),
        strict_date(F.col("admission_date")),
        F.col("total_facility_charges"),
        HOSPITAL,
        carry,
        HOSPITAL_TIEBREAK,
    )


def edi_claims(bronze: DataFrame) -> DataFrame:
    """EDI lines that parsed into an object with a ``claim_information`` part."""
    return bronze.filter(~F.col("_malformed") & F.col("claim_information").isNotNull())


def harmonise_edi(bronze: DataFrame, carry: Sequence[str | Column] = ()) -> DataFrame:
    """EDI claims carry no date, so the UTC date of the loading run is the service date.

    A charge that is not a JSON number was read as NULL by the parser.
    """
    return _shape(
        edi_claims(bronze),
        F.col("claim_information.claim_id"),
        F.col("subscriber.patient_id"),
        utc_date(F.col("_ingested_at")),
        F.col("claim_information.total_claim_charge_amount"),
        EDI,
        carry,
        EDI_TIEBREAK,
    )


def harmonise_edi_lines(bronze: DataFrame, carry: Sequence[str | Column] = ()) -> DataFrame:
    """EDI claims as in :func:`harmonise_edi`, plus the malformed lines, flagged ``_malformed``.

    Checks that count both claims and broken lines use this to parse each
    line once.  Claim columns of a malformed line are NULL.
    """
    kept = bronze.filter(F.col("_malformed") | F.col("claim_information").isNotNull())
    shaped = _shape(
        kept,
        F.col("claim_information.claim_id"),
        F.col("subscriber.patient_id"),
        F.when(~F.col("_malformed"), utc_date(F.col("_ingested_at"))),
        F.col("claim_information.total_claim_charge_amount"),
        EDI,
        [*carry, F.col("_malformed")],
        EDI_TIEBREAK,
    )
    return shaped


def unify_claims(*frames: DataFrame) -> DataFrame:
    """Stack harmonised sources by column name; nothing is removed."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
