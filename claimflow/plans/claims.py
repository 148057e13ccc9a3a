"""From a load replay to harmonised, unified and deduplicated claims.

These plans are pure: they build DataFrames and write nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators import checks
from claimflow.operators.dedup import latest_per_key
from claimflow.operators.harmonise import (
    CLAIM_COLUMNS,
    harmonise_clinic,
    harmonise_edi,
    harmonise_edi_lines,
    harmonise_hospital,
    unify_claims,
)
from claimflow.sources.landing import CLINIC_CSV, CLINIC_PARQUET, EDI_837, HOSPITAL, LoadReplay

Carry = Sequence[str | Column]


def clinic_claims(replay: LoadReplay, carry: Carry = ()) -> DataFrame:
    """Harmonised rows of the clinic feeds, from one scan of the clinic rows."""
    return harmonise_clinic(replay.clinic_combined(), carry)


def hospital_claims(replay: LoadReplay, carry: Carry = ()) -> DataFrame:
    return harmonise_hospital(replay.bronze(HOSPITAL), carry)


def edi_claims(replay: LoadReplay, carry: Carry = ()) -> DataFrame:
    return harmonise_edi(replay.bronze(EDI_837), carry)


def unified_claims(replay: LoadReplay) -> DataFrame:
    """All harmonised deliveries of the replayed feeds, stacked."""
    parts = []
    if CLINIC_CSV in replay.feeds or CLINIC_PARQUET in replay.feeds:
        parts.append(clinic_claims(replay))
    if HOSPITAL in replay.feeds:
        parts.append(hospital_claims(replay))
    if EDI_837 in replay.feeds:
        parts.append(edi_claims(replay))
    return unify_claims(*parts)


def unified_claims_with_run(replay: LoadReplay) -> DataFrame:
    """All harmonised deliveries with the id of the run that loaded them."""
    run = [F.col("_run_id")]
    parts = []
    if CLINIC_CSV in replay.feeds or CLINIC_PARQUET in replay.feeds:
        parts.append(clinic_claims(replay, run))
    if HOSPITAL in replay.feeds:
        parts.append(hospital_claims(replay, run))
    if EDI_837 in replay.feeds:
        parts.append(edi_claims(replay, run))
    return unify_claims(*parts)


def latest_claims(replay: LoadReplay) -> DataFrame:
    """The kept delivery of every claim key, with its delivery count."""
    return latest_per_key(unified_claims(replay))


def silver_frame(claims_latest: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """Silver columns from kept deliveries, stamped with the build time."""
    stamp = processed_at if processed_at is not None else F.current_timestamp()
    return claims_latest.select(*CLAIM_COLUMNS, stamp.alias("_silver_processed_at"))


def silver_claims(replay: LoadReplay) -> DataFrame:
    """The Silver unified claims over everything the replay loaded."""
    return silver_frame(latest_claims(replay))


def claims_with_facts(replay: LoadReplay) -> DataFrame:
    """Harmonised loaded rows with source facts; malformed EDI lines flagged, each line parsed once."""
    parts = []
    if CLINIC_CSV in replay.feeds or CLINIC_PARQUET in replay.feeds:
        clinic = harmonise_clinic(replay.clinic_combined(), checks.clinic_source_facts())
        parts.append(clinic.withColumn("_malformed", F.lit(False)))
    if HOSPITAL in replay.feeds:
        hosp = harmonise_hospital(replay.bronze(HOSPITAL), checks.hospital_source_facts())
        parts.append(hosp.withColumn("_malformed", F.lit(False)))
    if EDI_837 in replay.feeds:
        parts.append(harmonise_edi_lines(replay.bronze(EDI_837), checks.edi_source_facts()))
    return unify_claims(*parts)
