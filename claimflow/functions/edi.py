"""The nested EDI-837 claim record and how a JSON line maps onto it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SERVICE_LINE = T.StructType(
    [
        T.StructField("line_number", T.LongType()),
        T.StructField("procedure_code", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
    ]
)

# Field names of an EDI-837 claim line as the feed delivers it.
EDI_RECORD = T.StructType(
    [
        T.StructField("transaction_type", T.StringType()),
        T.StructField(
            "billing_provider",
            T.StructType(
                [
                    T.StructField("npi", T.StringType()),
                    T.StructField("organization_name", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "subscriber",
            T.StructType(
                [
                    T.StructField("member_id", T.StringType()),
                    T.StructField("patient_id", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "claim_information",
            T.StructType(
                [
                    T.StructField("claim_id", T.StringType()),
                    T.StructField("total_claim_charge_amount", T.DoubleType()),
                    T.StructField("diagnosis_codes", T.ArrayType(T.StringType())),
                    T.StructField("service_lines", T.ArrayType(SERVICE_LINE)),
                    T.StructField("place_of_service", T.StringType()),
                ]
            ),
        ),
    ]
)

CORRUPT = "_corrupt_record"

EDI_WITH_CORRUPT = T.StructType(EDI_RECORD.fields + [T.StructField(CORRUPT, T.StringType())])

DATA_FIELDS = [f.name for f in EDI_RECORD.fields]


def parse_edi_line(line: Column, schema: T.StructType = EDI_WITH_CORRUPT) -> Column:
    """Parse one JSON line permissively into the nested record.

    A field holding the wrong JSON kind is NULL and the whole line is copied to
    ``_corrupt_record``; a line that does not parse leaves every field NULL.
    """
    return F.from_json(line, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})


def is_json_object(line: Column) -> Column:
    """True when the text is one complete JSON object."""
    return F.coalesce(F.schema_of_variant(F.try_parse_json(line)).startswith("OBJECT"), F.lit(False))


def malformed_line(corrupt: Column, line: Column) -> Column:
    """A flagged line that is not a JSON object at all (truncated or junk).

    The costlier full check runs only for the few lines the parser flagged.
    """
    return F.when(corrupt.isNull(), F.lit(False)).otherwise(~is_json_object(line))
