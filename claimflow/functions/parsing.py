"""Column expressions shared by every stage.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  None depends on the session time zone: UTC dates and hours
are derived from epoch seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is accepted only when written exactly as yyyy-MM-dd with ASCII digits.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# Money is added up exactly in cents in this type, then given back as double.
# An amount of 10^26 dollars or more doesn't fit; sums leave it out.
CENTS = "decimal(28,2)"


def strict_date(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` text naming a real calendar day; anything else is NULL.

    No trimming: a value with blanks is not a date.
    """
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def plain_decimal(text: Column) -> Column:
    """Parse a plain decimal number as double; currency signs, commas and words give NULL."""
    return F.when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def cents(amount: Column) -> Column:
    """An amount as an exact decimal with two places; NULL when it is too large for one."""
    return amount.try_cast(CENTS)


def exact_sum(amount: Column, copies: Column | None = None) -> Column:
    """Sum money exactly in cents, each amount ``copies`` times, then return a double; NULL when no amount is present."""
    return F.sum(cents(amount) if copies is None else cents(amount) * copies).cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))


def whole_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000)).cast("bigint")


def month_text(day: Column) -> Column:
    """``yyyy-MM`` text of a date; NULL for a NULL date."""
    return F.date_format(day, "yyyy-MM")


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round a double half away from zero after an exact decimal conversion.

    A value too large for that has no fraction, and stays as it is.
    """
    return F.coalesce(F.round(value.try_cast("decimal(38,10)"), places).cast("double"), value)
