"""Fields of delimited text lines, where delimiter and quote are columns themselves.

Feeds with different reader options are then read in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _odd_quotes(text: Column, quote: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, quote, F.lit("")))) % 2 == 1


def split_line(line: Column, delimiter: Column, quote: Column) -> Column:
    """The fields of a line as an array of text; NULL when a quote is not closed.

    A field that begins with ``quote`` goes on to the quote that closes it,
    over delimiters.  The quotes around a field are dropped, and a doubled one
    inside is one.  Blanks stay.
    """
    parts = F.split(line, F.concat(F.lit("\\Q"), delimiter, F.lit("\\E")))
    none = F.lit(None).cast("string")

    def add(found: Column, part: Column) -> Column:
        goes_on = found["open"].isNotNull()
        text = F.when(goes_on, F.concat(found["open"], delimiter, part)).otherwise(part)
        still_open = (goes_on | F.startswith(part, quote)) & _odd_quotes(text, quote)
        return F.struct(
            F.when(still_open, found["fields"]).otherwise(F.array_append(found["fields"], text)).alias("fields"),
            F.when(still_open, text).otherwise(none).alias("open"),
        )

    def unquoted(text: Column) -> Column:
        wrapped = F.startswith(text, quote) & F.endswith(text, quote) & (F.length(text) > 1)
        inner = F.substring(text, F.lit(2), F.length(text) - 2)
        return F.when(wrapped, F.replace(inner, F.concat(quote, quote), quote)).otherwise(text)

    start = F.struct(F.array().cast("array<string>").alias("fields"), none.alias("open"))
    quoted = F.aggregate(parts, start, add, lambda found: F.when(found["open"].isNull(), F.transform(found["fields"], unquoted)))
    return F.when(F.contains(line, quote), quoted).otherwise(parts)
