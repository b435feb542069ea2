"""Helpers for extracting values from string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_token(text: Column, separator: str = ";") -> Column:
    """Return the substring before the first separator, without trimming whitespace."""
    return F.substring_index(text, separator, 1)


def strip_suffix(text: Column, delimiter: str) -> Column:
    """Truncate the string at the first ``delimiter``, unless nothing follows it."""
    head = first_token(text, delimiter)
    return F.when(F.length(head) + len(delimiter) < F.length(text), head).otherwise(
        text
    )


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading ``prefix``, preserving any whitespace after it."""
    return F.when(
        text.startswith(prefix), F.substr(text, F.lit(len(prefix) + 1))
    ).otherwise(text)


def parse_amount(text: Column) -> Column:
    """Parse a string's digits and decimal point as a double. Return null if it has no digits or multiple points.

    All other characters are stripped, including signs.
    """
    # A failed cast throws internally, so map the common no-digits case to null first to avoid that overhead.
    return F.nullif(F.regexp_replace(text, "[^0-9.]+", ""), F.lit("")).try_cast(
        "double"
    )
