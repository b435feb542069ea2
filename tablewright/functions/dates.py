"""Strict date parsing and arithmetic on timestamps without a time zone."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches yyyy-MM-dd, optionally followed by " HH:mm:ss" or "THH:mm:ssZ". Year 0 is rejected as invalid.
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)?\z"
MICROS_PER_SECOND = 1_000_000

_LENGTH_WITHOUT_ZONE = len("yyyy-MM-dd HH:mm:ss")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_timestamp(text: Column) -> Column:
    """Parse a string as a timestamp, returning null for unsupported formats, padded strings and invalid dates.

    A plain cast is too lenient and accepts, for example, a bare year. A trailing ``Z`` causes no time zone conversion.
    """
    return F.when(
        text.rlike(DATE_PATTERN),
        F.substring(text, 1, _LENGTH_WITHOUT_ZONE).try_cast("timestamp_ntz"),
    )


def parse_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the given columns as timestamps, skipping any that are missing or not of string type."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: parse_timestamp(F.col(name))
            for name in columns
            if dtypes.get(name) == "string"
        }
    )


def year_text(text: Column) -> Column:
    """Extract the four-digit year from a date string, or return ``''`` if it is not a valid date."""
    return F.when(parse_timestamp(text).isNotNull(), F.substring(text, 1, 4)).otherwise(
        ""
    )


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to wall-clock microseconds since the epoch, regardless of the session time zone."""
    seconds = (timestamp.cast("timestamp_ntz") - F.expr(_EPOCH)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole seconds since the epoch to a timestamp without a time zone."""
    return F.expr(_EPOCH) + F.expr("INTERVAL '1' SECOND") * seconds.cast("long")
