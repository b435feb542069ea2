"""Unpivoting and gap filling for yearly time series in wide format (one column per year).

Each series is short and already stored in one row, so gaps are filled with array functions before the row is
exploded by year. This needs no shuffle and cannot leak values between series.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    numeric_array_literal,
    quoted,
    string_array_literal,
)
from tablewright.functions.missing import nan_to_null

_YEAR_COLUMN = re.compile(r"y?([0-9]{4})")


def year_columns(df: DataFrame) -> dict[str, str]:
    """Map each year to its column name, in ascending order. Only names like ``1960`` or ``y1960`` match."""
    matches = filter(None, map(_YEAR_COLUMN.fullmatch, df.columns))
    return dict(sorted((match.group(1), match.group(0)) for match in matches))


def year_values_array(df: DataFrame) -> Column:
    """Combine the year columns into one array of doubles.

    NaN is handled later, per element: a check per column makes the generated method too long for the JVM to compile.
    """
    cast_exprs = (f"double({quoted(name)})" for name in year_columns(df).values())
    return F.expr(f"array({', '.join(cast_exprs)})")


def explode_years(
    df: DataFrame, years: Sequence[str], array_columns: Sequence[str]
) -> DataFrame:
    """Return one row per input row and ``year``, replacing each of ``array_columns`` with that year's element."""
    passthrough_columns = [name for name in df.columns if name not in array_columns]
    exploded_df = df.select(
        "*", F.posexplode(string_array_literal(years)).alias("_index", "year")
    )
    return exploded_df.select(
        *passthrough_columns,
        "year",
        *(F.col(name)[F.col("_index")].alias(name) for name in array_columns),
    )


def unpivot_years(
    df: DataFrame, id_columns: Sequence[str], value_column: str = "value"
) -> DataFrame:
    """Unpivot the year columns into one row per input row and year. Missing values are kept as nulls."""
    return nan_to_null(
        explode_years(
            df.select(*id_columns, year_values_array(df).alias(value_column)),
            list(year_columns(df)),
            [value_column],
        )
    )


def fill_source_indices(values: Column) -> Column:
    """Return, for each element, the index of the non-missing value that fills it, or null if all are missing.

    The source is the element itself if present, otherwise the nearest preceding value, otherwise the nearest
    following one.
    """
    length = F.size(values)
    valid_indices = F.array_compact(
        F.transform(
            values,
            lambda value, index: F.when(value.isNotNull() & ~value.isNaN(), index),
        )
    )
    # Each non-missing value fills forward up to the next one; the first also backfills to the start.
    boundaries = F.slice(valid_indices, 2, length)
    starts = F.array_prepend(boundaries, 0)
    ends = F.array_append(boundaries, length)
    run_lengths = F.zip_with(starts, ends, lambda start, end: end - start)
    return F.flatten(
        F.zip_with(
            valid_indices,
            run_lengths,
            lambda source_index, run_length: F.array_repeat(source_index, run_length),
        )
    )


def fill_gaps(values: Column) -> Column:
    """Forward-fill missing array elements and backfill any leading ones."""
    return F.transform(
        fill_source_indices(values), lambda source_index: F.get(values, source_index)
    )


def explode_filled_series(
    df: DataFrame, years: Sequence[str], array_column: str
) -> DataFrame:
    """Return one row per input row and year, with the filled ``value``, its ``origin`` and ``carry_years``.

    The origin is ``known``, ``forward``, ``backward`` or ``none``. ``carry_years`` is the distance to the year
    the value came from.
    """
    passthrough_columns = [name for name in df.columns if name != array_column]
    exploded_df = explode_years(
        df.withColumn("_source", fill_source_indices(F.col(array_column))),
        years,
        ["_source"],
    )
    source_index = F.col("_source")
    lag = F.col("year").cast("int") - F.get(
        numeric_array_literal(map(int, years)), source_index
    ).cast("int")
    origin = (
        F.when(lag == 0, "known")
        .when(lag > 0, "forward")
        .when(lag < 0, "backward")
        .otherwise("none")
    )
    return exploded_df.select(
        *passthrough_columns,
        "year",
        F.get(array_column, source_index).alias("value"),
        origin.alias("origin"),
        F.abs(lag).alias("carry_years"),
    )
