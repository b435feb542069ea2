"""Helpers for normalizing missing values to SQL null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import get_columns_by_type, quoted


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float columns, since NaN propagates through means and sorts above all numbers."""
    float_cols = set(get_columns_by_type(df, "float"))
    if not float_cols:
        return df
    dtypes = dict(df.dtypes)
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, {dtypes[name]}(NULL)) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def sentinel_to_null(value: Column, sentinel: str) -> Column:
    """Replace values that exactly match ``sentinel`` with null."""
    return F.nullif(value, F.lit(sentinel))


def label_if_not_sentinel(value: Column, sentinel: str) -> Column:
    """Return 0 if the value equals ``sentinel`` and 1 otherwise, including for null."""
    return (~value.eqNullSafe(sentinel)).cast("int")


def label_if_not_null(value: Column) -> Column:
    """Return 1 if the value is not null and 0 otherwise."""
    return value.isNotNull().cast("int")
