"""Helpers for selecting columns by type and building literal expressions."""

import json
from collections.abc import Collection, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

TYPE_CATEGORIES = {
    "numeric": (NumericType,),
    "date": (DateType, TimestampType, TimestampNTZType),
    "text": (StringType,),
    "float": (FloatType, DoubleType),
    "integer": (IntegralType,),
}


def get_type_category(data_type: DataType) -> str:
    """Classify a data type as ``numeric``, ``date``, ``text`` or ``other``."""
    return next(
        (
            category
            for category, types in TYPE_CATEGORIES.items()
            if isinstance(data_type, types)
        ),
        "other",
    )


def get_columns_by_type(
    df: DataFrame, *categories: str, without: Collection[str] = ()
) -> list[str]:
    """Return the names of columns in any of the given ``TYPE_CATEGORIES``, in schema order."""
    types = tuple(
        data_type for category in categories for data_type in TYPE_CATEGORIES[category]
    )
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in without
    ]


def get_columns_except(df: DataFrame, excluded_cols: Collection[str]) -> list[str]:
    """Return all column names except ``excluded_cols``. Unlike ``DataFrame.drop``, raise on unknown names."""
    unknown_cols = sorted(set(excluded_cols) - set(df.columns))
    if unknown_cols:
        raise ValueError(f"no such columns: {', '.join(unknown_cols)}")
    return [name for name in df.columns if name not in excluded_cols]


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST({quoted(field.name)} AS {field.dataType.simpleString()})"
            for field in schema
        )
    )


def double(value: float | None) -> Column:
    """Return a double literal, or a null of type double for ``None``."""
    return F.expr("double(NULL)") if value is None else F.lit(float(value))


def numeric_array_literal(values: Iterable[float | None]) -> Column:
    """Build an array literal of longs or doubles from a single SQL expression, avoiding a JVM call per element."""

    def to_sql_literal(value: float | None) -> str:
        if value is None:
            return "double(NULL)"
        return f"{value}L" if isinstance(value, int) else f"double('{value!r}')"

    return F.expr(f"array({', '.join(map(to_sql_literal, values))})")


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an array literal of strings from a single JSON string, avoiding a JVM call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))
