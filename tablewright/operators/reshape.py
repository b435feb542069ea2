"""Reshaping helpers that unpivot columns into rows, so any number of columns can be processed in one pass."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``(*keep, column_name, value)`` rows, including nulls."""
    return df.unpivot(list(keep), list(columns), "column_name", "value")


def to_struct_array(records: Iterable[Mapping[str, Column]]) -> Column:
    """Build an array of structs that ``inline`` can expand into one row per record."""
    return F.array(
        *(
            F.struct(*(value.alias(name) for name, value in record.items()))
            for record in records
        )
    )


def create_literal_dataframe(
    spark: SparkSession, schema: StructType, records: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Embed a few metadata rows as a literal in the query plan; ``createDataFrame`` would start Python workers."""
    rows = F.from_json(F.lit(json.dumps(records)), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per column with ``column_name`` and its ``build_metrics`` aggregates, even if ``df`` is empty."""
    records = to_struct_array(
        {"column_name": F.lit(name), **build_metrics(name)} for name in columns
    )
    return df.agg(records.alias("records")).select(F.inline_outer("records"))
