"""Data profiling: column types, missing values, cardinalities and value counts."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    get_type_category,
    quoted,
    string_array_literal,
)
from tablewright.functions.missing import nan_to_null
from tablewright.operators.reshape import (
    aggregate_per_column,
    create_literal_dataframe,
    unpivot_columns,
    union_all,
)
from tablewright.runtime import get_shuffle_partitions
from tablewright.schemas import LONG, TEXT, build_schema


def column_info(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, non-missing and missing counts, and the table's shape."""
    counts = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in df.columns)})"
    )
    counts_df = nan_to_null(df).agg(
        F.count("*").alias("table_rows"), counts.alias("counts")
    )
    index = F.col("index")
    non_null_count = F.col("known")
    return counts_df.select(
        "table_rows", F.posexplode_outer("counts").alias("index", "known")
    ).select(
        string_array_literal(df.columns)[index].alias("column_name"),
        (index + 1).alias("position"),
        string_array_literal(data_type for _, data_type in df.dtypes)[index].alias(
            "data_type"
        ),
        "table_rows",
        F.lit(len(df.columns)).alias("table_columns"),
        non_null_count,
        (F.col("table_rows") - non_null_count).alias("missing"),
    )


def missing_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its count of null and NaN values."""
    return column_info(df).select("column_name", "missing")


def blank_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per string column with its null and empty-string counts. Supports streaming DataFrames."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "row_count": F.count("*"),
            "null_count": F.count_if(F.col(name).isNull()),
            "empty_count": F.count_if(F.col(name) == ""),
        }

    return aggregate_per_column(df, columns, build_metrics)


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` of each distinct non-null value in each column. The columns must share a type."""
    unpivoted_df = unpivot_columns(df, columns).filter(F.col("value").isNotNull())
    return unpivoted_df.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )


def infer_feature_roles(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``kind``, exact ``distinct_values`` count and, for text columns, ``role``.

    The role is ``yes_no`` if the values are exactly Yes and No, ``binary`` for any other two values, and
    ``other`` otherwise.
    """
    normalized_df = nan_to_null(df)
    dtypes = dict(df.dtypes)

    def compute_cardinalities(data_type: str) -> DataFrame:
        value_counts_df = value_counts(
            normalized_df, [name for name in dtypes if dtypes[name] == data_type]
        )
        is_yes_no = (
            F.col("value").isin("Yes", "No") if data_type == "string" else F.lit(False)
        )
        return value_counts_df.groupBy("column_name").agg(
            F.count("*").alias("values"), F.count_if(is_yes_no).alias("answers")
        )

    kind_records = [
        {"column_name": field.name, "kind": get_type_category(field.dataType)}
        for field in df.schema
    ]
    kinds_df = create_literal_dataframe(
        df.sparkSession, build_schema(column_name=TEXT, kind=TEXT), kind_records
    )
    kind = F.max("kind")
    distinct_count = F.zeroifnull(F.max("values"))
    yes_no_count = F.max("answers")
    role = (
        F.when(kind != "text", None)
        .when(distinct_count != 2, "other")
        .when(yes_no_count == 2, "yes_no")
        .otherwise("binary")
    )
    grouped = union_all(
        [kinds_df, *map(compute_cardinalities, sorted(set(dtypes.values())))]
    ).groupBy("column_name")
    return grouped.agg(
        kind.alias("kind"), distinct_count.alias("distinct_values"), role.alias("role")
    )


def type_counts(df: DataFrame) -> DataFrame:
    """Return one row per data type with its ``column_count``."""
    counts = Counter(data_type for _, data_type in df.dtypes)
    records = [
        {"data_type": data_type, "column_count": count}
        for data_type, count in counts.items()
    ]
    return create_literal_dataframe(
        df.sparkSession, build_schema(data_type=TEXT, column_count=LONG), records
    )


def estimated_distinct_counts(
    df: DataFrame, columns: Sequence[str], precision: int = 14
) -> DataFrame:
    """Return each column's non-missing count (``known``) and HyperLogLog ``distinct_estimate``, in a single scan.

    The standard error is about ``2 ** (-precision / 2)``, 0.8% by default. Counts up to two are exact.
    """
    # Hash the values first, because the HLL sketch supports few types and ignores empty strings.
    hash_exprs = (
        f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
        for name in map(quoted, columns)
    )

    def build_partial_aggregate(name: str) -> Column:
        agg_funcs = {"known": F.count, "low": F.min, "high": F.max}
        sketch = F.hll_sketch_agg(name, precision).alias("sketch")
        return F.struct(
            sketch,
            *(agg_func(name).alias(field) for field, agg_func in agg_funcs.items()),
        ).alias(name)

    def build_metrics(name: str) -> dict[str, Column]:
        partial_agg = F.col(name)
        estimate = F.hll_sketch_estimate(F.hll_union_agg(partial_agg.sketch))
        lower_bound = F.when(
            F.min(partial_agg.low) < F.max(partial_agg.high), 2
        ).otherwise(0)
        return {
            "known": F.zeroifnull(F.sum(partial_agg.known)),
            "distinct_estimate": F.greatest(estimate, lower_bound),
        }

    # Merge sketches in two stages, so that no single task receives one from every input partition.
    merge_bucket = (
        F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    ).alias("_merger")
    partials_df = (
        nan_to_null(df)
        .select(merge_bucket, *map(F.expr, hash_exprs))
        .groupBy("_merger")
        .agg(*map(build_partial_aggregate, columns))
    )
    return aggregate_per_column(partials_df, columns, build_metrics)
