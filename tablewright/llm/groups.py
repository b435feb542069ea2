"""Add group-level aggregates to every row under heavy skew, where one group may hold a third of all rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.runtime import get_shuffle_partitions

# An aggregate function and its input. The function must also be able to merge its own partial results: sum, min or max.
AggregateSpec = tuple[Callable[[Column], Column], Column]


def with_group_aggregates(
    df: DataFrame,
    group_col: str,
    unique_col: str,
    aggregates: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add the named ``aggregates``, computed over the rows that share a value of the non-null ``group_col``.

    Rows are salted by a hash of ``unique_col``. Only one partial aggregate per salt is merged across the group,
    so no task has to process a whole skewed group. ``df`` is read twice.
    """
    num_salts = max(get_shuffle_partitions(df.sparkSession) // 2, 1)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(unique_col), F.lit(num_salts)))
    partial_df = salted_df.groupBy(group_col, "_salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggregates.items())
    )
    final_aggregates = {
        name: agg_fn(F.col(name)).over(Window.partitionBy(group_col))
        for name, (agg_fn, _) in aggregates.items()
    }
    return salted_df.join(
        partial_df.withColumns(final_aggregates), [group_col, "_salt"]
    ).drop("_salt")
