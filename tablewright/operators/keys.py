"""Business key operations: deduplication, multi-source joins and uniqueness checks.

All of these use map-side partial aggregation, so a heavily skewed key reaches its reducer
as one row per map task.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import get_columns_except, quoted
from tablewright.operators.reshape import aggregate_per_column, union_all

RowSelector = Callable[[Column, Column], Column]
LATEST: RowSelector = F.max_by
EARLIEST: RowSelector = F.min_by

# In a DataFrame of pre-aggregated keys, the column holding the number of source rows each row represents.
SOURCE_ROW_COUNT_COL = "_stands_for"


class UniqueKeyError(ValueError):
    """Raised when a unique key column contains nulls or duplicates."""


def join_deduplicated_sources(
    sources: Mapping[str, DataFrame],
    keys: Sequence[str],
    order_by: str,
    selector: RowSelector,
    required_source: str | None = None,
) -> DataFrame:
    """Return one row per key, with a struct per source holding its latest or earliest row by ``order_by``, or null.

    Equivalent to a full outer join of the deduplicated sources, or a left join from ``required_source``, in a
    single shuffle. Key comparison is null-safe.
    """
    unioned_df = union_all(
        df.selectExpr(
            *map(quoted, keys),
            f"struct({', '.join(map(quoted, get_columns_except(df, keys)))}) AS {name}",
        )
        for name, df in sources.items()
    )
    selected_rows = [
        selector(F.col(name), F.col(name)[order_by]).alias(name) for name in sources
    ]
    if not required_source:
        return unioned_df.groupBy(*keys).agg(*selected_rows)
    # Filter on a count rather than the selected struct, so key-only queries can prune all other columns.
    match_count = F.count(F.col(required_source)[order_by]).alias("_found")
    return (
        unioned_df.groupBy(*keys)
        .agg(*selected_rows, match_count)
        .filter(F.col("_found") > 0)
        .drop("_found")
    )


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, selector: RowSelector = LATEST
) -> DataFrame:
    """Return the latest or earliest row per key. Rows with the same key and ``order_by`` value must be identical."""
    columns = (
        quoted(name) if name in keys else f"_row.{quoted(name)}" for name in df.columns
    )
    return join_deduplicated_sources({"_row": df}, keys, order_by, selector).selectExpr(
        *columns
    )


def key_uniqueness_report(df: DataFrame, key: str) -> DataFrame:
    """Return a single-row summary of null and duplicate keys and the number of rows affected."""
    row_count = F.col("_rows")
    has_key = F.col(key).isNotNull()
    is_duplicate = has_key & (row_count > 1)
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .agg(
            F.zeroifnull(F.sum(row_count)).alias("row_count"),
            F.zeroifnull(F.sum(F.when(~has_key, row_count))).alias("null_key_rows"),
            F.count_if(has_key).alias("distinct_keys"),
            F.count_if(is_duplicate).alias("repeated_keys"),
            F.zeroifnull(F.sum(F.when(is_duplicate, row_count))).alias(
                "repeated_key_rows"
            ),
            F.zeroifnull(F.max(F.when(has_key, row_count))).alias("max_rows_per_key"),
            (F.count_if(is_duplicate) == 0).alias("is_unique"),
        )
    )


def require_unique_key(df: DataFrame, key: str) -> int:
    """Return the row count, or raise ``UniqueKeyError`` if any key is null or duplicated."""
    report = key_uniqueness_report(df, key).first()
    if report.null_key_rows or not report.is_unique:
        raise UniqueKeyError(
            f"{key} is null in {report.null_key_rows} rows and repeated in {report.repeated_key_rows}"
        )
    return report.row_count


def rows_per_key(frames: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return one row per key found in any input, with a ``_rows`` array of its row count in each DataFrame.

    If a DataFrame has the ``SOURCE_ROW_COUNT_COL`` column, its rows are weighted by that value.
    """
    weighted_dfs = (
        (
            df
            if SOURCE_ROW_COUNT_COL in df.columns
            else df.withColumn(SOURCE_ROW_COUNT_COL, F.lit(1))
        )
        for df in frames
    )
    tagged_df = union_all(
        df.select(*keys, SOURCE_ROW_COUNT_COL, F.lit(side).alias("_side"))
        for side, df in enumerate(weighted_dfs)
    )
    weights = (
        F.when(F.col("_side") == side, F.col(SOURCE_ROW_COUNT_COL)).otherwise(0)
        for side in range(len(frames))
    )
    counts = F.array(*map(F.sum, weights))
    return tagged_df.groupBy(*keys).agg(counts.alias("_rows"))


def join_coverage_report(
    left_df: DataFrame, right_dfs: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Return match statistics for a left join to each of ``right_dfs``, computed from key counts without joining."""
    table_names = list(right_dfs)
    has_key = F.col(key).isNotNull()
    left_count = F.col("_rows")[0]

    def build_metrics(name: str) -> dict[str, Column]:
        right_count = F.col("_rows")[table_names.index(name) + 1]
        fanout = F.when(has_key & (right_count > 0), right_count).otherwise(1)
        return {
            "matched_keys": F.count_if(has_key & (left_count > 0) & (right_count > 0)),
            "unmatched_keys": F.count_if(
                has_key & (left_count > 0) & (right_count == 0)
            ),
            "orphan_keys": F.count_if(has_key & (left_count == 0) & (right_count > 0)),
            "joined_rows": F.zeroifnull(F.sum(left_count * fanout)),
        }

    counts_df = rows_per_key([left_df, *right_dfs.values()], [key])
    return aggregate_per_column(
        counts_df, table_names, build_metrics
    ).withColumnRenamed("column_name", "table_name")
