"""Upserts by key and surrogate key generation.

Except in ``assign_surrogate_keys``, keys must be unique and non-null on both sides; see ``keys.require_unique_key``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import cast_to_schema, get_columns_except, quoted
from tablewright.functions.missing import nan_to_null
from tablewright.operators.ordering import (
    AscendingOrder,
    RunningTotalSpec,
    unique_row_id,
    with_running_totals,
)
from tablewright.operators.reshape import union_all
from tablewright.runtime import checkpoint, get_shuffle_partitions


def upsert(
    target_df: DataFrame, batch_df: DataFrame, key: str, id_column: str | None = None
) -> DataFrame:
    """Return the target with the batch's new keys inserted and its matching keys overwritten, even with nulls.

    Columns missing from the batch keep their target values and are null in inserted rows. No rows are deleted.

    If the batch lacks ``id_column``, inserted rows get unique IDs greater than all existing ones. As with a
    database sequence, there may be gaps.
    """
    target_only_columns = get_columns_except(target_df, batch_df.columns)
    if target_df.isEmpty():
        # limit(0) lets the optimizer eliminate the join, so an initial load needs no shuffle.
        target_df = target_df.limit(0)

    def build_merge_expr(name: str) -> str:
        column = quoted(name)
        return (
            column
            if name in (key, *target_only_columns)
            else f"IF(_incoming, new.{column}, old.{column}) AS {column}"
        )

    merged_df = _full_outer_join(target_df, batch_df, key).selectExpr(
        *map(build_merge_expr, target_df.columns)
    )
    if id_column in target_only_columns:
        new_id = _next_available_id(target_df, id_column) + unique_row_id(
            get_shuffle_partitions(target_df.sparkSession)
        )
        merged_df = merged_df.withColumn(id_column, F.coalesce(id_column, new_id))
    return cast_to_schema(merged_df, target_df.schema)


def preview_upsert(
    target_df: DataFrame, batch_df: DataFrame, key: str, show: Sequence[str] = ()
) -> DataFrame:
    """Return the ``upsert`` action per key: ``insert``, ``update``, ``unchanged`` or, if not in the batch, ``retain``.

    ``changed_columns`` lists the columns an update modifies. Each column in ``show`` is included twice, prefixed
    with ``old_`` and ``new_``.
    """
    compared_columns = (
        name for name in target_df.columns if name in batch_df.columns and name != key
    )
    diff_exprs = (
        F.when(F.expr(f"old.{quoted(name)} IS DISTINCT FROM new.{quoted(name)}"), name)
        for name in compared_columns
    )
    changed_columns = F.when(
        F.col("_stored") & F.col("_incoming"), F.concat_ws(",", *diff_exprs)
    ).otherwise("")
    action = (
        F.when(F.col("_stored").isNull(), "insert")
        .when(F.col("_incoming").isNull(), "retain")
        .when(F.col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    old_new_columns = (
        F.col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in show
        for side in ("old", "new")
    )
    joined_df = _full_outer_join(target_df, batch_df, key).withColumn(
        "changed_columns", changed_columns
    )
    return joined_df.select(
        key, action.alias("action"), "changed_columns", *old_new_columns
    )


def assign_surrogate_keys(
    target_df: DataFrame, batch_df: DataFrame, key: str, id_column: str, order_by: str
) -> DataFrame:
    """Return one row per non-null key with its surrogate ID and an ``is_new`` flag.

    Existing keys keep their ID. New keys get consecutive IDs starting after the maximum existing ID, ordered by
    their earliest ``order_by`` value.
    """
    unioned_df = union_all(
        [target_df.select(key, id_column), batch_df.select(key, order_by)]
    ).dropna(subset=[key])
    keys_df = checkpoint(
        unioned_df.groupBy(key).agg(
            F.max(id_column).alias(id_column), F.min(order_by).alias(order_by)
        )
    )
    flagged_df = keys_df.withColumn("is_new", F.col(id_column).isNull())
    running_count = RunningTotalSpec("_queue", F.lit(1), ["is_new"])
    new_keys_df = with_running_totals(
        flagged_df.filter("is_new"), AscendingOrder(order_by), [running_count]
    )
    numbered_df = new_keys_df.withColumn(
        id_column,
        _next_available_id(target_df, id_column) + F.col(running_count.before),
    )
    return union_all(
        df.select(key, id_column, "is_new")
        for df in (flagged_df.filter(~F.col("is_new")), numbered_df)
    )


def _full_outer_join(target_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    old_df = nan_to_null(target_df).withColumn("_stored", F.lit(True)).alias("old")
    new_df = nan_to_null(batch_df).withColumn("_incoming", F.lit(True)).alias("new")
    return old_df.join(new_df, key, "full")


def _next_available_id(target_df: DataFrame, id_column: str) -> Column:
    return target_df.select(F.coalesce(F.max(id_column), F.lit(0)) + 1).scalar()
