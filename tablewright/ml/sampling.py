"""Stratified splits, stratified folds and class weights for a 0/1 label.

Splits and folds are based on each row's exact rank within its class, so they are deterministic regardless of
file layout, and no class has to fit into a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import (
    Order,
    RandomOrder,
    RunningTotalSpec,
    with_running_totals,
)

TRAIN, HOLDOUT = "train", "holdout"
DEFAULT_SEED = 42


def with_stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    seed: int = DEFAULT_SEED,
    holdout_fraction: float = 0.25,
) -> DataFrame:
    """Add a ``split`` column that holds out a pseudo-random ``holdout_fraction`` of each class, to the nearest row."""
    rank = RunningTotalSpec("_rank", F.lit(1), [label])
    ranked_df = with_running_totals(df, RandomOrder(key, seed, "split"), [rank])
    is_holdout = F.col(rank.before) < F.round(F.col(rank.total) * holdout_fraction)
    return ranked_df.withColumn(
        "split", F.when(is_holdout, HOLDOUT).otherwise(TRAIN)
    ).drop(rank.before, rank.total)


def with_stratified_folds(
    df: DataFrame, label: str, order: Order, num_folds: int = 5
) -> DataFrame:
    """Add a zero-based ``fold`` column.

    Each class is split by ``order`` into contiguous blocks whose sizes differ by at most one.
    """
    rank = RunningTotalSpec("_rank", F.lit(1), [label])
    fold = F.call_function(
        "div", F.col(rank.before) * num_folds, F.col(rank.total)
    ).cast("int")
    return (
        with_running_totals(df, order, [rank])
        .withColumn("fold", fold)
        .drop(rank.before, rank.total)
    )


def stratified_sample(
    df: DataFrame,
    label: str,
    key: str,
    sample_size: int,
    positive_count: int,
    seed: int,
) -> DataFrame:
    """Return a pseudo-random sample of ``sample_size`` rows, of which exactly ``positive_count`` have label 1."""
    rank = RunningTotalSpec("_rank", F.lit(1), [label])
    class_sample_size = F.when(F.col(label) == 1, positive_count).otherwise(
        sample_size - positive_count
    )
    ranked_df = with_running_totals(df, RandomOrder(key, seed, "sample"), [rank])
    return ranked_df.filter(F.col(rank.before) < class_sample_size).drop(
        rank.before, rank.total
    )


def balanced_class_weight(label: str, row_count: int, positive_count: int) -> Column:
    """Return the majority class size divided by the row's class size, giving both classes equal total weight."""
    negative_count = row_count - positive_count
    return F.try_divide(
        F.lit(max(positive_count, negative_count)),
        F.when(F.col(label) == 1, positive_count).otherwise(negative_count),
    )


def with_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add a ``weight`` column with each row's balanced class weight."""
    row_count, positive_count = df.agg(
        F.count("*"), F.count_if(F.col(label) == 1)
    ).first()
    return df.withColumn(
        "weight", balanced_class_weight(label, row_count, positive_count)
    )
