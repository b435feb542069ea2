"""Target encoding: replace each category with its smoothed mean label. Null is treated as its own category.

To avoid target leakage, training rows are encoded using only the labels of preceding rows (the ordered
target statistic of Prokhorenkova et al., NeurIPS 2018). Inference uses the labels of all training rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.ordering import Order, RunningTotalSpec, with_running_totals
from tablewright.operators.reshape import unpivot_columns


def encoded_name(column: str) -> str:
    return f"{column}_encoded"


def smoothed_mean(positive_count: Column, row_count: Column, prior: Column) -> Column:
    """Return the mean label, smoothed with one pseudo-observation equal to ``prior``."""
    return (positive_count + prior) / (row_count + 1)


def inference_encoding(
    positive_count: Column, row_count: Column, prior: Column
) -> Column:
    """Return the encoding used at inference. Categories seen at most once fall back to the prior."""
    return F.when(
        row_count > 1, smoothed_mean(positive_count, row_count, prior)
    ).otherwise(prior)


def compute_category_statistics(
    df: DataFrame, columns: Sequence[str], label: str
) -> DataFrame:
    """Return ``row_count`` and ``positives`` for each column and value. Also supports streaming DataFrames."""
    grouped = unpivot_columns(df, columns, keep=[label]).groupBy("column_name", "value")
    return grouped.agg(F.count("*").alias("row_count"), F.sum(label).alias("positives"))


def with_ordered_encoding(
    df: DataFrame,
    columns: Sequence[str],
    label: str,
    order: Order,
    prior: float | None = None,
) -> DataFrame:
    """Add ``<column>_earlier_rows`` and ``<column>_encoded``. The prior defaults to the mean label of ``df``."""
    if not columns:
        return df
    prior_expr = df.select(F.avg(label)).scalar() if prior is None else F.lit(prior)
    specs, output_cols = [], []
    for name in columns:
        count_spec = RunningTotalSpec(f"_{name}_rows", F.lit(1), [name])
        positives_spec = RunningTotalSpec(f"_{name}_positives", F.col(label), [name])
        specs += [count_spec, positives_spec]
        output_cols.append(F.col(count_spec.before).alias(f"{name}_earlier_rows"))
        output_cols.append(
            smoothed_mean(
                F.col(positives_spec.before), F.col(count_spec.before), prior_expr
            ).alias(encoded_name(name))
        )
    temp_cols = (name for spec in specs for name in (spec.before, spec.total))
    return (
        with_running_totals(df, order, specs).select("*", *output_cols).drop(*temp_cols)
    )
