"""Summary statistics and histograms for numeric and date columns. Null and NaN values are excluded throughout."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    double,
    numeric_array_literal,
    string_array_literal,
)
from tablewright.functions.dates import MICROS_PER_SECOND, from_epoch_seconds, to_micros
from tablewright.functions.missing import nan_to_null
from tablewright.operators.quantiles import (
    QUARTILES,
    Quantiles,
    approx_quantile_aggregates,
    exact_quantiles,
    frequencies,
    grouped_quantiles,
)
from tablewright.operators.reshape import aggregate_per_column, union_all


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, sample standard deviation, min, max and exact quartiles."""
    numeric_df = nan_to_null(
        df.select(*(F.col(name).cast("double") for name in columns))
    )
    quantiles = exact_quantiles(numeric_df, columns, list(QUARTILES.values()))

    def build_aggregates(name: str) -> dict[str, Column]:
        return {
            "n": F.count(name),
            "mean": F.avg(name),
            "std": F.stddev_samp(name),
            "min_value": F.min(name),
            **{
                stat: double(quantiles[name].at[probability])
                for stat, probability in QUARTILES.items()
            },
            "max_value": F.max(name),
        }

    return aggregate_per_column(numeric_df, columns, build_aggregates)


def describe_dates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its count, mean, min, max and exact quartiles, rounded half up to the second."""
    micros_df = df.select(*(to_micros(F.col(name)).alias(name) for name in columns))
    probabilities = {"min_value": 0.0, **QUARTILES, "max_value": 1.0}
    quantiles = exact_quantiles(micros_df, columns, list(probabilities.values()))

    def build_aggregates(name: str) -> dict[str, Column]:
        quantile_seconds = {
            stat: F.lit(_round_to_second(quantiles[name].at[probability]))
            for stat, probability in probabilities.items()
        }
        epoch_seconds = {"mean": _mean_epoch_seconds(name), **quantile_seconds}
        return {
            "n": F.count(name),
            **{
                stat: from_epoch_seconds(value) for stat, value in epoch_seconds.items()
            },
        }

    return aggregate_per_column(micros_df, columns, build_aggregates)


def _round_to_second(micros: int | Fraction | None) -> int | None:
    return (
        None
        if micros is None
        else (micros + MICROS_PER_SECOND // 2) // MICROS_PER_SECOND
    )


def _mean_epoch_seconds(micros_col: str) -> Column:
    """Return the mean rounded to whole seconds, using exact decimal floor division.

    A sum of microseconds overflows a long and loses precision in a double.
    """
    total = F.sum((F.col(micros_col) + MICROS_PER_SECOND // 2).cast("decimal(28,0)"))
    divisor = (
        F.nullifzero(F.count(micros_col)).cast("decimal(19,0)") * MICROS_PER_SECOND
    )
    return F.call_function("div", total - F.pmod(total, divisor), divisor)


def describe_groups(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Return one row per group with its ``missing`` count and the statistics of ``describe_numeric``."""
    values_df = nan_to_null(
        df.select(*group_cols, F.col(column).cast("double").alias("value"))
    )
    stats_df = values_df.groupBy(*group_cols).agg(
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count("value").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    quartiles_df = grouped_quantiles(
        frequencies(values_df, group_cols, "value"), group_cols, QUARTILES
    )
    stat_cols = ["missing", "n", "mean", "std", "min_value", *QUARTILES, "max_value"]
    return (
        union_all([stats_df, quartiles_df])
        .groupBy(*group_cols)
        .agg(*(F.max(name).alias(name) for name in stat_cols))
    )


def approx_group_quartiles(
    df: DataFrame, group_cols: Sequence[str], column: str, rank_error: float = 0.01
) -> DataFrame:
    """Return each group's exact count, min and max, and approximate quartiles from a mergeable sketch.

    Groups with only missing values are omitted.
    """
    quartiles = approx_quantile_aggregates(column, QUARTILES, rank_error)
    aggregates = {
        "n": F.count(column),
        "min_value": F.min(column),
        **quartiles,
        "max_value": F.max(column),
    }
    stats_df = (
        nan_to_null(df)
        .groupBy(*group_cols)
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    return stats_df.filter(F.col("n") > 0)


def compute_histograms(
    df: DataFrame, columns: Sequence[str], bins: int | None = None
) -> DataFrame:
    """Return one row per column and non-empty equal-width bin. The last bin includes the maximum.

    Unless ``bins`` is given, each column uses the larger bin count of the Sturges and Freedman-Diaconis rules.
    A constant column has a single bin of width one.
    """
    numeric_df = nan_to_null(
        df.select(*(F.col(name).cast("double") for name in columns))
    )
    column_quantiles = exact_quantiles(
        numeric_df, columns, [0.0, 0.25, 0.75, 1.0]
    ).values()
    slot = F.col("slot")
    value = F.col("value")
    bin_index = F.col("bin")
    low, high, num_bins = (
        numeric_array_literal(values)[slot]
        for values in zip(
            *(_compute_bin_layout(quantiles, bins) for quantiles in column_quantiles)
        )
    )
    is_constant = low == high
    bin_expr = F.when(is_constant, 0).otherwise(
        F.least(F.floor((value - low) / (high - low) * num_bins), num_bins - 1)
    )
    unpivoted_df = numeric_df.select(
        F.posexplode(F.array(*columns)).alias("slot", "value")
    ).filter(value.isNotNull())
    return (
        unpivoted_df.groupBy(slot, bin_expr.alias("bin"))
        .count()
        .select(
            string_array_literal(columns)[slot].alias("column_name"),
            bin_index,
            num_bins.alias("bins"),
            F.when(is_constant, low - 0.5)
            .otherwise(low + bin_index * (high - low) / num_bins)
            .alias("bin_low"),
            F.when(is_constant, high + 0.5)
            .otherwise(low + (bin_index + 1) * (high - low) / num_bins)
            .alias("bin_high"),
            F.col("count").alias("row_count"),
        )
    )


def _compute_bin_layout(
    quantiles: Quantiles, bins: int | None
) -> tuple[float, float, int]:
    """Return the minimum, the maximum and the number of bins."""
    low, q1, q3, high = quantiles.at.values()
    if low == high:
        return low or 0.0, high or 0.0, 1
    sturges = math.log2(quantiles.count) + 1
    freedman_diaconis = (
        (high - low) * quantiles.count ** (1 / 3) / (2 * (q3 - q1)) if q3 > q1 else 0
    )
    return low, high, bins or math.ceil(max(sturges, freedman_diaconis))
