"""Exact, linearly interpolated quantiles that never collect a column into a single task or the driver.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory, and ``summary`` is
approximate and does not interpolate.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.missing import nan_to_null
from tablewright.operators.binning import (
    Bin,
    QuantileHints,
    compute_log_bins,
    count_values_by_column,
    refine_bins,
)
from tablewright.operators.ordering import (
    AscendingOrder,
    RunningTotalSpec,
    with_running_totals,
)
from tablewright.runtime import checkpoint

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A column name and a 0-based rank among its sorted values.
_ColumnRank = tuple[str, int]


@dataclass(frozen=True)
class Quantiles:
    """A column's non-missing count and its quantile at each requested probability (None if it has no values).

    Quantiles interpolated between two integers are exact fractions.
    """

    count: int
    at: dict[float, float | Fraction | None]


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    hints: QuantileHints = (),
) -> dict[str, Quantiles]:
    """Compute exact quantiles for each column, ignoring null and NaN.

    The first scan builds a histogram with logarithmic bins. Each later scan refines only the bins containing a
    target rank, until that rank is a bin's minimum or maximum. Two to four scans cover all columns together,
    and only bin counts are shuffled. The first scan uses finer bins around any ``hints`` (estimated quantile
    values), so accurate hints save a scan and inaccurate ones are harmless.
    """
    bins = compute_log_bins(df, columns, hints)
    counts = count_values_by_column(bins, columns)
    target_ranks = {
        (name, round_func(probability * (count - 1)))
        for name, count in counts.items()
        if count
        for probability in probabilities
        for round_func in (math.floor, math.ceil)
    }
    values_by_rank = _find_values_at_ranks(df, bins, target_ranks)

    def interpolate(name: str, probability: float) -> float | Fraction | None:
        if not counts[name]:
            return None
        position = probability * (counts[name] - 1)
        lower = values_by_rank[name, math.floor(position)]
        upper = values_by_rank[name, math.ceil(position)]
        return (
            lower
            if lower == upper
            else lower + (upper - lower) * (Fraction(position) % 1)
        )

    return {
        name: Quantiles(
            counts[name],
            {
                probability: interpolate(name, probability)
                for probability in probabilities
            },
        )
        for name in columns
    }


def _find_values_at_ranks(
    df: DataFrame, bins: Sequence[Bin], target_ranks: Collection[_ColumnRank]
) -> dict[_ColumnRank, float]:
    resolved, unresolved = {}, {}
    for name, rank in sorted(target_ranks):
        containing_bin = next(
            bin_
            for bin_ in bins
            if bin_.column == name and bin_.first <= rank <= bin_.last
        )
        if (value := containing_bin.value_at(rank)) is None:
            unresolved[name, rank] = containing_bin
        else:
            resolved[name, rank] = value
    if unresolved:
        resolved |= _find_values_at_ranks(
            df, refine_bins(df, list(dict.fromkeys(unresolved.values()))), unresolved
        )
    return resolved


def frequencies(df: DataFrame, group_by: Sequence[str], column: str) -> DataFrame:
    """Return the ``frequency`` of each non-missing ``value`` per group, checkpointed for reuse."""
    values_df = nan_to_null(
        df.select(*group_by, F.col(column).cast("double").alias("value"))
    )
    frequencies_df = values_df.groupBy(*group_by, "value").agg(
        F.count("value").alias("frequency")
    )
    return checkpoint(frequencies_df.filter(F.col("frequency") > 0))


def grouped_quantiles(
    frequencies_df: DataFrame, group_by: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Return one row per group with its size ``n`` and a quantile column for each named probability.

    Takes the output of ``frequencies``. There is no limit on the number or size of groups.
    """
    cumulative_count = RunningTotalSpec("_seen", F.col("frequency"), group_by)
    ranked_df = with_running_totals(
        frequencies_df, AscendingOrder("value"), [cumulative_count]
    ).withColumnRenamed(cumulative_count.total, "n")
    first_rank = F.col(cumulative_count.before)

    def value_at(rank: Column) -> Column:
        return F.max(
            F.when(
                (first_rank <= rank) & (rank < first_rank + F.col("frequency")),
                F.col("value"),
            )
        )

    def interpolate(probability: float) -> Column:
        position = probability * (F.col("n") - 1)
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    return ranked_df.groupBy(*group_by, "n").agg(
        *(
            interpolate(probability).alias(name)
            for name, probability in probabilities.items()
        )
    )


def approx_quantile_aggregates(
    value: Column | str, probabilities: dict[str, float], rank_error: float
) -> dict[str, Column]:
    """Build aggregate expressions that estimate the named quantiles from one mergeable sketch.

    Each estimate is an actual value of the column whose rank is off by at most ``rank_error`` times the count.
    """
    # Give the sketch half the error budget, leaving room for rounding ranks to whole rows.
    sketch = F.percentile_approx(
        value, list(probabilities.values()), math.ceil(2 / rank_error)
    )
    return {name: sketch[index] for index, name in enumerate(probabilities)}
