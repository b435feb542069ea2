"""Outlier detection with Tukey's fences: outliers lie more than ``factor`` * IQR below Q1 or above Q3.

Bounds are inclusive, and missing values count as out of bounds.
"""

from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_of, double, numeric_array_literal
from tablewright.functions.missing import nan_to_null
from tablewright.operators.binning import QuantileHints, approx_column_quantiles
from tablewright.operators.joins import Lookup
from tablewright.operators.quantiles import (
    exact_quantiles,
    frequencies,
    grouped_quantiles,
)
from tablewright.operators.reshape import aggregate_per_column

IQR_MULTIPLIER = 1.5
_QUARTILE_PROBABILITIES = {"q1": 0.25, "q3": 0.75}

Number = TypeVar("Number", float, Column)


@dataclass(frozen=True)
class IqrBounds:
    """A column's quartiles and outlier bounds; all None if it has no values."""

    q1: float | None = None
    q3: float | None = None
    lower: float | None = None
    upper: float | None = None

    def contain(self, value: Column) -> Column:
        """Return whether the value is within the bounds. The result is never null."""
        return value.between(self.lower, self.upper).eqNullSafe(True)

    def status(self, value: Column) -> Column:
        """Classify the value as ``missing``, ``low``, ``high`` or ``ok``."""
        return (
            F.when(value.isNull() | value.isNaN(), "missing")
            .when(value < double(self.lower), "low")
            .when(value > double(self.upper), "high")
            .otherwise("ok")
        )


def _compute_bounds(q1: Number, q3: Number, factor: float) -> tuple[Number, Number]:
    margin = factor * (q3 - q1)
    return q1 - margin, q3 + margin


def fit_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    decimals: int | None = None,
    hints: QuantileHints = (),
) -> dict[str, IqrBounds]:
    """Compute bounds from exact quartiles, optionally rounded to ``decimals``. Quartile ``hints`` can save a scan."""
    bounds_by_column = dict.fromkeys(columns, IqrBounds())
    for name, quantiles in exact_quantiles(
        df, columns, list(_QUARTILE_PROBABILITIES.values()), hints
    ).items():
        if quantiles.count:
            q1, q3 = map(float, quantiles.at.values())
            bounds = (
                bound if decimals is None else round(bound, decimals)
                for bound in _compute_bounds(q1, q3, factor)
            )
            bounds_by_column[name] = IqrBounds(q1, q3, *bounds)
    return bounds_by_column


def approx_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    rank_error: float = 0.001,
) -> dict[str, IqrBounds]:
    """Approximate ``fit_iqr_bounds`` in a single scan, with quartile ranks accurate to within ``rank_error``."""
    # Give the sketch half the error budget, leaving room for rounding ranks to whole rows.
    estimates = zip(
        columns,
        approx_column_quantiles(
            df, columns, list(_QUARTILE_PROBABILITIES.values()), rank_error / 2
        ),
    )
    return {
        name: (
            IqrBounds(*quartiles, *_compute_bounds(*quartiles, factor))
            if quartiles
            else IqrBounds()
        )
        for name, quartiles in estimates
    }


def approx_iqr_report(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    rank_error: float = 0.001,
) -> DataFrame:
    """Return one row per column with its exact value count and the quartiles and bounds from ``approx_iqr_bounds``."""
    bounds_by_column = approx_iqr_bounds(df, columns, factor, rank_error)

    def build_metrics(name: str) -> dict[str, Column]:
        estimates = zip(
            [*_QUARTILE_PROBABILITIES, "lower_fence", "upper_fence"],
            map(double, astuple(bounds_by_column[name])),
        )
        return {"n": F.count(name), **dict(estimates)}

    return aggregate_per_column(nan_to_null(df), columns, build_metrics)


def is_within_bounds(bounds_by_column: Mapping[str, IqrBounds]) -> Column:
    """Return whether a row is within bounds for all the given columns."""
    return all_of(
        bounds.contain(F.col(name)) for name, bounds in bounds_by_column.items()
    )


def remove_outliers(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    decimals: int | None = None,
) -> DataFrame:
    """Drop rows that are out of bounds in any of the columns. All bounds are computed on the unfiltered input."""
    return df.filter(is_within_bounds(fit_iqr_bounds(df, columns, factor, decimals)))


def with_outlier_removal_round(
    df: DataFrame,
    columns: Sequence[str],
    factor: float = IQR_MULTIPLIER,
    decimals: int | None = None,
) -> DataFrame:
    """Add ``removed_in_round``: the iteration in which repeated ``remove_outliers`` drops the row, or null if never.

    Iterates until no more rows are removed. The remaining rows are exactly those within the tightest bounds so
    far, so each iteration filters the original input by two constants per column. Nothing is persisted and the
    query plan does not grow.
    """
    tightest_bounds = fit_iqr_bounds(df, columns, factor, decimals)
    history = [tightest_bounds]
    while True:
        previous_quartiles = [
            quartile
            for bounds in history[-1].values()
            for quartile in (bounds.q1, bounds.q3)
        ]
        round_bounds = fit_iqr_bounds(
            df.filter(is_within_bounds(tightest_bounds)),
            columns,
            factor,
            decimals,
            previous_quartiles,
        )
        intersected_bounds = {
            name: _intersect_bounds(tightest_bounds[name], bounds)
            for name, bounds in round_bounds.items()
        }
        if intersected_bounds == tightest_bounds:
            break
        tightest_bounds = intersected_bounds
        history.append(round_bounds)
    violation_rounds = F.array(
        *(
            _first_violation_position(
                F.col(name), [round_bounds[name] for round_bounds in history]
            )
            for name in columns
        )
    )
    return df.withColumn(
        "removed_in_round",
        F.when(
            ~is_within_bounds(tightest_bounds),
            F.array_min(violation_rounds).cast("int"),
        ),
    )


def _first_violation_position(value: Column, history: Sequence[IqrBounds]) -> Column:
    """Return the 1-based position of the first bounds that the value violates, or null if there is none."""
    lower_bounds = numeric_array_literal(bounds.lower for bounds in history)
    upper_bounds = numeric_array_literal(bounds.upper for bounds in history)
    in_bounds = F.zip_with(
        lower_bounds,
        upper_bounds,
        lambda lower, upper: value.between(lower, upper).eqNullSafe(True),
    )
    return F.nullifzero(F.array_position(in_bounds, False))


def _intersect_bounds(bounds: IqrBounds, other: IqrBounds) -> IqrBounds:
    if other.lower is None:
        return bounds
    return replace(
        bounds,
        lower=max(bounds.lower, other.lower),
        upper=min(bounds.upper, other.upper),
    )


def iqr_report(
    df: DataFrame, columns: Sequence[str], factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return one row per column with its exact bounds and counts of low outliers, high outliers and missing values."""
    bounds_by_column = fit_iqr_bounds(df, columns, factor)

    def build_metrics(name: str) -> dict[str, Column]:
        bounds = bounds_by_column[name]
        status = bounds.status(F.col(name))
        return {
            "q1": double(bounds.q1),
            "q3": double(bounds.q3),
            "lower_fence": double(bounds.lower),
            "upper_fence": double(bounds.upper),
            "below": F.count_if(status == "low"),
            "above": F.count_if(status == "high"),
            "missing": F.count_if(status == "missing"),
        }

    return aggregate_per_column(df, columns, build_metrics)


def grouped_iqr_report(
    df: DataFrame, group_by: Sequence[str], column: str, factor: float = IQR_MULTIPLIER
) -> DataFrame:
    """Return the size, exact quartiles, bounds and outlier count of each group with at least one non-missing value."""
    frequencies_df = frequencies(df, group_by, column)
    lower, upper = _compute_bounds(F.col("q1"), F.col("q3"), factor)
    bounds_df = grouped_quantiles(
        frequencies_df, group_by, _QUARTILE_PROBABILITIES
    ).withColumns({"lower_fence": lower, "upper_fence": upper})
    in_bounds = F.col("value").between(F.col("lower_fence"), F.col("upper_fence"))
    outlier_count = F.sum(F.when(in_bounds, 0).otherwise(F.col("frequency")))
    return (
        Lookup.of(bounds_df, group_by)
        .attach(frequencies_df)
        .groupBy(*bounds_df.columns)
        .agg(outlier_count.alias("outliers"))
    )
