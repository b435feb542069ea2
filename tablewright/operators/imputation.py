"""Missing-value imputation: the mean for numeric columns and the mode for text columns."""

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import get_columns_by_type, double
from tablewright.functions.missing import nan_to_null
from tablewright.operators.profiling import missing_counts, value_counts
from tablewright.operators.quantiles import exact_quantiles
from tablewright.operators.reshape import aggregate_per_column, unpivot_columns
from tablewright.runtime import run_concurrently

FillValues = Mapping[str, float | str]

_HALF = Fraction(1, 2)
# Every finite double is an integer multiple of 2 to this power, and that multiple fits in a long.
_UNIT_EXPONENT = "greatest(floor(log2(abs(value))) - 54, -1074)"
# The multiple is summed as three limbs of this many bits, whose sums fit in a long for up to 2 ** 43 rows.
_LIMB_BITS = 19


@dataclass(frozen=True)
class Moments:
    """The count, exact mean and sum of squared deviations of a set of non-missing values.

    ``parts`` holds the partial moments that were pooled to produce this result.
    """

    count: int
    mean: Fraction
    squared_deviations: float
    parts: Sequence["Moments"] = ()

    @classmethod
    def pooled(cls, parts: Sequence["Moments"]) -> "Moments":
        count = sum(part.count for part in parts)
        mean = sum(part.count * part.mean for part in parts) / count
        # Halve before converting to float: the full difference between two doubles can overflow a double.
        deltas = [2 * float((part.mean - mean) / 2) for part in parts]
        between_sum_squares = sum(
            part.count * delta * delta for part, delta in zip(parts, deltas)
        )
        return cls(
            count,
            mean,
            between_sum_squares + sum(part.squared_deviations for part in parts),
            tuple(parts),
        )


def fit_fill_values(
    df: DataFrame,
    columns: Sequence[str],
    round_integers: bool = False,
    precomputed_moments: Mapping[str, Moments] | None = None,
) -> FillValues:
    """Compute the fill value for each numeric or text column. Other types and all-missing columns are skipped.

    Ties for the mode resolve to the smallest value. With ``round_integers``, the mean of an integer column is rounded
    half up so that imputation preserves its type. Passing ``precomputed_moments`` saves a scan.
    """
    selected_df = nan_to_null(df.select(*columns))
    column_moments, modes = run_concurrently(
        df.sparkSession,
        lambda: (
            compute_moments(selected_df)
            if precomputed_moments is None
            else precomputed_moments
        ),
        lambda: _compute_modes(selected_df),
    )
    means = {name: moments.mean for name, moments in column_moments.items()}
    cols_to_round = (
        get_columns_by_type(selected_df, "integer") if round_integers else ()
    )
    numeric_fill_values = {
        name: math.floor(mean + _HALF) if name in cols_to_round else float(mean)
        for name, mean in means.items()
    }
    return numeric_fill_values | modes


def apply_fill_values(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace null and NaN with the given fill values. A float fill value widens an integer column to double."""
    cols_to_widen = (
        name
        for name in get_columns_by_type(df, "integer")
        if isinstance(fill_values.get(name), float)
    )
    widened_df = nan_to_null(df).withColumns(
        {name: F.col(name).cast("double") for name in cols_to_widen}
    )
    return widened_df.fillna(dict(fill_values)) if fill_values else widened_df


def fill_missing(
    df: DataFrame, columns: Sequence[str], round_integers: bool = False
) -> DataFrame:
    """Impute the given columns with fill values fitted on ``df`` itself."""
    return apply_fill_values(df, fit_fill_values(df, columns, round_integers))


def imputation_report(df: DataFrame) -> DataFrame:
    """Return the missing count and candidate fill values for each numeric or text column that has missing values."""
    selected_df = nan_to_null(df.select(*get_columns_by_type(df, "numeric", "text")))
    incomplete_df = selected_df.select(
        *(
            name
            for name, missing_count in missing_counts(selected_df).collect()
            if missing_count
        )
    )
    numeric_cols = get_columns_by_type(incomplete_df, "numeric")
    medians, fill_values = run_concurrently(
        df.sparkSession,
        lambda: exact_quantiles(incomplete_df, numeric_cols, [0.5]),
        lambda: fit_fill_values(incomplete_df, incomplete_df.columns),
    )

    def build_aggregates(name: str) -> dict[str, Column]:
        is_numeric = name in numeric_cols
        return {
            "missing": F.count("*") - F.count(name),
            "mean": double(fill_values.get(name) if is_numeric else None),
            "median": double(medians[name].at[0.5] if is_numeric else None),
            "most_frequent": F.lit(None if is_numeric else fill_values.get(name)).cast(
                "string"
            ),
        }

    return aggregate_per_column(
        selected_df, selected_df.columns, build_aggregates
    ).filter(F.col("missing") > 0)


def compute_moments(
    df: DataFrame, split_by: Sequence[Column] = ()
) -> dict[str, Moments]:
    """Compute the moments of each numeric column that has at least one value, in a single scan.

    Means are exact because values are summed as integers per binary exponent. A floating-point sum depends on row
    order, so a reload would change the last digit of every imputed value, and the mean of a constant column could
    fall outside that column's outlier fences.

    ``split_by`` holds extra grouping expressions over ``value`` that subdivide the per-exponent ``parts``.
    """
    numeric_cols = get_columns_by_type(df, "numeric")
    if not numeric_cols:
        return {}
    unpivoted_df = unpivot_columns(
        df.select(*(F.col(name).cast("double") for name in numeric_cols)), numeric_cols
    ).dropna()
    unpivoted_df = unpivoted_df.withColumn("exponent", F.expr(_UNIT_EXPONENT))
    unpivoted_df = unpivoted_df.withColumn(
        "multiple", F.expr("bigint(value / pow(2, exponent))")
    )
    *low_limbs, high_limb = (
        F.shiftright("multiple", limb_index * _LIMB_BITS) for limb_index in range(3)
    )
    limb_sums = F.array(
        *(F.sum(limb.bitwiseAND(2**_LIMB_BITS - 1)) for limb in low_limbs),
        F.sum(high_limb)
    )
    exponent_stats = unpivoted_df.groupBy("column_name", "exponent", *split_by).agg(
        limb_sums, F.count("*"), F.var_pop("value")
    )
    partial_moments = defaultdict(list)
    for name, exponent, *_, limb_totals, count, variance in sorted(
        exponent_stats.collect(), key=lambda row: row[:2]
    ):
        integer_sum = sum(
            total << (limb_index * _LIMB_BITS)
            for limb_index, total in enumerate(limb_totals)
        )
        partial_moments[name].append(
            Moments(
                count, integer_sum * Fraction(2) ** exponent / count, variance * count
            )
        )
    return {name: Moments.pooled(parts) for name, parts in partial_moments.items()}


def get_modes_from_counts(counts_df: DataFrame) -> dict[str, str]:
    """Return each column's mode from the output of ``value_counts``. Ties resolve to the smallest value."""
    mode = F.min_by("value", F.struct(-F.col("row_count"), "value"))
    return dict(counts_df.groupBy("column_name").agg(mode).collect())


def _compute_modes(df: DataFrame) -> dict[str, str]:
    text_cols = get_columns_by_type(df, "text")
    return get_modes_from_counts(value_counts(df, text_cols)) if text_cols else {}
