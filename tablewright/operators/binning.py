"""Binning of numeric columns, using summaries whose size is independent of the row count."""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import numeric_array_literal, quoted
from tablewright.functions.missing import nan_to_null

# These two constants bound the size of every histogram, regardless of the row count.
_BINS_PER_DOUBLING = 64
_BINS_PER_REFINEMENT = 2048
_LOG_MAGNITUDE_EXPR = f"log2(abs(double(value))) * {_BINS_PER_DOUBLING}"

# Values whose bins are refined up front: either shared by all columns or keyed by column name.
QuantileHints = Sequence[float] | Mapping[str, Sequence[float]]


@dataclass(frozen=True)
class Bin:
    """A column's values from ``low`` to ``high``, which occupy ranks ``first`` to ``last`` in sorted order."""

    column: str
    low: float
    high: float
    first: int
    last: int

    @property
    def size(self) -> int:
        return self.last - self.first + 1

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank within this bin, or None if the bin's bounds do not determine it."""
        if rank == self.first or self.low == self.high:
            return self.low
        return self.high if rank == self.last else None


def log_bin_keys() -> list[Column]:
    """Return the grouping keys that assign the ``value`` column to the bins of ``compute_log_bins``."""
    return [F.expr("value > 0"), F.floor(F.expr(_LOG_MAGNITUDE_EXPR))]


def compute_log_bins(
    df: DataFrame, columns: Sequence[str], hints: QuantileHints = ()
) -> list[Bin]:
    """Group each column's non-missing values into logarithmic bins about 1% wide, in a single scan.

    Bins that contain one of the ``hints`` are refined in the same scan.
    """
    if not columns:
        return []
    log_magnitude = F.expr(_LOG_MAGNITUDE_EXPR)
    bin_keys = log_bin_keys()
    column_hints = [
        hints.get(name, ()) if isinstance(hints, Mapping) else hints for name in columns
    ]
    if any(map(any, column_hints)):
        hinted_bins = F.array(*map(_log_bin_indices, column_hints))[F.col("slot")]
        is_hinted = F.array_contains(hinted_bins, F.floor(log_magnitude))
        bin_keys.append(
            F.when(is_hinted, F.floor(log_magnitude * _BINS_PER_REFINEMENT))
        )
    histograms = _collect_histograms(
        _unpivot_values(df, columns).filter("value IS NOT NULL"), bin_keys
    )
    return [
        bin_
        for slot, name in enumerate(columns)
        for bin_ in _build_ranked_bins(name, histograms[slot], 0)
    ]


def refine_bins(df: DataFrame, bins: Sequence[Bin]) -> list[Bin]:
    """Split bins into finer ones in a single scan. Each bin must contain at least two distinct values."""
    slot, value = F.col("slot"), F.col("value")
    low = numeric_array_literal(bin_.low for bin_ in bins)[slot]
    high = numeric_array_literal(bin_.high for bin_ in bins)[slot]
    unpivoted_df = _unpivot_values(df, [bin_.column for bin_ in bins]).filter(
        value.between(low, high)
    )
    histograms = _collect_histograms(
        unpivoted_df, [F.floor((value - low) / (high - low) * _BINS_PER_REFINEMENT)]
    )
    return [
        sub_bin
        for slot, bin_ in enumerate(bins)
        for sub_bin in _build_ranked_bins(bin_.column, histograms[slot], bin_.first)
    ]


def count_values_by_column(
    bins: Sequence[Bin], columns: Sequence[str]
) -> dict[str, int]:
    """Return the total number of values in each column's bins."""
    return {
        name: sum(bin_.size for bin_ in bins if bin_.column == name) for name in columns
    }


def approx_column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    rank_error: float,
) -> list[list[float]]:
    """Return each column's approximate quantiles: observed values whose rank is off by at most ``rank_error``.

    A column with no values yields an empty list. Runs in a single scan. Per-partition sketches are merged by
    tree aggregation, so no single task receives them all.
    """
    values_df = df.select(
        *(
            F.col(name).cast("double").alias(f"value{slot}")
            for slot, name in enumerate(columns)
        )
    )
    return values_df.approxQuantile(values_df.columns, list(probabilities), rank_error)


def approx_split_points(
    df: DataFrame, columns: Sequence[str], num_buckets: int
) -> list[list[float]]:
    """Return sorted split points that divide each column's non-missing values into equal-frequency buckets.

    Each bucket's size is off by at most half a bucket. Ties yield fewer split points, and a column with no
    values yields none.
    """
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    return [
        sorted(set(quantiles))
        for quantiles in approx_column_quantiles(
            df, columns, probabilities, 1 / (4 * num_buckets)
        )
    ]


def with_bucket_index(
    df: DataFrame, value: Column, split_points: Sequence[float], output_col: str
) -> DataFrame:
    """Add each value's bucket index: the number of distinct ``split_points`` at or below it, found by binary search."""
    finite_splits = sorted(
        {point + 0.0 for point in split_points if math.isfinite(point)}
    )
    if not finite_splits:
        return df.withColumn(output_col, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *finite_splits, math.inf],
        inputCol="_point",
        outputCol="_index",
    )
    # Adding zero normalizes -0.0 to 0.0; the binary search would otherwise place it below 0.0.
    bucketed_df = bucketizer.transform(df.withColumn("_point", value + 0.0))
    return bucketed_df.withColumn(output_col, F.col("_index").cast("int")).drop(
        "_point", "_index"
    )


def _log_bin_indices(values: Sequence[float]) -> Column:
    return numeric_array_literal(
        math.floor(math.log2(abs(value)) * _BINS_PER_DOUBLING)
        for value in values
        if value
    )


def _unpivot_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    values_df = nan_to_null(df.select(*dict.fromkeys(columns)))
    return values_df.selectExpr(
        f"posexplode(array({', '.join(map(quoted, columns))})) AS (slot, value)"
    )


def _collect_histograms(
    unpivoted_df: DataFrame, bin_keys: Sequence[Column]
) -> dict[int, list[tuple]]:
    """Collect the min, max and count of each non-empty bin, keyed by ``slot`` (the column position)."""
    bin_stats = unpivoted_df.groupBy("slot", *bin_keys).agg(
        F.expr("struct(min(value), max(value), count(*))")
    )
    histograms = defaultdict(list)
    for slot, *_, summary in bin_stats.collect():
        histograms[slot].append(summary)
    return histograms


def _build_ranked_bins(
    column: str, histogram: list[tuple], first_rank: int
) -> Iterator[Bin]:
    for low, high, size in sorted(histogram):
        yield Bin(column, low, high, first_rank, first_rank + size - 1)
        first_rank += size
