"""Ranks and running totals over groups of any size.

A plain window processes each group in a single task, and there may be as few as two groups. Instead, rows are
range-partitioned into blocks of roughly equal size. Subtotals per group and block give each block a starting
offset, so the window only has to run within each block.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import numeric_array_literal
from tablewright.operators.binning import approx_split_points, with_bucket_index
from tablewright.operators.reshape import union_all
from tablewright.runtime import block_count, checkpoint

_BLOCK_COL = "_block"
_IS_DATA_ROW_COL = "_is_row"
# Above this block count, the quantile sketch is too large to merge from every task. Split points then come
# from a bounded sample, as in Spark's own range partitioning.
_MAX_SKETCHED_BLOCKS = 1024
_SAMPLES_PER_BLOCK = 30
# monotonically_increasing_id stores the row index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


@dataclass(frozen=True)
class AscendingOrder:
    """Ascending order by a numeric column that has no missing values and is unique within each group."""

    column: str

    def sort_keys(self) -> list[Column]:
        return [F.col(self.column)]

    def with_blocks(self, df: DataFrame, num_blocks: int) -> DataFrame:
        """Assign blocks by approximate quantiles. Their accuracy affects only load balancing, never results."""
        sample_df = df.select(self.column)
        if num_blocks > _MAX_SKETCHED_BLOCKS:
            sample_df = sample_df.sample(
                min(1.0, _SAMPLES_PER_BLOCK * num_blocks / (sample_df.count() + 1)),
                seed=0,
            )
        [split_points] = approx_split_points(sample_df, [self.column], num_blocks)
        return with_bucket_index(df, F.col(self.column), split_points, _BLOCK_COL)


@dataclass(frozen=True)
class RandomOrder:
    """A pseudo-random order that depends only on a unique key and a seed.

    ``purpose`` salts the hash, so different purposes give independent orders for the same seed.
    """

    key: str
    seed: int
    purpose: str = ""

    def sort_keys(self) -> list[Column]:
        return [
            F.xxhash64(F.lit(f"{self.purpose}:{self.seed}"), self.key),
            F.col(self.key),
        ]

    def with_blocks(self, df: DataFrame, num_blocks: int) -> DataFrame:
        """Assign blocks by the hash's leading bits. Hashes are uniform, so blocks are balanced without a scan."""
        return df.withColumn(
            _BLOCK_COL, F.shiftright(self.sort_keys()[0], 64 - num_blocks.bit_length())
        )


Order = AscendingOrder | RandomOrder


@dataclass(frozen=True)
class RunningTotalSpec:
    """A running sum of ``amount``, grouped by the ``by`` columns. Nulls form their own group."""

    name: str
    amount: Column
    by: Sequence[str] = ()

    @property
    def before(self) -> str:
        """Name of the output column for the sum over the group's preceding rows."""
        return f"{self.name}_before"

    @property
    def total(self) -> str:
        """Name of the output column for the sum over the whole group."""
        return f"{self.name}_total"


def with_running_totals(
    df: DataFrame, order: Order, specs: Sequence[RunningTotalSpec]
) -> DataFrame:
    """Add the ``before`` and ``total`` columns for each spec.

    The rows are shuffled once, regardless of the number of groupings. ``df`` is scanned several times, so
    checkpoint it first if it is expensive to compute.
    """
    amounts = {spec.before: spec.amount for spec in specs}
    data_df = order.with_blocks(df, block_count(df.sparkSession)).withColumns(
        {**amounts, _IS_DATA_ROW_COL: F.lit(True)}
    )
    specs_by_grouping = defaultdict(list)
    for spec in specs:
        specs_by_grouping[tuple(spec.by)].append(spec)
    offset_dfs = [
        _build_block_offsets(data_df, group_by, group_specs)
        for group_by, group_specs in specs_by_grouping.items()
    ]

    window_exprs = {}
    for group_by, group_specs in specs_by_grouping.items():
        block_window = Window.partitionBy(_BLOCK_COL, *group_by).orderBy(
            _IS_DATA_ROW_COL, *order.sort_keys()
        )
        preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
        window_exprs |= {
            spec.before: F.sum(spec.before).over(preceding_window)
            for spec in group_specs
        }
        window_exprs |= {
            spec.total: F.first(spec.total).over(preceding_window)
            for spec in group_specs
        }
    # Rows tie on block, so the window's sort compares full rows. A radix pre-sort on the sort key avoids most of that.
    partitioned_df = (
        union_all([data_df, *offset_dfs])
        .repartition(_BLOCK_COL)
        .sortWithinPartitions(order.sort_keys()[0])
    )
    return (
        partitioned_df.withColumns(window_exprs)
        .filter(_IS_DATA_ROW_COL)
        .drop(_BLOCK_COL, _IS_DATA_ROW_COL)
    )


def _build_block_offsets(
    df: DataFrame, group_by: Sequence[str], specs: Sequence[RunningTotalSpec]
) -> DataFrame:
    """Build one row per group and block that sorts first and holds the block's starting offset and the group total."""
    subtotals_df = df.groupBy(*group_by, _BLOCK_COL).agg(
        *(F.sum(spec.before).alias(spec.before) for spec in specs)
    )
    group_window = Window.partitionBy(*group_by).orderBy(_BLOCK_COL)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return subtotals_df.select(
        *group_by,
        _BLOCK_COL,
        F.lit(False).alias(_IS_DATA_ROW_COL),
        *(
            F.coalesce(F.sum(spec.before).over(preceding_window), F.lit(0)).alias(
                spec.before
            )
            for spec in specs
        ),
        *(
            F.sum(spec.before).over(unbounded_window).alias(spec.total)
            for spec in specs
        ),
    )


def with_row_number(
    df: DataFrame, columns: Sequence[str], output_column: str = "position"
) -> DataFrame:
    """Add a 1-based row number in ascending order of ``columns``, nulls last. The order must have no ties."""
    sorted_df = df.orderBy(*(F.asc_nulls_last(column) for column in columns))
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {_BLOCK_COL: F.spark_partition_id(), "_serial": _row_index_in_partition()}
        )
    )
    block_sizes = dict(indexed_df.groupBy(_BLOCK_COL).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=1,
    )
    return indexed_df.select(
        (numeric_array_literal(offsets)[F.col(_BLOCK_COL)] + F.col("_serial")).alias(
            output_column
        ),
        *df.columns,
    )


def take_first_rows(
    df: DataFrame, column: str, num_rows: int, output_column: str = "position"
) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by a unique column, with a 1-based row number."""
    head_df = df.orderBy(F.asc_nulls_last(column)).limit(num_rows)
    return head_df.select(
        F.row_number()
        .over(Window.orderBy(F.asc_nulls_last(column)))
        .alias(output_column),
        "*",
    )


def unique_row_id(num_partitions: int) -> Column:
    """Generate a unique non-negative ID for each row, without a shuffle or a count.

    IDs are interleaved across partitions, so with up to ``num_partitions`` partitions they stay near the row
    count, whereas ``monotonically_increasing_id`` skips billions per partition. A retried task reuses only its
    own IDs.
    """
    partition_id = F.spark_partition_id()
    sequence_number = _row_index_in_partition() + F.shiftleft(
        F.floor(partition_id / num_partitions), _ROW_INDEX_BITS
    )
    return sequence_number * num_partitions + partition_id % num_partitions


def _row_index_in_partition() -> Column:
    return F.monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
