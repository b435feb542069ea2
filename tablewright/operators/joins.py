"""Left joins that broadcast based on measured table size and salt hot keys to mitigate skew."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tablewright.functions.columns import quoted
from tablewright.operators.keys import rows_per_key
from tablewright.runtime import block_count, checkpoint

# A key that produces fewer output rows than this is never worth salting.
MIN_HOT_ROWS = 1_000

# Spark compares its broadcast threshold with compressed file sizes. In-memory rows are several times larger.
_BYTES_PER_STORED_BYTE = 8
MAX_BROADCAST_BYTES = 2**30

_WORD = 8
_ROW_OVERHEAD = 4 * _WORD


@dataclass(frozen=True)
class Lookup:
    """A lookup table with at most one row per join key, and its size in bytes.

    Joins are null-safe. For standard SQL semantics, where null keys never match, exclude them from the table.
    """

    table: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Checkpoint the table and estimate its in-memory size."""
        checkpointed_df = checkpoint(table)
        return cls(
            checkpointed_df,
            keys,
            checkpointed_df.agg(F.sum(estimate_row_bytes(table.schema))).first()[0]
            or 0,
        )

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= _get_broadcast_limit(self.table.sparkSession)

    def attach(
        self, rows: DataFrame, skewed_like: DataFrame | None = None
    ) -> DataFrame:
        """Left-join the lookup table to ``rows``. The added columns are null for unmatched keys.

        A table too large to broadcast is joined with ``skew_aware_left_join``, which documents ``skewed_like``.
        """
        if self.fits_broadcast:
            return _join(
                rows, F.broadcast(self.table), self.keys, "left", nulls_match=True
            )
        return skew_aware_left_join(
            rows, [self.table], self.keys, nulls_match=True, skewed_like=skewed_like
        )

    def attach_to_distinct(self, rows: DataFrame) -> DataFrame:
        """Like ``attach``, but skip hot key detection. Use when the keys in ``rows`` are mostly unique."""
        table = F.broadcast(self.table) if self.fits_broadcast else self.table
        return _join(rows, table, self.keys, "left", nulls_match=True)

    def narrowed_to(self, rows: DataFrame) -> "Lookup":
        """Filter a large lookup table to the keys of a small batch, using a broadcast semi join to avoid a shuffle."""
        if self.fits_broadcast:
            return self
        batch_keys = Lookup.of(rows.select(*self.keys).distinct(), self.keys)
        if not batch_keys.fits_broadcast:
            return self
        return Lookup.of(
            _join(
                self.table,
                F.broadcast(batch_keys.table),
                self.keys,
                "semi",
                nulls_match=True,
            ),
            self.keys,
        )


def skew_aware_left_join(
    left: DataFrame,
    right_dfs: Sequence[DataFrame],
    keys: Sequence[str],
    nulls_match: bool = False,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``left`` to each of ``right_dfs``, salting hot keys. Duplicate keys multiply rows, as in SQL.

    A key is hot if it produces more than one block's share of the output. The side with the most rows for
    that key is distributed across several salts, and the other sides replicate their rows to every salt.

    Detecting hot keys requires a scan of the join keys. If ``left`` is expensive to compute, pass a cheaper DataFrame
    with a similar key distribution as ``skewed_like``, such as its input or counts in ``keys.SOURCE_ROW_COUNT_COL``.
    This affects only load balancing, not the result.
    """
    if not nulls_match:
        right_dfs = [right.dropna(subset=list(keys)) for right in right_dfs]
    skew_reference_df = left if skewed_like is None else skewed_like
    hot_keys = checkpoint(_find_hot_keys([skew_reference_df, *right_dfs], keys))
    if hot_keys.isEmpty():
        for right in right_dfs:
            left = _join(left, right, keys, "left", nulls_match)
        return left

    joined_df = _add_salt(left, 0, hot_keys, keys)
    for side, right in enumerate(right_dfs, start=1):
        salted_right = (
            _add_salt(right, side, hot_keys, keys)
            .drop("_dealer")
            .withColumn("_found", F.lit(True))
        )
        joined_df = _join(
            joined_df, salted_right, [*keys, "_salt"], "left", nulls_match
        )
        # Drop unmatched replicas when this is the distributed side (``_dealer``): the key matched under other salts.
        joined_df = joined_df.filter(
            F.col("_found") | ~F.col("_dealer").eqNullSafe(side)
        ).drop("_found")
    return joined_df.drop("_dealer", "_salt")


def estimate_row_bytes(schema: StructType) -> Column:
    """Return an expression that estimates a row's size in a hash table, in bytes."""
    return sum(
        (_estimate_value_bytes(F.col(field.name), field.dataType) for field in schema),
        F.lit(_ROW_OVERHEAD),
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(value)) + 2 * _WORD
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            2 * _WORD,
        )
    if isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
        return (F.zeroifnull(F.array_size(value)) + 3) * _WORD
    if isinstance(kind, ArrayType):
        element_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, element: acc + _estimate_value_bytes(element, kind.elementType),
        )
        return F.zeroifnull(element_bytes) + 3 * _WORD
    if isinstance(kind, MapType):
        key_bytes = _estimate_value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _estimate_value_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    return _WORD


def _get_broadcast_limit(spark: SparkSession) -> int:
    threshold = spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return min(threshold * _BYTES_PER_STORED_BYTE, MAX_BROADCAST_BYTES)


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    aliases = {key: f"_right_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(
            f"{quoted(key)} {equality_op} {quoted(alias)}"
            for key, alias in aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _find_hot_keys(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Return the hot keys with their salt counts. By definition there are fewer hot keys than blocks."""
    row_counts = [F.col("_rows")[side] for side in range(len(dfs))]
    output_rows = math.prod(
        F.greatest(count, F.lit(1)).cast("double") for count in row_counts
    )
    key_stats = rows_per_key(dfs, keys).withColumn("_load", output_rows)
    num_blocks = block_count(dfs[0].sparkSession)
    hot_key_threshold = key_stats.select(
        F.greatest(F.sum("_load") / num_blocks, F.lit(MIN_HOT_ROWS))
    ).scalar()
    return key_stats.select(
        *keys,
        F.ceil(F.col("_load") / hot_key_threshold).alias("_salts"),
        (F.array_position("_rows", F.array_max("_rows")) - 1).alias("_dealer"),
    ).filter(F.col("_salts") > 1)


def _add_salt(
    df: DataFrame, side: int, hot_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    # Hashing the partition ID spreads duplicate rows across salts and, unlike a random number, is stable on task retry.
    hashed_salt = F.pmod(
        F.xxhash64(*df.columns, F.spark_partition_id()), F.col("_salts")
    )
    salts = (
        F.when(F.col("_salts").isNull(), F.array(F.lit(0)))
        .when(F.col("_dealer") == side, F.array(hashed_salt))
        .otherwise(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    salted_df = _join(
        df, F.broadcast(hot_keys), keys, "left", nulls_match=True
    ).withColumn("_salt", salts)
    return salted_df.withColumn("_salt", F.explode_outer("_salt")).drop("_salts")
