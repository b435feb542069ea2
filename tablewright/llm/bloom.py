"""A blocked Bloom filter, built with an aggregation and probed with a broadcast join.

Each key hashes to one 512-bit block, the size of a cache line, and sets one bit in each of the block's eight words
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import all_of
from tablewright.runtime import checkpoint

WORDS_PER_BLOCK = 8
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK
# Caps the broadcast bit array at 64 MiB, regardless of the number of keys.
MAX_BLOCKS = 2**20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter with no false negatives and a false positive rate of about 0.1%.

    Probe keys must have the same data types as the build keys. Null keys are supported.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, bits_per_key: float = 16, max_blocks: int = MAX_BLOCKS
    ) -> "BlockedBloomFilter":
        """Build a filter from ``keys_df``. At ``max_blocks`` it stops growing and the false positive rate rises."""
        hashes_df = checkpoint(keys_df.select(F.xxhash64("*").alias("hash")))
        block_count = min(
            max(math.ceil(hashes_df.count() * bits_per_key / BITS_PER_BLOCK), 1),
            max_blocks,
        )
        word_aggs = [
            F.bit_or(mask).alias(f"word{index}")
            for index, mask in enumerate(_build_bit_masks(F.col("hash")))
        ]
        blocks_df = hashes_df.groupBy(
            F.pmod("hash", F.lit(block_count)).alias("block")
        ).agg(*word_aggs)
        return cls(checkpoint(blocks_df.repartition(1)), block_count)

    def possible_hits(self, df: DataFrame, *key_cols: Column) -> DataFrame:
        """Return the rows whose key may be in the filter, without a shuffle."""
        return self._probe(df, key_cols, "semi")

    def sure_misses(self, df: DataFrame, *key_cols: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._probe(df, key_cols, "anti")

    def _probe(
        self, df: DataFrame, key_cols: Sequence[Column], join_type: str
    ) -> DataFrame:
        hashed_df = df.select(
            F.struct("*").alias("row"), F.xxhash64(*key_cols).alias("hash")
        )
        bit_checks = [
            F.col(f"word{index}").bitwiseAND(mask) != 0
            for index, mask in enumerate(_build_bit_masks(F.col("hash")))
        ]
        block_matches = F.col("block") == F.pmod("hash", F.lit(self.block_count))
        return hashed_df.join(
            F.broadcast(self.blocks), block_matches & all_of(bit_checks), join_type
        ).select("row.*")


def _build_bit_masks(key_hash: Column) -> list[Column]:
    # Rehash so that the bit positions are independent of the block index.
    bit_offsets = (
        F.shiftright(F.xxhash64(key_hash), 6 * word_index).bitwiseAND(63)
        for word_index in range(WORDS_PER_BLOCK)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    ]
