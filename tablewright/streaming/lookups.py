"""Static lookup tables for stream-static joins whose cost scales with the micro-batch rather than the table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import Lookup
from tablewright.runtime import block_count, create_scratch_folder

BUCKET_BYTES = 2**23
MAX_BUCKETS = 2**16

_BUCKET_COLUMN = "key_bucket"


@dataclass(frozen=True)
class BatchLookup:
    """A lookup that is stored partitioned by a hash bucket of its join keys if it is too large to broadcast."""

    whole: Lookup
    stored: DataFrame | None = None
    buckets: int = 0

    @classmethod
    def of(cls, lookup: Lookup) -> "BatchLookup":
        if lookup.fits_broadcast or not lookup.size:
            return cls(lookup)
        spark = lookup.table.sparkSession
        buckets = min(
            max(math.ceil(lookup.size / BUCKET_BYTES), block_count(spark)), MAX_BUCKETS
        )
        bucketed_df = lookup.table.withColumn(
            _BUCKET_COLUMN, _hash_bucket(lookup.keys, buckets)
        )
        path = f"{create_scratch_folder(spark)}/rows"
        bucketed_df.repartition(_BUCKET_COLUMN).write.partitionBy(
            _BUCKET_COLUMN
        ).parquet(path)
        return cls(lookup, spark.read.schema(bucketed_df.schema).parquet(path), buckets)

    def for_batch(self, batch_df: DataFrame) -> Lookup:
        """Return a lookup that covers the batch's join keys."""
        return (
            self.whole
            if self.stored is None
            else replace(self.whole, table=self.part_for(batch_df)).narrowed_to(
                batch_df
            )
        )

    def part_for(self, batch_df: DataFrame) -> DataFrame:
        """Read the buckets that contain the batch's join keys. Partition pruning skips all other files."""
        bucket_ids = [
            bucket
            for [bucket] in batch_df.select(_hash_bucket(self.whole.keys, self.buckets))
            .distinct()
            .collect()
        ]
        return self.stored.filter(
            f"{_BUCKET_COLUMN} IN ({', '.join(map(str, bucket_ids)) or 'NULL'})"
        ).drop(_BUCKET_COLUMN)


def _hash_bucket(keys: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets))
