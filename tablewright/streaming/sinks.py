"""Streaming sink tables. Each stores its data and the stream's checkpoint under one path.

Spark may replay a micro-batch after a failure, so all of these sinks are idempotent.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tablewright.filesystem import HadoopPath
from tablewright.operators.keys import deduplicate_by_key
from tablewright.sources.store import TableNotFound
from tablewright.sources.versions import CHANGES, FULL, Version, Versions

# Readers open every batch since the last full snapshot, so cap the number of batches regardless of their size.
MAX_PENDING_BATCHES = 100


class StreamTable:
    """Base class for a sink that stores its data and the stream's checkpoint under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def writer(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints next to the data.

        Each batch is cached, so its source is read only once however often the batch is used.
        """

        def process_with_cache(batch_df: DataFrame, batch_id: int) -> None:
            try:
                process_batch(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        return stream_df.writeStream.foreachBatch(process_with_cache).option(
            "checkpointLocation", f"{self.path}/progress"
        )

    def _rows(self, versions: Sequence[Version]) -> DataFrame:
        if not versions:
            raise TableNotFound(f"no batch has reached {self.path} yet")
        return self.spark.read.parquet(*(version.path for version in versions))


class AppendTable(StreamTable):
    """An append-only sink that writes each micro-batch exactly once.

    Batches are grouped into segments of ``MAX_PENDING_BATCHES``. An append inspects only its own segment, and the
    first append to a segment compacts the previous one into a single directory.
    """

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is a replay of the last one. An empty batch is written only to start a segment."""
        segment_id = batch_id // MAX_PENDING_BATCHES
        latest_version = self._volume(segment_id).newest()
        if latest_version is None:
            self._fold(self._volume(segment_id - 1))
        elif latest_version.number > batch_id:
            raise RuntimeError(
                f"{self.path} is beyond batch {batch_id}: the progress has been lost"
            )
        elif latest_version.number == batch_id or batch_df.isEmpty():
            return
        self._volume(segment_id).publish(batch_df, CHANGES, batch_id)

    def read(self) -> DataFrame:
        segments = (
            self._volume(int(name))
            for name in HadoopPath(self.spark, f"{self.path}/rows").children()
        )
        return self._rows(
            [version for segment in segments for version in segment.live()]
        )

    def _volume(self, segment_id: int) -> Versions:
        return Versions(self.spark, f"{self.path}/rows/{segment_id:08d}")

    def _fold(self, segment: Versions) -> None:
        if len(live_versions := segment.live()) > 1:
            segment.publish(self._rows(live_versions), FULL)


class LatestTable(StreamTable):
    """An upsert sink that keeps the row with the highest ``order`` for each key. Stale and replayed rows are ignored.

    Write cost scales with the batch, not the table: each batch is stored as a delta next to the last full snapshot
    and merged on read. Deltas are compacted into a new snapshot only once their total size exceeds the current
    snapshot's or their number reaches ``MAX_PENDING_BATCHES``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], order: str):
        super().__init__(spark, path)
        self.keys, self.order = keys, order
        self._versions = Versions(spark, f"{path}/rows")

    def upsert(self, batch_df: DataFrame) -> None:
        """Upsert a batch, which must already be deduplicated by key."""
        live_versions = self._versions.live()
        if not live_versions:
            self._versions.publish(batch_df, FULL)
        elif self._is_due_for_folding(live_versions):
            existing_df = batch_df.sparkSession.read.schema(batch_df.schema).parquet(
                *(version.path for version in live_versions)
            )
            self._versions.publish(
                deduplicate_by_key(
                    existing_df.unionByName(batch_df), self.keys, self.order
                ),
                FULL,
            )
        else:
            self._versions.publish(batch_df, CHANGES)

    def read(self) -> DataFrame:
        live_versions = self._versions.live()
        return (
            deduplicate_by_key(self._rows(live_versions), self.keys, self.order)
            if len(live_versions) > 1
            else self._rows(live_versions)
        )

    def _is_due_for_folding(self, live_versions: Sequence[Version]) -> bool:
        snapshot_size, *delta_sizes = (
            HadoopPath(self.spark, version.path).size() for version in live_versions
        )
        return (
            sum(delta_sizes) > snapshot_size or len(delta_sizes) >= MAX_PENDING_BATCHES
        )
