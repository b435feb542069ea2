"""Helpers for reading file streams and running streaming jobs."""

import json
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.filesystem import HadoopPath
from tablewright.functions.columns import cast_to_schema
from tablewright.functions.missing import nan_to_null
from tablewright.schemas import Table
from tablewright.sources.parquet_columns import (
    missing_column_message,
    schema_with_sentinels,
)
from tablewright.sources.versions import Versions

# For state that grows with the data: keep it on executor disk rather than on the heap, and checkpoint incrementally.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories, using the table's declared schema.

    A file that is missing a declared column fails its micro-batch with an error naming the file and the column.
    """
    reader = spark.readStream.schema(schema_with_sentinels(table)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    error_message = missing_column_message(table)
    validated_df = reader.parquet(path).filter(
        F.assert_true(error_message.isNull(), error_message).isNull()
    )
    return nan_to_null(cast_to_schema(validated_df, table.schema))


def load_or_fit(spark: SparkSession, path: str, fit: Callable[[], dict]) -> dict:
    """Load fitted values from JSON, fitting and saving them on the first start so that restarts are consistent."""
    version_log = Versions(spark, path)
    if version_log.newest() is None:
        with version_log.writing() as version_path:
            HadoopPath(spark, f"{version_path}/values.json").write_text(
                json.dumps(fit(), indent=2)
            )
    return json.loads(
        HadoopPath(spark, f"{version_log.newest().path}/values.json").read_text()
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start, with a ``result`` callable that reads its output so far.

    Each start resumes from the checkpoint, even in a different Spark application.
    """

    spark: SparkSession
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` such as ``"1 minute"``; without one, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _temporary_session_defaults(self.spark, self.settings):
            return self.writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()


@contextmanager
def _temporary_session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that the user has not set, only for as long as a starting query needs to clone the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
