"""Helpers for applying Python functions to document text in size-bounded batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Keep slices small: once split into words, text takes about 30 times its size in Python objects.
SLICE_BYTES = 2**21
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def decode_utf8(text: bytes) -> str:
    """Decode UTF-8, substituting the replacement character for invalid bytes."""
    return text.decode(errors="replace")


def row_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids.

    Only rows with the same id and text share a key.
    """
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_bytes()).alias("text_hash"),
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``SLICE_BYTES``, unless the session already has a limit configured.

    By default a batch holds up to 64 MiB, and every running task buffers several copies of it off-heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES)


def map_texts(func: Callable[[list[bytes]], Sequence], result_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, returning one ``result_type`` value per document.

    Each call to ``func`` receives about ``SLICE_BYTES`` of complete texts.
    """
    configure_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in _iter_slices(batch):
                yield pa.array(func(texts.to_pylist()), arrow_type)
        # The worker outlives the task and would otherwise retain unused memory while the JVM shuffles.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return F.arrow_udf(process_batches, spark_type)(text_bytes())


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    sizes = pc.binary_length(texts).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = np.unique(slice_ids, return_index=True)[1].tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield texts[start:end]
