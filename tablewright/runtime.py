"""Helpers for persisting intermediate results and submitting jobs.

Data that must survive executor loss is written to the shared folder set by ``spark.checkpoint.dir``.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from statistics import median_low
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tablewright.filesystem import HadoopPath

# Blocks are hashed into shuffle partitions, so using several per partition reduces skew.
BLOCKS_PER_TASK = 4

_reserved_sizes: list[int] = []
_reservation_condition = threading.Condition()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tablewright-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, parent: str | None = None) -> str:
    """Create an empty folder under ``parent`` (default: the shared folder) that is deleted on application exit."""
    folder = f"{parent or get_shared_folder(spark)}/scratch-{uuid.uuid4().hex}"
    HadoopPath(spark, folder).make_temporary_folder()
    return folder


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to truncate its lineage. Best when later passes read all columns."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to temporary Parquet and read it back. Best for wide data that benefits from column pruning."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions or the default parallelism, whichever is larger."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def block_count(spark: SparkSession) -> int:
    """Return the number of blocks needed to balance a window partitioned by block across all tasks."""
    return BLOCKS_PER_TASK * get_shuffle_partitions(spark)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def cache_capacity(spark: SparkSession) -> int:
    """Return the executors' total storage memory, in bytes, that is safe from eviction by sorts and joins."""
    sc = spark.sparkContext
    pool_sizes = [
        executor.totalOnHeapStorageMemory()
        for executor in sc._jsc.sc().statusTracker().getExecutorInfos()
    ]
    # Assume equally sized executors. The driver is also listed, but only caches data when there are no executors.
    total_bytes = max(len(pool_sizes) - 1, 1) * median_low(pool_sizes or [0])
    return int(
        total_bytes * float(sc.getConf().get("spark.memory.storageFraction", "0.5"))
    )


@contextmanager
def reserved_cache(spark: SparkSession, size: int) -> Iterator[None]:
    """Reserve ``size`` bytes of executor cache, blocking until they fit or no other thread holds a reservation."""
    with _reservation_condition:
        _reservation_condition.wait_for(
            lambda: not _reserved_sizes
            or sum(_reserved_sizes) + size <= cache_capacity(spark)
        )
        _reserved_sizes.append(size)
    try:
        yield
    finally:
        with _reservation_condition:
            _reserved_sizes.remove(size)
            _reservation_condition.notify_all()
