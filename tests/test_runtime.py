"""Tests for reserving executor cache memory across threads."""

from threading import Barrier

import pytest

from tablewright import runtime
from tablewright.runtime import cache_capacity, run_concurrently, reserved_cache


def test_cache_capacity_is_storage_fraction_of_heap(spark):
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    assert 0.2 * heap_bytes < cache_capacity(spark) < 0.4 * heap_bytes


def test_reservations_within_capacity_are_held_concurrently(spark):
    barrier = Barrier(2, timeout=30)

    def reserve_and_wait() -> int:
        with reserved_cache(spark, cache_capacity(spark) // 2):
            return barrier.wait()

    assert sorted(run_concurrently(spark, reserve_and_wait, reserve_and_wait)) == [0, 1]


def test_oversized_reservation_is_granted_and_released_on_failure(spark):
    with pytest.raises(ValueError, match="stopped"), reserved_cache(
        spark, 2 * cache_capacity(spark)
    ):
        raise ValueError("stopped")
    assert runtime._reserved_sizes == []
