import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators.ordering import (
    AscendingOrder,
    RandomOrder,
    RunningTotalSpec,
    unique_row_id,
    take_first_rows,
    with_row_number,
    with_running_totals,
)
from tests.support import executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def events():
    """Rows with keys in widely separated clusters. Some keys are indistinguishable at double precision."""
    rng = random.Random(1)
    keys = [start + offset for start in (-(2**62), -50, 2**60) for offset in range(300)]
    rng.shuffle(keys)
    return [
        (key, rng.choice(["hot", "hot", None, "", str(key)]), rng.randrange(2), key % 7)
        for key in keys
    ]


def test_running_totals_over_two_groupings_match_sequential_computation(frame, events):
    specs = [
        RunningTotalSpec("x", F.col("amount"), ["a"]),
        RunningTotalSpec("y", F.lit(1), ["b"]),
    ]
    result = with_running_totals(
        frame("key long, a string, b int, amount int", events),
        AscendingOrder("key"),
        specs,
    )

    sums, counts, expected = Counter(), Counter(), []
    for key, a, b, amount in sorted(events):
        expected.append((key, a, b, amount, sums[a], counts[b]))
        sums[a] += amount
        counts[b] += 1
    assert result.columns[4:] == ["x_before", "y_before", "x_total", "y_total"]
    assert collect_sorted_rows(result) == [
        (*row, sums[row[1]], counts[row[2]]) for row in expected
    ]


@pytest.mark.parametrize("order", [AscendingOrder("id"), RandomOrder("id", seed=3)])
def test_single_large_group_is_ranked_in_balanced_blocks(spark, order):
    df = spark.range(20_000).select(
        (F.col("id") ** 3).cast("long").alias("id"), (F.col("id") < 0).alias("group")
    )
    block_sizes = [
        size
        for _, size in order.with_blocks(df, 32).groupBy("_block").count().collect()
    ]
    assert max(block_sizes) <= 20_000 / 32 * 1.6

    ranked_df = with_running_totals(
        df, order, [RunningTotalSpec("rank", F.lit(1), ["group"])]
    )
    assert [
        rank for (rank,) in collect_sorted_rows(ranked_df.select("rank_before"))
    ] == list(range(20_000))
    assert "SinglePartition" not in executed_plan(ranked_df)


def test_blocks_stay_balanced_at_high_block_counts(spark):
    blocks_df = AscendingOrder("id").with_blocks(spark.range(220_000), 1100)
    block_sizes = [size for _, size in blocks_df.groupBy("_block").count().collect()]
    assert sum(block_sizes) == 220_000 and max(block_sizes) < 3 * 200


def test_running_totals_handle_empty_input(frame):
    assert with_running_totals(
        frame("key long", []), AscendingOrder("key"), [RunningTotalSpec("n", F.lit(1))]
    ).isEmpty()


def test_row_number_orders_by_multiple_columns_with_nulls_last(spark, frame, events):
    df = frame("key long, a string, b int, amount int", events)
    expected = sorted(events, key=lambda row: (row[1] is None, row[1], row[0]))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert collect_sorted_rows(with_row_number(df, ["a", "key"])) == [
            (i, *row) for i, row in enumerate(expected, start=1)
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert with_row_number(df.filter("amount < 0"), ["key"]).isEmpty()


def test_take_first_rows_returns_all_rows_when_limit_exceeds_count(frame):
    assert collect_sorted_rows(
        take_first_rows(frame("id long", [(9,), (-4,)]), "id", 5)
    ) == [(1, -4), (2, 9)]


def test_row_ids_are_contiguous_for_expected_partition_count_and_unique_above_it(spark):
    assert collect_sorted_rows(
        spark.range(100, numPartitions=4).select(unique_row_id(4))
    ) == [(i,) for i in range(100)]
    assert (
        spark.range(100, numPartitions=11).select(unique_row_id(4)).distinct().count()
        == 100
    )
