import math
import random
from datetime import datetime
from fractions import Fraction

import pytest

from tablewright.operators.binning import approx_column_quantiles
from tablewright.operators.distributions import (
    describe_dates,
    describe_groups,
    describe_numeric,
    approx_group_quartiles,
    compute_histograms,
)
from tablewright.operators.quantiles import (
    exact_quantiles,
    frequencies,
    grouped_quantiles,
)
from tests.support import NAN, assert_rank_error, quantile, collect_sorted_rows

PROBABILITIES = [0.0, 0.25, 0.5, 0.75, 0.999, 1.0]


@pytest.fixture(scope="module")
def shapes():
    rng = random.Random(2)
    samplers = {
        "normal": lambda: rng.gauss(0, 1),
        "ties": lambda: float(rng.choice([0, 0, 0, 1, 2, -1])),
        "narrow": lambda: 1e9 + rng.random() * 1e-3,
        "adjacent": lambda: 1 + rng.randrange(40) * 2.0**-52,
        "extreme": lambda: rng.choice([-1, 1]) * 10.0 ** rng.uniform(-300, 300),
        "constant": lambda: 0.1,
    }
    return {name: [sample() for _ in range(2002)] for name, sample in samplers.items()}


@pytest.mark.parametrize("guesses", [(), (0.0, 0.67, -1.0, 1e9, 5e200)])
def test_exact_quantiles_match_sort_based_reference(frame, shapes, guesses):
    missing_rows = [(None,) * len(shapes), (NAN,) * len(shapes)]
    df = frame(
        ", ".join(f"{name} double" for name in shapes),
        [*zip(*shapes.values()), *missing_rows],
    )
    for name, result in exact_quantiles(
        df, list(shapes), PROBABILITIES, guesses
    ).items():
        assert result.count == len(shapes[name])
        assert result.at == {
            probability: quantile(shapes[name], probability)
            for probability in PROBABILITIES
        }


def test_quantiles_of_longs_are_exact_beyond_double_precision(frame):
    df = frame("big long, none long", [(2**60 + offset, None) for offset in range(10)])
    result = exact_quantiles(df, ["big", "none"], [0.25])
    assert result["big"].at[0.25] == 2**60 + Fraction(9, 4)
    assert (result["none"].count, result["none"].at) == (0, {0.25: None})


def test_grouped_quantiles_match_sort_based_reference(frame, shapes):
    groups = {
        **shapes,
        None: [3.0, 1.0],
        "single": [7.0],
        "zeros": [0.0, -0.0, 0.0, 1.0],
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, NAN]
    ]
    counts_df = frequencies(
        frame("name string, x double", [*rows, ("empty", None)]), ["name"], "x"
    )
    actual = {
        name: stats
        for name, *stats in collect_sorted_rows(
            grouped_quantiles(counts_df, ["name"], {"low": 0.25, "top": 1.0})
        )
    }
    assert actual == {
        name: [len(values), quantile(values, 0.25), max(values)]
        for name, values in groups.items()
    }


def test_approx_group_quartiles_are_within_rank_error(frame, shapes):
    groups = {**shapes, "hot": shapes["normal"] * 15, "single": [7.0]}
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, NAN]
    ]
    report_df = approx_group_quartiles(
        frame("name string, x double", [*rows, ("empty", None)]), ["name"], "x"
    )
    assert report_df.count() == len(groups)
    for name, n, min_value, *quartiles, max_value in collect_sorted_rows(report_df):
        assert (n, min_value, max_value) == (
            len(groups[name]),
            min(groups[name]),
            max(groups[name]),
        )
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_rank_error(groups[name], probability, estimate, 0.01)


def test_describe_handles_columns_and_groups_with_few_values(frame):
    df = frame(
        "name string, many int, one double, none double",
        [("a", 1, 5.0, NAN), ("b", 3, None, None)],
    )
    assert collect_sorted_rows(describe_numeric(df, ["many", "one", "none"])) == [
        ("many", 2, 2.0, math.sqrt(2), 1.0, 1.5, 2.0, 2.5, 3.0),
        ("none", 0, *[None] * 7),
        ("one", 1, 5.0, None, *[5.0] * 5),
    ]
    assert collect_sorted_rows(describe_groups(df, ["name"], "one")) == [
        ("a", 0, 1, 5.0, None, *[5.0] * 5),
        ("b", 1, 0, *[None] * 7),
    ]


def test_describe_dates_rounds_half_seconds_up_before_epoch(frame):
    def make_timestamp(second: int) -> datetime:
        return datetime(1960, 1, 1, 0, 0, second)

    df = frame(
        "at timestamp_ntz", [(make_timestamp(0),), (make_timestamp(1),), (None,)]
    )
    assert collect_sorted_rows(describe_dates(df, ["at"])) == [
        ("at", 2, *map(make_timestamp, (1, 0, 0, 1, 1, 1)))
    ]


def test_histogram_includes_max_in_last_bin_and_pads_constant_column_range(frame):
    df = frame(
        "x double, flat int, none double",
        [(0.0, 3, None), (2.0, 3, NAN), (10.0, None, None)],
    )
    assert collect_sorted_rows(compute_histograms(df, df.columns, bins=5)) == [
        ("flat", 0, 1, 2.5, 3.5, 2),
        ("x", 0, 5, 0.0, 2.0, 1),
        ("x", 1, 5, 2.0, 4.0, 1),
        ("x", 4, 5, 8.0, 10.0, 1),
    ]


def test_approx_quantiles_are_within_rank_error_across_many_partitions(spark):
    df = spark.range(0, 100_000, numPartitions=50).selectExpr(
        "id * 7919 % 100000 AS x", "double('NaN') AS none"
    )
    estimates, nan_estimates = approx_column_quantiles(
        df, ["x", "none"], [0.25, 0.75], 0.001
    )
    assert estimates == pytest.approx([24_999, 74_999], abs=100) and nan_estimates == []
