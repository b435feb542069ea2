import math
import random
from fractions import Fraction

import pytest
from tablewright.operators.imputation import (
    fill_missing,
    fit_fill_values,
    imputation_report,
)
from tablewright.operators.outliers import (
    IqrBounds,
    fit_iqr_bounds,
    remove_outliers,
    with_outlier_removal_round,
)
from tablewright.plans.churn.quality import (
    approx_iqr_fences,
    approx_outlier_screen,
    remove_outliers_until_stable,
)
from tablewright.schemas import CHARGES, USERS_CHURN
from tests.support import (
    NAN,
    assert_rank_error,
    quantile,
    collect_sorted_rows,
    write_table,
)


def is_not_missing(value: float | None) -> bool:
    return value is not None and not math.isnan(value)


@pytest.fixture(scope="module")
def charges():
    rng = random.Random(3)
    skewed_samples = [
        (round(rng.lognormvariate(3, 0.5), 2), rng.gauss(0, 1) ** 3) for _ in range(400)
    ]
    normal_samples = [(rng.gauss(25, 5), rng.gauss(0, 1)) for _ in range(5000)]
    return dict(
        enumerate(
            [
                *skewed_samples,
                *normal_samples,
                (None, 1.0),
                (20.0, NAN),
                (1e300, -1e300),
            ]
        )
    )


@pytest.fixture(scope="module")
def charges_folder(tmp_path_factory, charges):
    folder = tmp_path_factory.mktemp("charges")
    write_table(
        folder,
        USERS_CHURN,
        ({"id": key, **dict(zip(CHARGES, pair))} for key, pair in charges.items()),
    )
    return str(folder)


def test_fill_values_by_type(frame):
    df = frame(
        "whole int, x double, tied string, empty string, none double, day date",
        [
            (0, 1.0, "Yes", None, NAN, None),
            (1, NAN, "No", None, None, None),
            (None, 2.0, None, None, None, None),
        ],
    )
    assert fit_fill_values(df, df.columns) == {"whole": 0.5, "x": 1.5, "tied": "No"}
    imputed_df = fill_missing(df, df.columns, round_integers=True)
    assert imputed_df.dtypes == df.dtypes
    assert collect_sorted_rows(imputed_df)[1:] == [
        (1, 1.5, "No", None, None, None),
        (1, 2.0, "No", None, None, None),
    ]


def test_means_are_exact_regardless_of_row_order(frame):
    rng = random.Random(6)
    near_powers = [
        math.nextafter(2.0**exponent, direction)
        for exponent in range(-40, 41)
        for direction in (0, math.inf)
    ]
    columns = {
        "cancelling": [
            1e308,
            1e308,
            -1e308,
            -1e308,
            0.0,
            *(rng.uniform(-1, 2) for _ in range(157)),
        ],
        "near_powers": near_powers,
        "tiny": [5e-324 * rng.randrange(1000) for _ in near_powers],
    }
    expected = {
        name: float(sum(map(Fraction, values)) / len(values))
        for name, values in columns.items()
    }
    df = frame(", ".join(f"{name} double" for name in columns), zip(*columns.values()))
    assert (
        fit_fill_values(df, df.columns)
        == fit_fill_values(df.repartition(7), df.columns)
        == expected
    )


def test_imputation_report_is_empty_without_missing_values(frame):
    assert imputation_report(frame("x double, text string", [(1.0, "")])).isEmpty()


def test_iqr_bounds_are_interpolated_and_inclusive(frame):
    df = frame("x double", [(1.0,), (2.0,), (3.0,), (10.0,)])
    assert fit_iqr_bounds(df, ["x"]) == {"x": IqrBounds(1.75, 4.75, -2.75, 9.25)}
    assert remove_outliers(df, ["x"], factor=1.75).count() == 4
    assert remove_outliers(df, []).count() == 4


def test_zero_iqr_keeps_only_values_equal_to_median(frame):
    df = frame("x double", [(5.0,)] * 4 + [(6.0,), (None,), (NAN,)])
    assert collect_sorted_rows(remove_outliers(df, ["x"])) == [(5.0,)] * 4


def test_iterative_outlier_removal_matches_python_reference(
    spark, charges, charges_folder
):
    remaining, expected, iteration = dict(charges), dict.fromkeys(charges), 0
    while True:
        iteration += 1
        removed = set()
        for column_index in range(len(CHARGES)):
            non_missing = {
                key: pair[column_index]
                for key, pair in remaining.items()
                if is_not_missing(pair[column_index])
            }
            q1, q3 = (
                quantile(list(non_missing.values()), probability)
                for probability in (0.25, 0.75)
            )
            lower, upper = round(q1 - 1.5 * (q3 - q1), 6), round(
                q3 + 1.5 * (q3 - q1), 6
            )
            removed |= remaining.keys() - {
                key for key, value in non_missing.items() if lower <= value <= upper
            }
        if not removed:
            break
        expected |= dict.fromkeys(removed, iteration)
        remaining = {key: pair for key, pair in remaining.items() if key not in removed}

    assert iteration > 2
    assert (
        dict(collect_sorted_rows(remove_outliers_until_stable(spark, charges_folder)))
        == expected
    )


def test_iterative_outlier_removal_terminates_when_no_rows_remain(frame):
    df = frame("x double, y double", [(1.0, None), (2.0, NAN)])
    assert collect_sorted_rows(
        with_outlier_removal_round(df, ["x", "y"]).select("removed_in_round")
    ) == [(1,), (1,)]


def test_approx_iqr_bounds_are_within_rank_error_and_match_outlier_flags(
    spark, charges, charges_folder
):
    report = {
        name: stats
        for name, *stats in collect_sorted_rows(
            approx_iqr_fences(spark, charges_folder)
        )
    }
    for column_index, name in enumerate(CHARGES):
        non_missing = [
            pair[column_index]
            for pair in charges.values()
            if is_not_missing(pair[column_index])
        ]
        n, q1, q3, lower, upper = report[name]
        assert (n, lower, upper) == (
            len(non_missing),
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )
        assert_rank_error(non_missing, 0.25, q1, 0.001)
        assert_rank_error(non_missing, 0.75, q3, 0.001)

    def is_within_bounds(pair: tuple) -> bool:
        return all(
            is_not_missing(x) and report[name][3] <= x <= report[name][4]
            for name, x in zip(CHARGES, pair)
        )

    flags_df = approx_outlier_screen(spark, charges_folder).select("id", "kept")
    assert dict(collect_sorted_rows(flags_df)) == {
        key: is_within_bounds(pair) for key, pair in charges.items()
    }
