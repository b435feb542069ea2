from itertools import product

from pyspark.sql import functions as F

from tablewright.operators.series import fill_gaps, explode_filled_series, unpivot_years
from tablewright.plans.projects.indicators import join_period_slices
from tests.support import NAN, executed_plan, collect_sorted_rows


def test_unpivots_only_year_columns_and_keeps_missing_values(frame):
    wide_df = frame(
        "name string, index int, y1961 long, `1960` double, y19600 double",
        [("a", 9, 5, NAN, 1.0)],
    )
    assert collect_sorted_rows(unpivot_years(wide_df, ["name"])) == [
        ("a", "1960", None),
        ("a", "1961", 5.0),
    ]


def test_fill_gaps_forward_fills_then_backfills_every_null_pattern(frame):
    masks = list(product([True, False], repeat=5))
    series = [
        [float(index) if is_present else None for index, is_present in enumerate(mask)]
        for mask in masks
    ]

    def reference_fill(values: list) -> list:
        candidate_lists = (
            values[index::-1] + values[index:] for index in range(len(values))
        )
        return [
            next((value for value in candidates if value is not None), None)
            for candidates in candidate_lists
        ]

    df = frame("number int, cells array<double>", list(enumerate(series)))
    assert collect_sorted_rows(
        df.withColumn("cells", fill_gaps(F.col("cells")))
    ) == list(enumerate(map(reference_fill, series)))


def test_explode_filled_series_reports_fill_source_without_shuffle(frame):
    df = frame(
        "name string, cells array<double>", [("a", [None, 0.0, NAN]), ("b", [None] * 3)]
    )
    long_df = explode_filled_series(df, ["1990", "1991", "1995"], "cells")
    assert collect_sorted_rows(long_df) == [
        ("a", "1990", 0.0, "backward", 1),
        ("a", "1991", 0.0, "known", 0),
        ("a", "1995", 0.0, "forward", 4),
        *(("b", year, None, "none", None) for year in ("1990", "1991", "1995")),
    ]
    assert "Exchange" not in executed_plan(long_df)


def test_country_missing_from_middle_period_is_also_null_in_last_period(frame):
    def make_period_df(year: int, *rows: tuple):
        key_schema = "row_index long, country_name string, country_code string, indicator_name string, indicator_code string"
        return frame(
            f"{key_schema}, y{year} double",
            [
                (row_index, name, None, "x", "x", value)
                for row_index, name, value in rows
            ],
        )

    period_dfs = [
        make_period_df(1960, (1, "whole", 1.0), (2, "broken", 2.0)),
        make_period_df(1961, (9, "whole", 9.0), (3, "whole", 3.0), (4, "late", 4.0)),
        make_period_df(1962, (1, "whole", 5.0), (2, "broken", 6.0)),
    ]
    joined_df = join_period_slices(period_dfs).select("country_name", "cells")
    assert collect_sorted_rows(joined_df) == [
        ("broken", [2.0, None, None]),
        ("whole", [1.0, 3.0, 5.0]),
    ]
