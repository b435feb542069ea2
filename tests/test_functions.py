"""Tests for column expressions. The malformed dates and amounts are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    get_columns_except,
    get_columns_by_type,
    numeric_array_literal,
)
from tablewright.functions.dates import (
    from_epoch_seconds,
    parse_dates,
    parse_timestamp,
    to_micros,
    year_text,
)
from tablewright.functions.missing import label_if_not_sentinel, nan_to_null
from tablewright.functions.text import first_token, parse_amount
from tablewright.plans.projects.records import sector_name
from tests.support import NAN, collect_sorted_rows

INVALID_DATES = [
    *(
        "2021-02-29",
        "2020-00-10",
        "2020-1-1",
        "2020",
        "0000-01-01",
        "2020-01-01 24:00:00",
        "2020-01-01 10:60:00",
    ),
    *(
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-01T10:00:00",
        "2020-01-01 10:00:00Z",
        "٢٠٢٠-01-01",
        "No",
        "",
        None,
    ),
]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            parse_timestamp,
            {
                "2020-02-29": datetime(2020, 2, 29),
                "0987-06-05": datetime(987, 6, 5),
                "2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30),
                "1999-12-31T23:59:59Z": datetime(1999, 12, 31, 23, 59, 59),
                **dict.fromkeys(INVALID_DATES),
            },
        ),
        (
            year_text,
            {
                "1999-12-31T23:59:59Z": "1999",
                "0987-06-05": "0987",
                **dict.fromkeys(INVALID_DATES, ""),
            },
        ),
        (first_token, {"a;b;c": "a", " a ;b": " a ", ";a": "", "a": "a", None: None}),
        (
            parse_amount,
            {
                "1,200,000": 1.2e6,
                "-5": 5.0,
                "2.5e6": 2.56,
                "5.": 5.0,
                ".5": 0.5,
                "1.2.3": None,
                ".": None,
                "": None,
            },
        ),
        (
            sector_name,
            {
                "!$!0": None,
                " !$!0": " ",
                "Roads!$!45!$!TA": "Roads",
                "(Historic) Ports!$!9": " Ports",
                "(Historic)(Historic)": "(Historic)",
                "Hi!": "Hi!",
                "a!\n": "a",
                None: "",
            },
        ),
        (
            lambda text: label_if_not_sentinel(text, "No"),
            {"No": 0, "no": 1, "No ": 1, "2020-01-01": 1, None: 1},
        ),
    ],
)
def test_text_function(frame, function, expected):
    df = frame("text string", [(text,) for text in expected])
    assert (
        dict(collect_sorted_rows(df.withColumn("result", function(F.col("text")))))
        == expected
    )


def test_parse_dates_ignores_missing_and_already_parsed_columns(frame):
    timestamp = datetime(2020, 1, 2, 3, 4, 5, 6)
    df = frame(
        "a string, b timestamp_ntz, c string", [("2020-01-02", timestamp, "2020-01-02")]
    )
    assert collect_sorted_rows(parse_dates(df, ["a", "b", "absent"])) == [
        (datetime(2020, 1, 2), timestamp, "2020-01-02")
    ]


def test_timestamp_arithmetic_ignores_session_time_zone(frame):
    in_dst_gap = datetime(2018, 11, 4, 0, 30)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    df = frame("at timestamp_ntz", [(in_dst_gap,), (before_epoch,)])
    assert collect_sorted_rows(df.select(to_micros(F.col("at")))) == [
        (-1,),
        (1_541_291_400_000_000,),
    ]
    assert df.select(from_epoch_seconds(F.lit(1_541_291_400))).first()[0] == in_dst_gap


def test_nan_to_null_preserves_types_and_quoted_column_names(frame):
    df = frame(
        "`a b` double, `1960` float, text string",
        [(NAN, NAN, "NaN"), (1.0, None, None)],
    )
    assert nan_to_null(df).dtypes == df.dtypes
    assert collect_sorted_rows(nan_to_null(df)) == [
        (1.0, None, None),
        (None, None, "NaN"),
    ]


def test_column_selectors_filter_by_type_and_validate_names(frame):
    df = frame("id long, price double, name string, day date, flag boolean", [])
    assert get_columns_by_type(df, "numeric", "date", without=["id"]) == [
        "price",
        "day",
    ]
    assert get_columns_except(df, ["id", "flag"]) == ["price", "name", "day"]
    with pytest.raises(ValueError, match="prize"):
        get_columns_except(df, ["prize"])


@pytest.mark.parametrize(
    "values", [[0.1, -1e-320, 1.7e308, float("-inf")], [-(2**63), 2**53 + 1]]
)
def test_numeric_array_literal_preserves_precision(spark, values):
    assert spark.range(1).select(numeric_array_literal(values)).first()[0] == values
