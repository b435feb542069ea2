import pytest

from tablewright.operators.profiling import (
    column_info,
    estimated_distinct_counts,
    infer_feature_roles,
)
from tablewright.plans.inventory import approx_distinct_counts
from tablewright.plans.projects.records import approx_amount_quartiles
from tablewright.plans.projects.records_sql import AMOUNTS_BY_COUNTRY
from tests.support import NAN, assert_rank_error, collect_sorted_rows, run_sql


def test_infers_feature_roles_from_values(frame):
    df = frame(
        "answer string, pair string, flat string, none string, x double",
        [
            ("Yes", "", "Yes", None, 0.0),
            ("No", "No", "Yes", None, -0.0),
            (None, "", None, None, NAN),
        ],
    )
    assert collect_sorted_rows(infer_feature_roles(df)) == [
        ("answer", "text", 2, "yes_no"),
        ("flat", "text", 1, "other"),
        ("none", "text", 0, "other"),
        ("pair", "text", 2, "binary"),
        ("x", "numeric", 1, None),
    ]


def test_profiles_columns_of_empty_table(frame):
    df = frame("text string", [])
    assert collect_sorted_rows(column_info(df)) == [("text", 1, "string", 0, 1, 0, 0)]
    assert collect_sorted_rows(infer_feature_roles(df)) == [
        ("text", "text", 0, "other")
    ]


def test_small_distinct_counts_are_exact_and_include_empty_strings(frame):
    df = frame(
        "none string, one string, two string",
        [(None, "", ""), (None, None, " "), (None, "", "")],
    )
    assert collect_sorted_rows(estimated_distinct_counts(df, df.columns)) == [
        ("none", 0, 0),
        ("one", 2, 1),
        ("two", 3, 2),
    ]


def test_distinct_estimates_are_within_five_percent(spark, awkward_folder):
    report = collect_sorted_rows(approx_distinct_counts(spark, awkward_folder))
    assert len(report) == 22
    for table, column, non_null_count, estimate in report:
        [exact] = collect_sorted_rows(
            run_sql(
                awkward_folder,
                f"SELECT count({column}), count(DISTINCT {column}) FROM {table}",
            )
        )
        assert (non_null_count, estimate) == (
            exact[0],
            pytest.approx(exact[1], rel=0.05),
        )


def test_approx_amount_quartiles_are_within_one_percent_rank_error(
    spark, awkward_folder
):
    sql = f"SELECT countryname, list(amount) FROM ({AMOUNTS_BY_COUNTRY}) GROUP BY ALL"
    amounts = dict(collect_sorted_rows(run_sql(awkward_folder, sql)))
    report = collect_sorted_rows(approx_amount_quartiles(spark, awkward_folder))
    assert [row[:2] for row in report] == [
        (country, len(values)) for country, values in amounts.items()
    ]
    for country, _, _, *quartiles, _ in report:
        for probability, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert_rank_error(amounts[country], probability, estimate, 0.01)


def test_distinct_estimates_merge_across_partitions_and_handle_empty_input(spark):
    df = spark.range(0, 60_000, numPartitions=40).selectExpr(
        "string(id % 20000) AS word"
    )
    [(_, non_null_count, estimate)] = collect_sorted_rows(
        estimated_distinct_counts(df, ["word"])
    )
    assert non_null_count == 60_000 and abs(estimate - 20_000) < 600
    assert collect_sorted_rows(
        estimated_distinct_counts(df.filter("word = 'none'"), ["word"])
    ) == [("word", 0, 0)]
