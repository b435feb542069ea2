"""Tests that resolving each distinct country name once produces the same records as resolving names per row."""

import json
from unittest.mock import Mock

import pytest

from tablewright.operators import joins
from tablewright.plans.projects.countries import (
    CountryDirectory,
    count_projects_by_country,
)
from tablewright.plans.projects.dataset import project_indicators_load
from tablewright.plans.projects.dataset_sql import PROJECT_DATASET
from tablewright.plans.projects.inputs import ProjectInputs
from tablewright.plans.projects.records import clean_records
from tablewright.schemas import COUNTRY_CODES, LOOKUP_FILES, PROJECTS
from tablewright.sources.lookup_documents import NON_COUNTRIES_FILE, OVERRIDES_FILE
from tests.support import (
    assert_same_rows,
    executed_plan,
    collect_sorted_rows,
    run_sql,
    write_table,
)

# All countries and projects are synthetic test data.
HOT_KEY_NAMES = ["Alba;Alba", "Nowhere", "Midlands", None]
EDGE_CASE_NAMES = [
    "ALBA",
    "alb",
    "Alba ",
    "",
    ";Alba",
    "Old Alba",
    "Brava",
    "Cora;Alba",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("names")
    names_by_code = {"ALB": "Alba", "BRA": "Brava", "COR": "Cora", "MID": "Midlands"}
    names_by_code |= {f"U{i}": f"Unused {i}" for i in range(2000)}
    documents = {
        OVERRIDES_FILE: {"Old Alba": "ALB", "Brava": None},
        NON_COUNTRIES_FILE: {"non_countries": ["Midlands"]},
    }
    names = enumerate(HOT_KEY_NAMES * 2500 + EDGE_CASE_NAMES * 3)
    records = [
        {"row_index": i, "id": f"P{i % 50}" if i % 3 else None, "countryname": name}
        for i, name in names
    ]
    write_table(
        path,
        COUNTRY_CODES,
        ({"code": code, "name": name} for code, name in names_by_code.items()),
    )
    write_table(
        path,
        LOOKUP_FILES,
        (
            {"file_name": name, "body": json.dumps(body)}
            for name, body in documents.items()
        ),
    )
    write_table(path, PROJECTS, records * 2)
    return str(path)


def clean_with_resolved_names(projects_df, countries):
    return clean_records(
        projects_df,
        countries,
        names=countries.resolve_usage(count_projects_by_country(projects_df)),
    )


def test_resolved_names_match_per_row_lookup_for_skewed_null_empty_and_duplicate_rows(
    spark, spark_without_broadcasts, folder
):
    broadcast_inputs, shuffle_inputs = (
        ProjectInputs.at(session, folder)
        for session in (spark, spark_without_broadcasts)
    )
    expected_df = clean_records(
        broadcast_inputs.read(PROJECTS), CountryDirectory.build(broadcast_inputs)
    )
    projects_df = shuffle_inputs.read(PROJECTS)
    countries = CountryDirectory.build(shuffle_inputs)

    codes = dict(collect_sorted_rows(expected_df.select("countryname", "countrycode")))
    assert codes == {
        "Alba": "ALB",
        "ALBA": "ALB",
        "alb": "ALB",
        "Old Alba": "ALB",
        "Cora": "COR",
    }
    assert collect_sorted_rows(
        clean_with_resolved_names(projects_df, countries)
    ) == collect_sorted_rows(expected_df)
    for no_names_df in (
        projects_df.limit(0),
        projects_df.filter("countryname IS NULL"),
    ):
        assert (
            collect_sorted_rows(clean_with_resolved_names(no_names_df, countries)) == []
        )


def test_few_distinct_names_avoid_shuffle_with_large_country_lookup(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    inputs = ProjectInputs.at(session, folder)
    countries = CountryDirectory.build(inputs)
    assert not countries.fits_broadcast
    assert "hashpartitioning" not in executed_plan(
        clean_with_resolved_names(inputs.read(PROJECTS), countries)
    )


def test_load_joins_large_country_lookup_once(
    spark_without_broadcasts, awkward_folder, monkeypatch
):
    join_spy = Mock(wraps=joins._join)
    monkeypatch.setattr(joins, "_join", join_spy)
    loaded_df = project_indicators_load(spark_without_broadcasts, awkward_folder)
    assert_same_rows(
        loaded_df.drop("id").toArrow(), run_sql(awkward_folder, PROJECT_DATASET)
    )
    assert (
        sum("registered" in call.args[1].columns for call in join_spy.call_args_list)
        == 1
    )
