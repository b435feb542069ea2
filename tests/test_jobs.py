"""Tests for operational job behavior: resuming, retries, logging, input validation and alternative data stores."""

import json
import logging
import os
import shutil
import subprocess
import sys
import uuid
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from tablewright.cli import main
from tablewright.plans.churn.dataset import load_churn_dataset
from tablewright.plans.churn.dataset_sql import CHURN_DATASET, STORED_AFTER_LOAD
from tablewright.plans.churn.extracts import schema_driven_join
from tablewright.plans.churn.extracts_sql import REJECTED_CUSTOMER_ROWS
from tablewright.plans.projects import dataset as project_dataset
from tablewright.plans.projects.dataset_sql import PROJECT_DATASET
from tablewright.plans.projects.indicators import build_country_series, read_population
from tablewright.plans.projects.indicators_sql import POPULATION_BY_SOURCE_ROW
from tablewright.plans.projects.inputs import ProjectInputs, build_mapped_sources
from tablewright.runtime import get_shared_folder
from tablewright.schemas import (
    CLEAN_USERS_CHURN,
    CUSTOMER_SOURCES,
    INDICATOR_KEYS,
    LONG,
    POPULATION_SLICES,
    PROJECT_INDICATORS,
    SINGLE_INDICATORS,
    TEXT,
    USERS_CHURN,
    Table,
    build_schema,
)
from tablewright.sources import Folder, read_table
from tablewright.sources.store import MissingColumns
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, write_table


@pytest.fixture(autouse=True)
def job_log(caplog):
    caplog.set_level(logging.INFO, "tablewright")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Folder(spark, str(tmp_path / "warehouse"))


@pytest.mark.parametrize("column", ["end_date", "row_index"])
def test_missing_source_column_raises_and_leaves_target_unchanged(
    spark, awkward_folder, tmp_path, column
):
    source_dir = shutil.copytree(awkward_folder, tmp_path / "source")
    pq.write_table(
        pq.read_table(source_dir / "contracts.parquet").drop_columns(column),
        source_dir / "contracts.parquet",
    )
    store = Folder(spark, str(source_dir))
    rows_before = collect_sorted_rows(store.read(USERS_CHURN))
    with pytest.raises(MissingColumns, match=f"contracts lacks the columns: {column}"):
        load_churn_dataset(store, store)
    assert collect_sorted_rows(store.read(USERS_CHURN)) == rows_before


def test_loads_projects_with_mapped_table_and_column_names(
    spark, awkward_folder, warehouse, tmp_path
):
    column_mapping = {
        "row_index": "index",
        **{name: name.replace("_", " ").title() for name in INDICATOR_KEYS},
    }
    series_query_template = (
        "SELECT * EXCLUDE (series) FROM country_indicators WHERE series = '{}'"
    )
    queries = {
        table.name: series_query_template.format(table.name)
        for table in SINGLE_INDICATORS
    }
    queries[POPULATION_SLICES[0].name] = f"FROM {POPULATION_SLICES[0].name}"
    for name, sql in queries.items():
        pandas_df = (
            run_sql(awkward_folder, sql)
            .to_pandas()
            .rename(columns=lambda column: column_mapping.get(column, column[1:]))
        )
        pandas_df = pandas_df[pandas_df.columns[::-1]].assign(**{"1959": 1.0})
        if name == POPULATION_SLICES[0].name:
            pandas_df.set_index("index").to_json(
                tmp_path / f"own {name}.json", orient="columns"
            )
        else:
            pandas_df.to_parquet(tmp_path / f"own {name}.parquet")
    common_config = {
        "location": str(tmp_path),
        "columns": column_mapping,
        "years": "{year}",
    }
    source_configs = {
        name: {"table": f"own {name}", **common_config} for name in queries
    }
    (tmp_path / "sources.json").write_text(json.dumps(source_configs))
    ignore_mapped_sources = shutil.ignore_patterns(
        "country_indicators*", f"{POPULATION_SLICES[0].name}*"
    )
    unmapped_store = Folder(
        spark,
        str(
            shutil.copytree(
                awkward_folder, tmp_path / "rest", ignore=ignore_mapped_sources
            )
        ),
    )

    mapped_inputs = ProjectInputs(
        unmapped_store, build_mapped_sources(spark, source_configs)
    )
    default_inputs = ProjectInputs.at(spark, awkward_folder)
    assert collect_sorted_rows(
        build_country_series(mapped_inputs)
    ) == collect_sorted_rows(build_country_series(default_inputs))
    main(
        [
            "load-projects",
            unmapped_store.root,
            warehouse.root,
            f"--sources={tmp_path}/sources.json",
            "--retry-delay=0",
        ]
    )
    source_configs["rural"]["columns"] = column_mapping | {"country_code": "ISO"}
    with pytest.raises(MissingColumns, match="own rural lacks the columns: ISO"):
        project_dataset.load_project_indicators(
            ProjectInputs(unmapped_store, build_mapped_sources(spark, source_configs)),
            warehouse,
        )
    assert_same_rows(
        warehouse.read(PROJECT_INDICATORS).drop("id").toArrow(),
        run_sql(awkward_folder, PROJECT_DATASET),
    )


def test_reads_population_slices_from_json_database_and_parquet(
    spark, awkward_folder, database, tmp_path
):
    json_table, database_table, _ = POPULATION_SLICES
    run_sql(awkward_folder, f"FROM {json_table.name}").to_pandas().to_json(
        tmp_path / f"{json_table.name}.json", orient="records"
    )
    database.create(database_table)
    database.append(database_table, read_table(spark, awkward_folder, database_table))
    population_df = read_population(spark, str(tmp_path), database.url, awkward_folder)
    assert_same_rows(
        population_df.toArrow(), run_sql(awkward_folder, POPULATION_BY_SOURCE_ROW)
    )


def test_schema_driven_join_includes_new_source_columns(spark, tmp_path, caplog):
    for source in CUSTOMER_SOURCES:
        column = f"new_in_{source.name}"
        table = Table(
            source.name,
            build_schema(row_index=LONG, customer_id=TEXT, **{column: TEXT}),
        )
        write_table(
            tmp_path, table, [{"row_index": 1, "customer_id": "a", column: source.name}]
        )
    assert collect_sorted_rows(schema_driven_join(spark, str(tmp_path))) == [
        ("a", "contracts", "internet", "personal", "phone")
    ]
    assert "contracts.new_in_contracts,internet.new_in_internet," in caplog.text


def test_cli_commands_run_end_to_end(spark, tiny_folder, warehouse, tmp_path):
    model_path, pipeline_scores_path, standalone_scores_path, report_path = (
        str(tmp_path / name) for name in ("model", "first", "second", "report")
    )
    fast_training_args = [
        "--rounds",
        "2",
        "--depth",
        "2",
        "--run-folder",
        str(tmp_path),
    ]
    main(
        [
            "sources-to-scores",
            tiny_folder,
            warehouse.root,
            model_path,
            pipeline_scores_path,
            *fast_training_args,
        ]
    )
    main(["score", tiny_folder, model_path, standalone_scores_path])
    main(["profile-churn", warehouse.root, report_path])

    assert (
        spark.read.parquet(pipeline_scores_path).count()
        == warehouse.read(CLEAN_USERS_CHURN).count()
    )
    assert (
        spark.read.parquet(standalone_scores_path).count()
        == warehouse.read(USERS_CHURN).count()
    )
    report_names = {path.name for path in (tmp_path / "report").iterdir()}
    assert report_names == {
        "roles",
        "numeric_summaries",
        "date_summaries",
        "histograms",
        "value_counts",
    }
    main(["drop-table", warehouse.root, USERS_CHURN.name])
    assert not warehouse.exists(USERS_CHURN.name)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
