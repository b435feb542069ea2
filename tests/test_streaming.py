"""Test streaming jobs on edge-case data in three micro-batches, with a crash and restart that replays the second."""

from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewright.filesystem import HadoopPath
from tablewright.ml.classifier import Boosting
from tablewright.operators import joins
from tablewright.operators.joins import Lookup
from tablewright.plans.churn.dataset_sql import CUSTOMERS_WITH_ROW_INDEX
from tablewright.plans.churn.model import fit_churn_model, score_customers
from tablewright.plans.projects.dataset_sql import PROJECTS_WITH_ROW_INDEX
from tablewright.plans.projects.inputs import ProjectInputs
from tablewright.schemas import CONTRACTS, PROJECTS, USERS_CHURN
from tablewright.sources import Folder
from tablewright.streaming import churn, churn_sql, projects, projects_sql, sinks
from tablewright.streaming.jobs import read_file_stream
from tablewright.streaming.lookups import BatchLookup
from tablewright.streaming.sinks import AppendTable, LatestTable
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows, run_sql


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_stream(spark, awkward_folder, tmp_path, output):
    def run(table, make_job, session=spark):
        rows = pq.read_table(f"{awkward_folder}/{table.name}.parquet")
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()

        def write_and_process_batches(*batch_ids: int):
            for batch_id in batch_ids:
                pq.write_table(
                    rows.take(list(range(batch_id, rows.num_rows, 3))),
                    landing_dir / f"{batch_id}.parquet",
                )
            job = make_job(
                read_file_stream(session, str(landing_dir), table, files_per_batch=1),
                path=output,
            )
            job.catch_up()
            return job

        write_and_process_batches(0, 1)
        # Simulate a crash after the second batch is written but before it is committed to the checkpoint.
        for commit_file in Path(output, "progress", "commits").glob("*1*"):
            commit_file.unlink()
        return write_and_process_batches(2).result()

    return run


def test_churn_upsert(run_stream, spark_without_broadcasts, awkward_folder, output):
    session = spark_without_broadcasts
    result_df = run_stream(
        CONTRACTS,
        partial(churn.upsert_churn_dataset, source=Folder(session, awkward_folder)),
        session,
    )
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_folder, CUSTOMERS_WITH_ROW_INDEX)
    )
    rejected_df = AppendTable(session, f"{output}/rejected").read().select("row_index")
    null_key_rows = run_sql(
        awkward_folder, "SELECT row_index FROM contracts WHERE customer_id IS NULL"
    )
    assert_same_rows(rejected_df.toArrow(), null_key_rows)


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_project_upsert(request, run_stream, session, awkward_folder, output):
    spark = request.getfixturevalue(session)
    inputs = ProjectInputs.at(spark, awkward_folder)
    result_df = run_stream(
        PROJECTS, partial(projects.upsert_project_dataset, inputs=inputs), spark
    )
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_folder, PROJECTS_WITH_ROW_INDEX)
    )
    rejected_df = AppendTable(spark, f"{output}/rejected").read()
    assert_same_rows(
        rejected_df.toArrow(),
        run_sql(awkward_folder, "SELECT * FROM projects WHERE id IS NULL"),
    )


def test_project_batch_is_not_rescanned_for_join_keys(
    run_stream, spark_without_broadcasts, awkward_folder, monkeypatch
):
    plans = []
    original_part_for = BatchLookup.part_for
    original_rows_per_key = joins.rows_per_key

    def spy_part_for(lookup, batch_df):
        plans.append(executed_plan(batch_df))
        return original_part_for(lookup, batch_df)

    def spy_rows_per_key(dfs, keys):
        plans.extend(map(executed_plan, dfs))
        return original_rows_per_key(dfs, keys)

    monkeypatch.setattr(BatchLookup, "part_for", spy_part_for)
    monkeypatch.setattr(joins, "rows_per_key", spy_rows_per_key)
    inputs = ProjectInputs.at(spark_without_broadcasts, awkward_folder)
    run_stream(
        PROJECTS,
        partial(projects.upsert_project_dataset, inputs=inputs),
        spark_without_broadcasts,
    )
    assert plans and not any("InMemoryTableScan" in plan for plan in plans)


def test_contract_cleaning_rules_persist_across_restarts(
    run_stream, spark, awkward_folder, tiny_folder
):
    sources = (Folder(spark, folder) for folder in (awkward_folder, tiny_folder))
    result_df = run_stream(
        CONTRACTS,
        lambda stream_df, path: churn.clean_contracts(stream_df, next(sources), path),
    )
    assert_same_rows(
        result_df.toArrow(), run_sql(awkward_folder, churn_sql.CLEANED_CONTRACTS)
    )


@pytest.mark.parametrize(
    ("table", "make_job", "sql"),
    [
        (USERS_CHURN, churn.track_duplicate_customers, churn_sql.DUPLICATE_GROUPS),
        (USERS_CHURN, churn.track_target_statistics, churn_sql.TARGET_STATISTICS),
        (PROJECTS, projects.track_blank_values, projects_sql.BLANK_PROJECT_VALUES),
    ],
    ids=["duplicates", "categories", "blanks"],
)
def test_running_aggregates(run_stream, awkward_folder, table, make_job, sql):
    assert_same_rows(
        run_stream(table, make_job).toArrow(), run_sql(awkward_folder, sql)
    )


def test_streamed_scores_equal_batch_scores(
    run_stream, spark, awkward_folder, tmp_path
):
    source = Folder(spark, awkward_folder)
    model_path = str(tmp_path / "model")
    fit_churn_model(source, model_path, Boosting(rounds=2, depth=3))
    streamed_rows = collect_sorted_rows(
        run_stream(
            CONTRACTS,
            partial(churn.score_contracts, source=source, model_path=model_path),
        )
    )
    assert [row[:2] for row in streamed_rows] == collect_sorted_rows(
        source.read(CONTRACTS).select("row_index", "customer_id")
    )
    latest_scores = {
        customer_id: score
        for _, customer_id, score, _ in streamed_rows
        if customer_id is not None
    }
    assert latest_scores == dict(
        collect_sorted_rows(
            score_customers(source, model_path).select("customer_id", "score")
        )
    )


def test_compaction_keeps_latest_rows_and_small_batches_avoid_full_rewrites(
    spark, frame, output
):
    table = LatestTable(spark, output, ["key"], "at")
    for sequence in (3, 9, 1, 9, 4, 2):
        table.upsert(
            frame("key string, at int", [(None, sequence), (str(sequence), sequence)])
        )
    assert collect_sorted_rows(table.read()) == [
        *((str(sequence), sequence) for sequence in (1, 2, 3, 4, 9)),
        (None, 9),
    ]
    assert 1 < len(list(Path(output, "rows").glob("*-full-*"))) <= 3


def test_append_raises_on_batch_id_reset_instead_of_skipping_batches(
    spark, frame, output
):
    table = AppendTable(spark, output)
    batch_df = frame("x int", [(1,)])
    for batch_id in (0, 1, 1):
        table.append(batch_df, batch_id)
    assert table.read().count() == 2
    with pytest.raises(RuntimeError, match="progress has been lost"):
        table.append(batch_df, 0)


def test_append_bounds_directory_listings_and_compacts_old_batches(
    spark, output, monkeypatch
):
    listings = []
    original_children = HadoopPath.children
    monkeypatch.setattr(sinks, "MAX_PENDING_BATCHES", 3)
    monkeypatch.setattr(
        HadoopPath,
        "children",
        lambda folder: listings.append(original_children(folder)) or listings[-1],
    )
    table = AppendTable(spark, output)
    for batch_id in (*range(7), 6, *range(7, 11)):
        table.append(
            spark.range(batch_id, batch_id + 1, numPartitions=1).filter(
                "id NOT IN (3, 10)"
            ),
            batch_id,
        )
    assert max(map(len, listings)) <= 4
    assert collect_sorted_rows(table.read()) == list(zip([0, 1, 2, *range(4, 10)]))
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 4


def test_small_batch_reads_only_matching_buckets_of_large_lookup(
    spark_without_broadcasts,
):
    lookup_df = spark_without_broadcasts.range(5_000).selectExpr(
        "nullif(string(id), '0') AS key", "id"
    )
    lookup = BatchLookup.of(Lookup.of(lookup_df, ["key"]))
    batch_df = lookup_df.filter("id IN (0, 77)").select("key")
    scanned_files = {
        file
        for [file] in lookup.part_for(batch_df)
        .selectExpr("input_file_name()")
        .distinct()
        .collect()
    }
    pruned_files = set(lookup.stored.inputFiles()) - scanned_files
    assert len(scanned_files) <= 2 and len(pruned_files) >= 30
    # Deliberately corrupt the pruned buckets so that reading any of them would fail.
    for file in pruned_files:
        Path(file.removeprefix("file://")).write_text("not Parquet")
    assert collect_sorted_rows(lookup.for_batch(batch_df).attach(batch_df)) == [
        ("77", 77),
        (None, 0),
    ]
    assert collect_sorted_rows(lookup.for_batch(batch_df.limit(0)).table) == []


def test_stream_reads_batch_once_and_rejects_file_with_missing_column(
    spark, awkward_folder, tmp_path, output
):
    rows = pq.read_table(f"{awkward_folder}/contracts.parquet")
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    pq.write_table(rows, landing_dir / "whole.parquet")
    stream_df = read_file_stream(spark, str(landing_dir), CONTRACTS)
    job = churn.upsert_churn_dataset(stream_df, Folder(spark, awkward_folder), output)
    query = job.start()
    query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress) == rows.num_rows
    )

    rows_before_failure = collect_sorted_rows(job.result())
    for column in ("end_date", "row_index"):
        pq.write_table(rows.drop_columns(column), landing_dir / "narrow.parquet")
        with pytest.raises(
            Exception, match=f"narrow.parquet of contracts lacks the column {column}"
        ):
            job.catch_up()
    assert collect_sorted_rows(job.result()) == rows_before_failure
