"""Test that folder and database stores behave the same. Uses embedded Derby and SQLite, so no server is needed."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tablewright.operators.keys import UniqueKeyError
from tablewright.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, Table, build_schema
from tablewright.sources import Folder, read_table
from tablewright.sources.dialects import get_dialect
from tablewright.sources.store import MissingColumns, TableNotFound
from tablewright.sources.versions import CHANGES, FULL, ConcurrentWrite, Versions
from tests.support import NAN, collect_sorted_rows, write_table

ITEMS = Table(
    "items",
    build_schema(id=LONG, key=TEXT, x=DOUBLE, at=TIMESTAMP, note=TEXT),
    "key",
    True,
    "id",
)


@pytest.fixture(params=["folder", "database", "sqlite"])
def store(request, spark, tmp_path):
    return (
        Folder(spark, str(tmp_path))
        if request.param == "folder"
        else request.getfixturevalue(request.param)
    )


def test_upsert_preserves_values_ids_and_omitted_columns(store, frame):
    timestamp = datetime(2018, 11, 4, 0, 30, 0, 1)
    initial = [
        (5, "a", 0.1 + 0.2, timestamp, "😀" * 20_000),
        (6, "a ", NAN, None, ""),
        (9, "A", None, None, None),
    ]
    store.create(ITEMS)
    store.upsert(ITEMS, frame(ITEMS.schema, initial))
    store.create(ITEMS)
    assert collect_sorted_rows(store.read(ITEMS)) == [
        initial[0],
        (6, "a ", None, None, ""),
        initial[2],
    ]

    batch_df = frame("key string, x double", [("a", None), ("a  ", 2.0)])
    assert store.upsert(ITEMS, batch_df) == 2
    *existing_rows, inserted_row = rows_after_upsert = collect_sorted_rows(
        store.read(ITEMS)
    )
    assert existing_rows == [
        (5, "a", None, timestamp, initial[0][4]),
        (6, "a ", None, None, ""),
        initial[2],
    ]
    assert inserted_row[0] > 9 and inserted_row[1:] == ("a  ", 2.0, None, None)

    store.upsert(ITEMS, batch_df)
    assert collect_sorted_rows(store.read(ITEMS)) == rows_after_upsert
    assert store.read_as_stored(ITEMS.name).columns == ITEMS.columns


def test_failed_upsert_leaves_table_unchanged(store, frame):
    store.create(ITEMS)
    batch_df = frame("key string, x double", [("a", 1.0), ("b", 2.0)])
    failing_df = batch_df.withColumn(
        "x", F.when(F.col("key") == "a", 1.0).otherwise(F.raise_error("lost"))
    )
    with pytest.raises(UniqueKeyError):
        store.upsert(ITEMS, batch_df.union(batch_df))
    with pytest.raises(Exception, match="lost"):
        store.upsert(ITEMS, failing_df)
    assert store.read(ITEMS).isEmpty()
    assert store.upsert(ITEMS, batch_df) == store.read(ITEMS).count() == 2


def test_upsert_evaluates_input_once_for_validation_and_write(store, spark):
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda value: udf_calls.add(1) or str(value))
    store.create(ITEMS)
    assert (
        store.upsert(ITEMS, spark.range(5).select(counting_udf("id").alias("key")))
        == udf_calls.value
        == 5
    )


def test_read_rejects_table_with_missing_columns(spark, database, tmp_path):
    incomplete_table = Table(ITEMS.name, build_schema(id=LONG, key=TEXT, x=DOUBLE))
    write_table(tmp_path, incomplete_table, [{"id": 1, "key": "a"}])
    database.create(incomplete_table)
    for source in (Folder(spark, str(tmp_path)), database):
        with pytest.raises(MissingColumns, match="items lacks the columns: at, note"):
            source.read(ITEMS)


def test_read_rejects_file_with_missing_column_among_valid_files(spark, tmp_path):
    store = Folder(spark, str(tmp_path))
    table_dir = tmp_path / "items.parquet"
    write_table(table_dir, ITEMS, [{"id": 1}], name="a")
    assert collect_sorted_rows(store.read(ITEMS)) == [(1, None, None, None, None)]
    for column in ITEMS.columns:
        remaining_fields = {
            field.name: field.dataType for field in ITEMS.schema if field.name != column
        }
        write_table(table_dir, Table("b", build_schema(**remaining_fields)), [{}])
        with pytest.raises(
            MissingColumns, match=f"b.parquet of items lacks the column {column}"
        ):
            store.read(ITEMS)


def test_upsert_rejects_id_used_by_another_row(store, frame):
    store.create(ITEMS)
    store.upsert(ITEMS, frame("id long, key string", [(1, "a")]))
    with pytest.raises(Exception, match="repeated|duplicate key"):
        store.upsert(ITEMS, frame("id long, key string", [(1, "b")]))
    assert collect_sorted_rows(store.read(ITEMS).select("id", "key")) == [(1, "a")]


def test_drop_removes_table_and_recreated_table_is_empty(store, frame):
    store.create(ITEMS)
    store.upsert(ITEMS, frame("key string", [("a",)]))
    store.drop(ITEMS.name)
    assert not store.exists(ITEMS.name)
    for operation in (lambda: store.read(ITEMS), lambda: store.drop(ITEMS.name)):
        with pytest.raises(TableNotFound):
            operation()
    store.create(ITEMS)
    assert store.read(ITEMS).isEmpty()


def test_upsert_deduplicates_rows_staged_twice_by_task_retry(
    database, frame, monkeypatch
):
    original_append = database.append
    monkeypatch.setattr(
        database, "append", lambda table, df: original_append(table, df.union(df))
    )
    database.create(ITEMS)
    for _ in range(2):
        database.upsert(
            ITEMS, frame("key string, note string", [("a", "x"), ("a ", None)])
        )
    assert collect_sorted_rows(database.read(ITEMS).select("key", "note")) == [
        ("a", "x"),
        ("a ", None),
    ]


def test_scratch_copy_does_not_modify_original(spark, frame, tmp_path):
    write_table(tmp_path, ITEMS, [{"id": 1, "key": "a"}])
    scratch_store = Folder.scratch(spark, copy_of=str(tmp_path))
    scratch_store.upsert(ITEMS, frame("key string", [("b",)]))
    assert scratch_store.read(ITEMS).count() == 2
    scratch_store.drop(ITEMS.name)
    assert not scratch_store.exists(ITEMS.name)
    assert [path.name for path in tmp_path.iterdir()] == ["items.parquet"]


def test_concurrent_writer_that_commits_last_fails(spark, tmp_path):
    version_log = Versions(spark, str(tmp_path))
    with pytest.raises(ConcurrentWrite), version_log.writing():
        version_log.publish(None)
    assert len(list(version_log.newest_first())) == 1


def test_only_versions_before_latest_full_snapshot_are_superseded(spark, tmp_path):
    version_log = Versions(spark, str(tmp_path))
    version_log.publish(None, CHANGES)
    assert version_log.superseded() == []
    for kind in (FULL, FULL, CHANGES):
        version_log.publish(None, kind)
    assert (
        version_log.superseded()
        == [version.path for version in version_log.newest_first()][2:]
    )


def test_database_read_partitions_evenly_with_skewed_ids(database, frame):
    table = Table("numbers", build_schema(id=LONG))
    ids = [
        (-(2**63),),
        (2**63 - 1,),
        (None,),
        *((2**40 + offset,) for offset in range(800)),
    ]
    database.create(table)
    database.append(table, frame(table.schema, ids))
    result_df = database.read(table)
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        frame(table.schema, ids)
    )
    assert max(partition_sizes) <= 2 * len(ids) / database.connections


@pytest.mark.parametrize(
    ("kind", "keys"),
    [
        (INT, [*range(-400, 400)]),
        (TEXT, ["", "a", "a ", *(f"O'{i} é" for i in range(800))]),
    ],
)
def test_database_read_partitions_evenly_by_int_or_text_key(
    database, frame, kind, keys
):
    table = Table("keyed", build_schema(flag=INT, key=kind), key="key")
    input_df = frame(table.schema, [(0, key) for key in [None, *keys]])
    database.create(table if kind == TEXT else replace(table, key=None))
    database.append(table, input_df)
    result_df = database.read(table)
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)
    assert max(partition_sizes) <= 2 * len(keys) / database.connections


def test_postgres_on_conflict_upsert_runs_on_sqlite():
    table = replace(ITEMS, generated_id=None)
    dialect = get_dialect("jdbc:postgresql:")
    with closing(sqlite3.connect(":memory:")) as connection:
        for statement in (
            *dialect.create_statements(table),
            *dialect.create_statements(table.named("staged")),
        ):
            connection.execute(statement)
        connection.execute(
            "INSERT INTO items (key, x, note) VALUES ('a', 1, 'kept'), ('b', 2, 'kept')"
        )
        connection.execute("INSERT INTO staged (key, x) VALUES ('a', NULL), ('a ', 3)")
        for statement in dialect.upsert_statements(table, "staged", ["key", "x"]):
            connection.execute(statement)
        rows = connection.execute(
            "SELECT key, x, note FROM items ORDER BY key"
        ).fetchall()
    assert rows == [("a", None, "kept"), ("a ", 3.0, None), ("b", 2.0, "kept")]
