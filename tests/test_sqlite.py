"""Tests for SQLite-specific behavior. Behavior common to all stores is covered by the shared store tests."""

import math
import sqlite3
from contextlib import closing
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tablewright.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, Table, build_schema
from tablewright.sources.store import MissingColumns, TableNotFound
from tests.support import collect_sorted_rows

VALUES = Table(
    "values", build_schema(id=LONG, small=INT, x=DOUBLE, at=TIMESTAMP, key=TEXT), "key"
)
NOTES = Table("notes", build_schema(id=LONG, key=TEXT), "key", True, "id")


def test_extreme_values_round_trip_exactly(spark, sqlite):
    # The edge-case strings are synthetic test data.
    rows = [
        (-(2**63), -(2**31), -0.0, datetime(1, 1, 1), ""),
        (2**63 - 1, None, 5e-324, datetime(9999, 12, 31, 23, 59, 59, 999999), "a\0b"),
        (2**53 + 1, 0, math.inf, datetime(2018, 11, 4, 0, 30), "007"),
        (None, None, None, None, None),
    ]
    iso_timestamp_rows = [
        (*row[:3], row[3] and row[3].isoformat(), row[4]) for row in rows
    ]
    sqlite.create(VALUES)
    input_df = spark.createDataFrame(
        iso_timestamp_rows, "id long, small int, x double, at string, key string"
    )
    sqlite.append(VALUES, input_df.coalesce(1))
    assert sqlite.read_as_stored(VALUES.name).schema == VALUES.schema
    actual = [tuple(row.values()) for row in sqlite.read(VALUES).toArrow().to_pylist()]
    assert sorted(map(repr, actual)) == sorted(map(repr, rows))


@pytest.mark.parametrize(
    "columns",
    ["(id INTEGER PRIMARY KEY, key TEXT)", "(id, key TEXT PRIMARY KEY) WITHOUT ROWID"],
)
def test_read_partitions_are_balanced_with_skewed_ids(sqlite, frame, columns):
    ids = [-(2**63), 2**63 - 1, *(2**60 + offset for offset in range(800))]
    input_df = frame(NOTES.schema, [(row_id, str(row_id)) for row_id in ids])
    sqlite.execute(f"CREATE TABLE notes {columns}")
    sqlite.append(NOTES, input_df)
    result_df = sqlite.read(NOTES)
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert collect_sorted_rows(result_df) == collect_sorted_rows(input_df)
    assert max(partition_sizes) <= 2 * len(ids) / sqlite.connections


def test_reads_views_and_computed_columns_from_external_database(sqlite):
    with closing(sqlite3.connect(sqlite.path)) as connection:
        connection.executescript(
            "CREATE TABLE sales (id INTEGER, name VARCHAR(9), price NUMERIC);"
            "INSERT INTO sales VALUES (1, 'a', 2), (2, 'b', 2.5), (3, NULL, NULL);"
            "CREATE VIEW names AS SELECT name FROM sales"
        )
    assert collect_sorted_rows(
        sqlite.query("SELECT id, price * 3 AS due FROM sales", "id")
    ) == [(1, 6.0), (2, 7.5), (3, None)]
    assert sorted(map(repr, collect_sorted_rows(sqlite.read_as_stored("names")))) == [
        "('a',)",
        "('b',)",
        "(None,)",
    ]


def test_table_is_not_auto_broadcast(spark, sqlite, capsys):
    sqlite.create(NOTES)
    spark.range(10**9).join(sqlite.read(NOTES), "id").explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_read_raises_on_missing_file_or_columns(sqlite):
    with pytest.raises(TableNotFound):
        sqlite.read(VALUES)
    assert not sqlite.path.exists()
    sqlite.create(NOTES.named(VALUES.name))
    with pytest.raises(MissingColumns, match="values lacks the columns: small, x, at"):
        sqlite.read(VALUES)


def test_upsert_deduplicates_staged_rows_and_assigns_positive_ids(
    sqlite, frame, monkeypatch
):
    sqlite.create(NOTES)
    original_append = sqlite.append
    original_append(NOTES, frame(NOTES.schema, [(-7, "a")]))
    monkeypatch.setattr(
        sqlite, "append", lambda table, df: original_append(table, df.union(df))
    )
    sqlite.upsert(NOTES, frame("key string", [("a ",)]))
    assert collect_sorted_rows(sqlite.read(NOTES)) == [(-7, "a"), (1, "a ")]


@pytest.mark.parametrize(
    "table", [NOTES, Table(NOTES.name, NOTES.schema)], ids=["unique key", "no key"]
)
def test_append_is_idempotent_when_tasks_retry_after_commit(
    sqlite, frame, monkeypatch, table
):
    df = frame(table.schema, [(i, str(i)) for i in range(20)])
    original_save = DataFrameWriter.save
    monkeypatch.setattr(
        DataFrameWriter,
        "save",
        lambda writer: [original_save(writer) for _ in range(2)],
    )
    sqlite.create(table)
    for predicate in ("id < 10", "id >= 10"):
        sqlite.append(table, df.filter(predicate))
    assert collect_sorted_rows(sqlite.read(table)) == collect_sorted_rows(df)
    with closing(sqlite3.connect(sqlite.path)) as connection:
        table_names = connection.execute(
            "SELECT DISTINCT tbl_name FROM sqlite_master WHERE name NOT LIKE 'sqlite%'"
        )
        assert table_names.fetchall() == [(table.name,)]
