"""Tests that existing folder paths are read literally, even when they contain glob metacharacters."""

import pytest

from tablewright.schemas import LONG, TEXT, Table, build_schema
from tablewright.sources import Folder
from tablewright.sources.json_documents import MalformedDocument, read_json_table
from tests.support import collect_sorted_rows, write_table

PLACES = Table("places", build_schema(row_index=LONG, name=TEXT))


def deliver_json(folder, name):
    (folder / "places.json").mkdir(parents=True)
    (folder / "places.json" / "part.json").write_text(
        f'[{{"row_index": 1, "name": "{name}"}}]'
    )


def deliver_parquet(folder, name):
    write_table(
        folder / "places.parquet", PLACES, [{"row_index": 1, "name": name}], "part"
    )


@pytest.mark.parametrize("deliver", [deliver_json, deliver_parquet])
@pytest.mark.parametrize(
    "name", ["set[1]", "set{1}", "set?", "set*", "set\\1", "set ["]
)
def test_existing_folder_name_is_not_expanded_as_glob(spark, tmp_path, deliver, name):
    deliver(tmp_path / name, "own")
    deliver(tmp_path / "set1", "other")
    store = Folder(spark, str(tmp_path / name))
    assert collect_sorted_rows(store.read(PLACES)) == [(1, "own")]
    assert collect_sorted_rows(store.read_as_stored(PLACES.name)) == [(1, "own")]


def test_upsert_round_trips_with_glob_characters_in_path(spark, frame, tmp_path):
    table = Table(
        "places", PLACES.schema, key="name", unique=True, generated_id="row_index"
    )
    store = Folder(spark, str(tmp_path / "set[1]"))
    store.create(table)
    store.upsert(table, frame(table.schema, [(7, "own")]))
    assert collect_sorted_rows(store.read(table)) == [(7, "own")]


def test_empty_document_error_includes_filename_with_glob_characters_in_path(
    spark, tmp_path
):
    deliver_json(tmp_path / "set[1]", "own")
    (tmp_path / "set[1]" / "places.json" / "empty.json").touch()
    with pytest.raises(MalformedDocument, match=r"empty\.json"):
        Folder(spark, str(tmp_path / "set[1]")).read(PLACES)


def test_nonexistent_path_is_expanded_as_glob(spark, tmp_path):
    deliver_json(tmp_path / "set1", "first")
    deliver_json(tmp_path / "set2", "second")
    assert collect_sorted_rows(
        read_json_table(spark, str(tmp_path / "set[12]"), PLACES.schema)
    ) == [(1, "first"), (1, "second")]
