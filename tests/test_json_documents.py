"""Tests for reading JSON tables and lookup documents. The malformed documents are synthetic."""

import logging

import pytest

from tablewright.schemas import DOUBLE, LONG, LOOKUP_FILES, TEXT, Table, build_schema
from tablewright.sources import Folder, read_table
from tablewright.sources.json_documents import read_json_table
from tablewright.sources.lookup_documents import (
    NON_COUNTRIES_FILE,
    OVERRIDES_FILE,
    parse_lookup_entries,
    read_lookup_folder,
    report_unusable_documents,
)
from tablewright.sources.store import MissingColumns
from tests.support import collect_sorted_rows

PLACES = Table(
    "places", build_schema(row_index=LONG, name=TEXT, y1960=DOUBLE, y1961=DOUBLE)
)


def test_reads_record_and_column_layouts_with_sparse_or_reordered_columns(
    spark, tmp_path
):
    documents = {
        "a": '\ufeff [\n{"row_index": 1, "name": "\\"É\\u00f1\\n", "y1960": 5, "extra": []},\n{"row_index": 2}\n]',
        "b": '{\n"y1960": {"4": null, "9999999999": 1e-7},\n"name": {"9999999999": "", "3": "x"}}\n',
        "c": "[]",
        "d": "{}",
        "e": '{"y1961": {}}',
    }
    (tmp_path / "places.json").mkdir()
    for name, body in documents.items():
        (tmp_path / "places.json" / name).write_text(body, encoding="utf-8")
    assert collect_sorted_rows(read_table(spark, str(tmp_path), PLACES)) == [
        (1, '"Éñ\n', 5.0, None),
        (2, None, None, None),
        (3, "x", None, None),
        (4, None, None, None),
        (9_999_999_999, "", 1e-7, None),
    ]


@pytest.mark.parametrize(
    "body",
    [
        "",
        " ",
        "null",
        "text",
        "[{}",
        "[{}] []",
        "[null]",
        '[{"row_index": 2}], "x": [{"row_index": 3}]',
        '[{"row_index": 2}]], [[{"row_index": 3}]',
        '[{"y1960": "many"}]',
        '{"y1960": [1]}',
        '{"y1960": {"first": 1}}',
        '{"error": "rate limited"}',
        '{"data": [{"row_index": 2}]}',
        '{"Country Name": {"0": "A"}, "1960": {"0": 5.0}}',
        '[{"Country Name": "A", "1960": 5.0}]',
    ],
)
def test_malformed_table_document_raises_with_filename(spark, tmp_path, body):
    (tmp_path / "sound.json").write_text("[]")
    (tmp_path / "broken.json").write_text(body)
    with pytest.raises(Exception, match=r"malformed JSON document: \S*broken\.json"):
        read_json_table(spark, str(tmp_path), PLACES.schema).count()


def test_raises_when_column_is_missing_from_all_documents(spark, tmp_path):
    (tmp_path / "places.json").write_text(
        '[{"row_index": 1, "name": "a", "y1960": null}]'
    )
    with pytest.raises(MissingColumns, match="places lacks the columns: y1961"):
        read_table(spark, str(tmp_path), PLACES)


@pytest.mark.parametrize(
    "body",
    [
        '[{"row_index": 1, "code": "007", "n": 2, "x": 1}, {"row_index": 2, "code": null, "x": 0.5}]',
        '{"code": {"1": "007", "2": null}, "n": {"1": 2}, "x": {"1": 1, "2": 0.5}}',
    ],
)
def test_read_as_stored_infers_schema(spark, tmp_path, body):
    (tmp_path / "things.json").write_text(body)
    df = Folder(spark, str(tmp_path)).read_as_stored("things")
    assert df.dtypes == [
        ("row_index", "bigint"),
        ("code", "string"),
        ("n", "bigint"),
        ("x", "double"),
    ]
    assert collect_sorted_rows(df) == [(1, "007", 2, 1.0), (2, None, None, 0.5)]


def test_reads_lookup_documents_from_files(spark, tmp_path):
    (tmp_path / OVERRIDES_FILE).write_text(
        '{"a": "A",\n"b": "", "a": null, "\\u00f1": "N"}'
    )
    (tmp_path / NON_COUNTRIES_FILE).write_text(
        '{"revision": 3, "non_countries": ["a", null, "a"]}'
    )
    documents_df = read_lookup_folder(spark, str(tmp_path))
    assert report_unusable_documents(documents_df) == {}
    assert collect_sorted_rows(parse_lookup_entries(documents_df)) == [
        (OVERRIDES_FILE, "a", None),
        (OVERRIDES_FILE, "b", ""),
        (OVERRIDES_FILE, "ñ", "N"),
        (NON_COUNTRIES_FILE, "a", None),
    ]


@pytest.mark.parametrize(
    "body",
    [
        '{"a": "A", "b"',
        '{"a": "A"} x',
        '{"a": "A"}} x',
        "{'a': 'A'}",
        '[{"a": "A"}]',
        "",
    ],
)
def test_malformed_lookup_document_is_reported_and_yields_no_entries(
    frame, caplog, body
):
    documents_df = frame(LOOKUP_FILES.schema, [(OVERRIDES_FILE, body)])
    with caplog.at_level(logging.WARNING, "tablewright"):
        assert report_unusable_documents(documents_df) == {
            OVERRIDES_FILE: "malformed",
            NON_COUNTRIES_FILE: "absent",
        }
    assert f"{OVERRIDES_FILE} is malformed" in caplog.text
    assert parse_lookup_entries(documents_df).isEmpty()


def test_misplaced_brace_invalidates_entire_lookup_document(frame):
    rows = [
        (OVERRIDES_FILE, '{"A": "AAA"}, "B": "BBB"'),
        (NON_COUNTRIES_FILE, '{"non_countries": ["A"]}, "more": ["B"]'),
    ]
    documents_df = frame(LOOKUP_FILES.schema, rows)
    assert report_unusable_documents(documents_df) == {
        OVERRIDES_FILE: "malformed",
        NON_COUNTRIES_FILE: "malformed",
    }
    assert parse_lookup_entries(documents_df).isEmpty()
