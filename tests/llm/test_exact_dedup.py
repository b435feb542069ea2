from collections import defaultdict

from pyspark.sql import functions as F

from tablewright.llm import exact_dedup
from tablewright.llm.exact_dedup import drop_exact_duplicates, find_exact_copies
from tests.llm.documents import (
    COLLIDING_COLUMN_NAMES,
    edge_case_texts,
    sort_rows,
    generate_text,
)
from tests.support import collect_sorted_rows


def brute_force_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0), reverse=True
    ):
        ids_by_text[text or ""].append(doc_id)
    return sort_rows(
        (member_id, ids[0], len(ids), rank == 0)
        for ids in ids_by_text.values()
        for rank, member_id in enumerate(ids)
    )


def test_distinguishes_texts_at_each_refinement_level(documents):
    prefix = generate_text(0, 200)
    texts = [
        prefix + "a",
        prefix + "b",
        prefix + "a",
        "x" + prefix,
        prefix,
        prefix.upper(),
        prefix + " ",
        "é",
        "e\u0301",
        "é",
    ]
    assert collect_sorted_rows(
        find_exact_copies(documents(texts))
    ) == brute_force_duplicates(list(enumerate(texts)))


def test_only_candidate_duplicates_are_fully_hashed(documents, monkeypatch):
    hashed_dfs = []
    original_settle = exact_dedup._settle
    monkeypatch.setattr(
        exact_dedup,
        "_settle",
        lambda docs, carried: hashed_dfs.append(docs) or original_settle(docs, carried),
    )
    find_exact_copies(
        documents(["own length", "left", "lift", "head 1", "head 2"]), prefix_bytes=4
    )
    assert collect_sorted_rows(hashed_dfs[0].select("text")) == [
        ("head 1",),
        ("head 2",),
    ]


def test_edge_case_rows(awkward):
    assert collect_sorted_rows(find_exact_copies(awkward)) == brute_force_duplicates(
        edge_case_texts()
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(awkward):
    deduped_df = drop_exact_duplicates(awkward)
    assert deduped_df.columns == awkward.columns
    expected = [
        (row[0], None, *COLLIDING_COLUMN_NAMES[1:])
        for row in brute_force_duplicates(edge_case_texts())
        if row[3]
    ]
    assert collect_sorted_rows(deduped_df.drop("text")) == expected


def test_carry_expressions_are_included_in_output(documents):
    result_df = find_exact_copies(
        documents(["a", "a", "bc"]), carry={"upper": F.upper("text")}
    )
    assert collect_sorted_rows(result_df.select("doc_id", "upper")) == [
        (0, "A"),
        (1, "A"),
        (2, "BC"),
    ]


def test_empty_input(no_documents):
    assert (
        collect_sorted_rows(find_exact_copies(no_documents))
        == collect_sorted_rows(drop_exact_duplicates(no_documents))
        == []
    )
