import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.brute_force import (
    by_plain_patterns,
    near_duplicate_groups,
    packed_token_ids,
    sequence_lengths,
)
from tests.support import collect_sorted_rows, run_sql


def read_stage_outputs(spark, corpus_dir: str, output_dir) -> list:
    corpus_pipeline.run(spark, corpus_dir, str(output_dir))
    return [pq.read_table(output_dir / name) for name, _ in corpus_pipeline.STAGES]


def test_each_stage_transforms_previous_stage_output(spark, sample_folder, tmp_path):
    # Add synthetic near-duplicates, since the sample may not contain any within the similarity threshold.
    near_duplicates_sql = "SELECT * REPLACE (-1 - doc_id AS doc_id, replace(text, ' ', chr(9)) AS text) FROM documents LIMIT 50"
    source = run_sql(sample_folder, f"FROM documents UNION ALL ({near_duplicates_sql})")
    pq.write_table(source, tmp_path / "documents.parquet")
    pq.write_table(run_sql(sample_folder, "FROM labels"), tmp_path / "labels.parquet")
    *tables, packed = read_stage_outputs(spark, str(tmp_path), tmp_path / "output")
    assert all(table.schema.types == source.schema.types for table in tables)
    non_toxic, exact_deduped, near_deduped, redacted = (
        dict(collect_sorted_rows(table.select(["doc_id", "text"]))) for table in tables
    )

    labels = collect_sorted_rows(
        run_sql(sample_folder, "SELECT doc_id, toxic FROM labels")
    )
    retained_by_label = {
        label: [doc_id in non_toxic for doc_id, toxic in labels if toxic == label]
        for label in (0, 1)
    }
    assert sum(retained_by_label[0]) >= 0.98 * len(retained_by_label[0]) and sum(
        retained_by_label[1]
    ) <= 0.15 * len(retained_by_label[1])
    assert set(exact_deduped) == set(
        {text: doc_id for doc_id, text in non_toxic.items()}.values()
    )
    assert set(near_deduped) == {
        root for *_, root in near_duplicate_groups(list(exact_deduped.items()))
    }
    assert len(non_toxic) > len(exact_deduped) > len(near_deduped) and set(
        collect_sorted_rows(tables[2])
    ) < set(collect_sorted_rows(source))

    assert redacted.keys() == near_deduped.keys() and redacted != near_deduped
    assert not any(map(by_plain_patterns, redacted.values()))
    assert all(
        len(text) == n_chars
        for text, n_chars in collect_sorted_rows(tables[3].select(["text", "n_chars"]))
    )
    token_ids = dict.fromkeys(redacted, b"")
    for doc_id, _, chunk in collect_sorted_rows(
        packed.select(["doc_id", "start", "ids"])
    ):
        token_ids[doc_id] += chunk
    assert token_ids == {
        doc_id: packed_token_ids(text) + b"\2\0\0\0"
        for doc_id, text in redacted.items()
    }
    assert max(sequence_lengths(packed)) == 4096


@pytest.mark.parametrize(
    ("docs", "sizes"), [("awkward", [14, 9, 8, 8]), ("no_documents", [0, 0, 0, 0])]
)
def test_pipeline_handles_edge_case_rows_and_empty_input(
    request, spark, frame, tmp_path, docs, sizes
):
    docs = request.getfixturevalue(docs)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    frame("doc_id long, toxic int", [(7, 0), (None, 1), (4, None)]).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    *tables, packed = read_stage_outputs(spark, str(tmp_path), tmp_path / "output")
    assert [(table.column_names, table.num_rows) for table in tables] == [
        (docs.columns, size) for size in sizes
    ]
    assert packed["start"].to_pylist().count(0) == sizes[-1]
