"""Validate reports on the sample corpus against reference SQL, brute-force implementations or held-out labels."""

import math
import zlib
from hashlib import sha256

import pytest

from tablewright.llm import reports, reports_sql
from tablewright.llm.mentions import SEED_KINDS
from tests.llm.brute_force import (
    TIKTOKEN,
    by_plain_patterns,
    near_duplicate_groups,
    packed_token_ids,
    sequence_lengths,
)
from tests.support import assert_same_rows, pairwise_auc, collect_sorted_rows, run_sql


@pytest.fixture(scope="module")
def texts(sample_folder):
    return dict(
        collect_sorted_rows(
            run_sql(sample_folder, "SELECT doc_id, coalesce(text, '') FROM documents")
        )
    )


def checksum(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "report", [reports.nearest_vectors, reports.url_verdicts, reports.exact_copies]
)
def test_report_matches_reference_sql(spark, sample_folder, report):
    expected = run_sql(sample_folder, getattr(reports_sql, report.__name__.upper()))
    assert_same_rows(report(spark, sample_folder).toArrow(), expected)


@pytest.mark.parametrize(
    ("report", "label", "threshold"),
    [(reports.toxicity_scores, "toxic", 0.5), (reports.quality_scores, "quality", 0.3)],
)
def test_scores_predict_held_out_labels(
    spark, sample_folder, texts, report, label, threshold
):
    rows = collect_sorted_rows(
        report(spark, sample_folder).select("doc_id", "held_out", "score", "predicted")
    )
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in rows
    )
    labels = dict(
        collect_sorted_rows(
            run_sql(
                sample_folder,
                f"SELECT doc_id, {label} FROM labels WHERE {label} IS NOT NULL",
            )
        )
    )
    held_out = [
        (labels[doc_id], *result)
        for doc_id, is_held_out, *result in rows
        if is_held_out and doc_id in labels
    ]
    true_labels, scores, predictions = zip(*held_out)
    assert pairwise_auc(true_labels, scores) >= 0.9
    assert sum(
        expected == predicted for expected, predicted in zip(true_labels, predictions)
    ) >= 0.94 * len(true_labels)


def test_packed_pieces(spark, sample_folder, texts):
    chunks = reports.packed_pieces(spark, sample_folder).toArrow()
    token_ids = {
        doc_id: packed_token_ids(text) + b"\2\0\0\0" for doc_id, text in texts.items()
    }
    tokens_seen = dict.fromkeys(texts, 0)
    for doc_id, start, length, crc32, doc_tokens, *_ in collect_sorted_rows(chunks):
        chunk = token_ids[doc_id][4 * start : 4 * (start + length)]
        assert (start, crc32, 4 * doc_tokens) == (
            tokens_seen[doc_id],
            zlib.crc32(chunk),
            len(token_ids[doc_id]),
        )
        tokens_seen[doc_id] += length
    assert tokens_seen == {doc_id: len(ids) // 4 for doc_id, ids in token_ids.items()}
    lengths = sequence_lengths(chunks)
    assert max(lengths) == 4096 and len(lengths) <= math.ceil(sum(lengths) / 4096) + 1


def test_personal_data_spans(spark, sample_folder, texts):
    rows = collect_sorted_rows(reports.personal_data_spans(spark, sample_folder))
    for (doc_id, text), (*summary, all_spans) in zip(texts.items(), rows, strict=True):
        seed_spans = ",".join(
            ":".join(map(str, span)) for span in by_plain_patterns(text)
        )
        assert summary == [
            doc_id,
            *(seed_spans.count(kind) for kind in SEED_KINDS),
            checksum(seed_spans),
        ]
        assert all_spans.startswith(seed_spans)


def test_token_round_trip(spark, sample_folder, texts):
    token_ids = {
        doc_id: list(map(str, TIKTOKEN.encode_ordinary(text)))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(ids), checksum(",".join(ids)), checksum(texts[doc_id]))
        for doc_id, ids in token_ids.items()
    ]
    assert (
        collect_sorted_rows(reports.token_round_trip(spark, sample_folder)) == expected
    )


def test_near_copies(spark, sample_folder, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", root)
        for doc_id, fingerprint, root in near_duplicate_groups([*texts.items()])
    ]
    assert [
        row[:3]
        for row in collect_sorted_rows(reports.near_copies(spark, sample_folder))
    ] == expected
