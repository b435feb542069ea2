"""Tests for PII detection and redaction. All addresses, numbers and keys are fictitious."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.mentions import OTHER_KIND, find_mentions
from tablewright.llm.pii import BootstrapParams, detect_pii
from tests.llm.brute_force import by_plain_patterns
from tests.llm.documents import edge_case_rows, edge_case_texts, sort_rows
from tests.support import make_frame, collect_sorted_rows

FRAGMENTS = [
    *"a@.-+ (_\n01٣é",
    "b.c",
    "255",
    "256",
    "1.2.3.4",
    "0004",
    "4111 1111-1111 1111",
    "+1 555",
    "x@y.z",
]
SEED_TEXTS = [f"Call me at +1 (555) 010-{number:04d} today" for number in range(200)]
# Numbers without a country code match no seed rule. They appear in both the seed context and a second context.
BRIDGE_TEXTS = [
    f"call me at 555-{number:04d}\nMy pager: 555-{number:04d}" for number in range(25)
]
PROBE_TEXTS = [
    "my pager: PG-77-4410",
    "Order 555-9999 is late",
    "Somehow 555-0003 again",
    "call me at noon",
]


def collect_spans(detections) -> list[tuple]:
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.spans])
        for row in detections.spans().collect()
    )


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_search_matches_reference_regexes(text):
    seeds = [
        mention[:3]
        for mention in find_mentions(text.encode())
        if mention[0] != OTHER_KIND
    ]
    assert seeds == by_plain_patterns(text)


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "11 ", "a.", "1.", "+1", "@", "a@", "-", "@a.b_"]
)
def test_find_mentions_avoids_quadratic_time_on_repetitive_input(unit):
    start_time = time.process_time()
    find_mentions(("1 " + unit * (100_000 // len(unit)) + "x @").encode())
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    ("rounds", "pager"), [(1, "my pager: PG-77-4410"), (2, "my pager: [IDENTIFIER]")]
)
def test_confidence_propagates_one_hop_per_round(documents, rounds, pager):
    detections = detect_pii(
        documents(PROBE_TEXTS + SEED_TEXTS + BRIDGE_TEXTS),
        settings=BootstrapParams(rounds),
    )
    texts = [text for _, text in collect_sorted_rows(detections.redacted())]
    assert texts[:5] == [
        pager,
        PROBE_TEXTS[1],
        "Somehow [IDENTIFIER] again",
        PROBE_TEXTS[3],
        "Call me at [PHONE] today",
    ]
    assert ("call me at <>", 225) in collect_sorted_rows(
        detections.patterns.select("pattern", "instances")
    )


def test_duplicates_add_no_evidence_and_known_values_are_seeds(
    spark_without_broadcasts,
):
    texts = ["call me at 555-0199", "badge QX-20-0001", *[SEED_TEXTS[0]] * 50]
    docs_df = make_frame(
        spark_without_broadcasts, "doc_id long, text string", enumerate(texts)
    )
    known_values_df = make_frame(
        spark_without_broadcasts, "value string", [("QX-20-0001",), (None,)]
    )
    spans = collect_spans(
        detect_pii(docs_df, known_values_df, BootstrapParams(rounds=1))
    )
    assert spans[:3] == [(0, []), (1, [(OTHER_KIND, 6, 16)]), (2, [("phone", 11, 28)])]


def test_redaction_merges_overlapping_spans_and_updates_length_column(frame):
    rows = [(1, "😀 root@10.0.0.1, 4111 1111 1111 1111.", -1), (2, "none", -1)]
    redacted_df = detect_pii(
        frame("doc_id long, text string, size long", rows)
    ).redacted("size")
    assert collect_sorted_rows(redacted_df) == [
        (1, "😀 [EMAIL], [CARD].", 18),
        (2, "none", -1),
    ]


def test_edge_case_rows(awkward):
    detections = detect_pii(awkward)
    assert collect_spans(detections) == sort_rows(
        (doc_id, by_plain_patterns(text)) for doc_id, text in edge_case_texts()
    )
    expected_rows = (
        (
            doc_id,
            text
            and text.replace("ann@example.org", "[EMAIL]").replace("10.0.0.1", "[IP]"),
            *other_values,
        )
        for doc_id, text, *other_values in edge_case_rows()
    )
    assert collect_sorted_rows(detections.redacted()) == sort_rows(expected_rows)


def test_empty_input(no_documents):
    assert collect_spans(detect_pii(no_documents)) == []
