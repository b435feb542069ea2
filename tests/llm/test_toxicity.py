"""Tests for toxicity scoring and filtering. The insults are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm.segments import find_maximal_segments
from tablewright.llm.toxicity import _examples, fit_toxicity_model
from tests.llm.documents import edge_case_rows, sort_rows, generate_text
from tests.support import executed_plan, collect_sorted_rows

INSULTS = ("zorkface", "zorkbrain", "zorking", "twerx")
LABELS_SCHEMA = "doc_id long, label int"


def make_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 120).split(" ")
    for position in rng.sample(range(len(words)), 4):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def brute_force_maximal_segments(scores: list[int], offset: int = 0) -> list[tuple]:
    """Find the highest-scoring positive segment, preferring the shortest on ties, then recurse on both sides."""
    spans = [(start, end) for end in range(len(scores) + 1) for start in range(end)]
    start, end = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=(0, 0),
    )
    if (max_score := sum(scores[start:end])) <= 0:
        return []
    left = brute_force_maximal_segments(scores[:start], offset)
    right = brute_force_maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, max_score), *right]


@pytest.fixture(scope="module")
def model(documents, frame):
    labels = [int(seed % 5 == 0) for seed in range(300)]
    docs_df = documents(
        make_toxic_text(seed) if label else generate_text(seed, 120)
        for seed, label in enumerate(labels)
    )
    return fit_toxicity_model(docs_df, frame(LABELS_SCHEMA, enumerate(labels)))


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(-6, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert find_maximal_segments(
        np.array(scores, float)
    ) == brute_force_maximal_segments(scores)


def test_classifies_unseen_documents(model, documents):
    docs_df = documents(
        make_toxic_text(seed) if seed % 2 else generate_text(seed, 120)
        for seed in range(1000, 1040)
    )
    assert [
        score >= 0.5
        for _, score in collect_sorted_rows(model.score(docs_df).drop("passages"))
    ] == [False, True] * 20
    assert collect_sorted_rows(model.drop_toxic(docs_df).select("doc_id")) == list(
        zip(range(0, 40, 2))
    )


def test_locates_toxic_passages_in_long_text_with_unseen_inflections(model, documents):
    first_passage = "Twerx and zorkface"
    second_passage = "zorkish, zorklike twerx"
    text = f"😀 {generate_text(1, 9000)} {first_passage} {generate_text(2, 9000)} {second_passage}."
    [(_, score, passages)] = model.score(documents([text])).collect()
    assert [text[passage.start : passage.end] for passage in passages] == [
        first_passage,
        second_passage,
    ]
    assert score > 0.5 and all(passage.p_value < 0.01 for passage in passages)


def test_same_passage_scores_lower_in_longer_text(model, documents):
    short_row, long_row = collect_sorted_rows(
        model.score(
            documents(
                f"twerx {generate_text(1, num_words)}" for num_words in (20, 20_000)
            )
        ).drop("passages")
    )
    assert short_row[1] > long_row[1]


def test_scoring_evaluates_udf_once_without_shuffle(model, awkward):
    for plan in map(executed_plan, (model.score(awkward), model.drop_toxic(awkward))):
        assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_edge_case_rows_are_not_flagged_as_toxic(model, awkward):
    scores = [
        score for _, score in collect_sorted_rows(model.score(awkward).drop("passages"))
    ]
    assert (
        len(scores) == len(edge_case_rows()) and 0 <= min(scores) == max(scores) < 0.5
    )
    assert collect_sorted_rows(model.drop_toxic(awkward)) == sort_rows(edge_case_rows())


def test_training_examples_are_capped_and_deduplicated(documents, frame):
    docs_df = documents([*"abcdefgh", "a", None])
    labels_df = frame(
        LABELS_SCHEMA,
        [*((doc_id, 0) for doc_id in range(20)), (8, 1), (None, 1), (2, None), (3, 7)],
    )
    assert _examples(docs_df, labels_df, 3).count() <= 3
    examples = dict(
        collect_sorted_rows(_examples(docs_df, labels_df, 100).select("text", "label"))
    )
    assert examples == {text.encode(): int(text == "a") for text in ["", *"abcdefgh"]}


@pytest.mark.parametrize(
    "labels", [[], [(1, 0), (6, 0), (7, 0), (7, 1), (None, 1), (2, None)]]
)
def test_drops_no_rows_with_insufficient_labels(awkward, frame, labels):
    assert fit_toxicity_model(awkward, frame(LABELS_SCHEMA, labels)).drop_toxic(
        awkward
    ).count() == len(edge_case_rows())


def test_empty_input_returns_no_rows(no_documents, frame):
    assert (
        collect_sorted_rows(
            fit_toxicity_model(no_documents, frame(LABELS_SCHEMA, [(1, 1)])).score(
                no_documents
            )
        )
        == []
    )
