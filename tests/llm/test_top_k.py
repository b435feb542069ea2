import math
import random

import pytest

from tablewright.llm.top_k import (
    BlockingParams,
    quantize_embeddings,
    top_k_by_inner_product,
)
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>, score string"


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in sorted(queries.items()):
        other_candidates = (
            (vec_id, vector)
            for vec_id, vector in candidates.items()
            if vec_id != query_id
        )
        top_k = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        )[:k]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(top_k, start=1)
        ]
    return rows


@pytest.fixture(scope="module")
def table(frame):
    return lambda rows: frame(VECTORS_SCHEMA, [(*row, "other") for row in rows])


@pytest.mark.parametrize(("spread", "bin_bits"), [(1, 2), (128, 8), (2**28, 12)])
def test_blocked_top_k_matches_brute_force_with_many_ties(table, spread, bin_bits):
    rng = random.Random(spread)
    vectors = {
        vec_id: [rng.randint(-spread, spread) for _ in range(4)]
        for vec_id in range(-50, 250)
    }
    vectors |= dict.fromkeys(range(-48, 250, 3), [spread] * 4)
    queries = {vec_id: vector for vec_id, vector in vectors.items() if vec_id % 4 == 0}
    result_df = top_k_by_inner_product(
        table(queries.items()),
        table(vectors.items()),
        7,
        BlockingParams(40, 64, bin_bits),
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, vectors, 7)


def test_handles_fewer_than_k_candidates_with_nulls_and_duplicates(table):
    valid_vectors = {1: [2, -3], 2: [5], 3: [], 4: [-1, -1, 9]}
    df = table(
        [
            *valid_vectors.items(),
            (1, [2, -3]),
            (2, [4, 7]),
            (None, [1]),
            (5, None),
            (6, [1, None]),
        ]
    )
    assert collect_sorted_rows(top_k_by_inner_product(df, df, 20)) == brute_force_top_k(
        valid_vectors, valid_vectors, 20
    )


def test_returns_no_rows_without_other_candidates(table):
    single_row_df = table([(1, [1])])
    empty_df = table([])
    assert [
        collect_sorted_rows(top_k_by_inner_product(*pair, 3))
        for pair in (
            (single_row_df, single_row_df),
            (single_row_df, empty_df),
            (empty_df, empty_df),
        )
    ] == [[], [], []]


def test_raises_when_scores_could_overflow(table):
    df = table([(1, [2**40]), (2, [2**40])])
    with pytest.raises(ValueError, match="overflow"):
        top_k_by_inner_product(df, df, 1)


def test_quantization_rounds_down_and_drops_invalid_embeddings(frame):
    embeddings = [[0.5, -0.001], None, [None], [math.nan], [1.0, -math.inf], []]
    df = frame("vec_id long, embedding array<float>", enumerate(embeddings))
    assert collect_sorted_rows(quantize_embeddings(df, 64)) == [(0, [32, -1]), (5, [])]
