import random
from itertools import combinations

import pytest

from tablewright.llm.hamming import (
    _enumerate_popcount_offsets,
    _choose_segment_count,
    _build_candidate_tile_pairs,
    find_hamming_edges,
)
from tablewright.llm.simhash import SimHash, drop_near_duplicates, find_near_copies
from tests.llm.brute_force import near_duplicate_groups, connected_components
from tests.llm.documents import edge_case_texts, sort_rows, generate_text
from tests.support import collect_sorted_rows


def collect_unsigned_fingerprints(result) -> list[tuple]:
    return sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component, *_ in collect_sorted_rows(result)
    )


@pytest.mark.parametrize(
    ("segments", "tile_size", "radius"), [(1, 8, 2), (3, 2, 2), (8, 64, 1), (2, 16, 3)]
)
def test_tiled_search_matches_brute_force_connected_components(
    frame, segments, tile_size, radius
):
    rng = random.Random(segments)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
    signed_fingerprints = {
        (fingerprint + 2**63) % 2**64 - 2**63 for fingerprint in fingerprints
    }
    expected_edges = [
        (a, b)
        for a, b in combinations(signed_fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    edges = collect_sorted_rows(
        find_hamming_edges(
            frame("fingerprint long", zip(signed_fingerprints)),
            radius,
            tile_size,
            segments,
        )
    )
    assert connected_components(edges) == connected_components(expected_edges)


def test_tile_pairs_with_distant_popcounts_are_pruned(frame):
    cells_df = frame("cell array<int>, parts long", [([30], 2), ([32], 1), ([33], 1)])
    pairs_df = _build_candidate_tile_pairs(
        cells_df, _enumerate_popcount_offsets(1, 2)
    ).selectExpr("left_tile.cell[0]", "right_tile.cell[0]")
    assert collect_sorted_rows(pairs_df) == [(30, 30)] * 3 + [(30, 32)] * 2 + [
        (32, 32),
        (32, 33),
        (33, 33),
    ]


def test_segment_count_grows_with_fingerprint_count():
    assert [
        _choose_segment_count(count, 2, 2048)
        for count in (0, 10**4, 10**6, 10**9, 10**13)
    ] == [1, 1, 3, 8, 16]


def test_groups_near_duplicates(documents):
    originals = [generate_text(seed, 1500) for seed in range(8)]
    texts = [
        text + " more" * num_edits for text in originals for num_edits in range(4)
    ] + [originals[0].upper()]
    expected = near_duplicate_groups(list(enumerate(texts)))
    assert collect_unsigned_fingerprints(find_near_copies(documents(texts))) == expected
    assert (
        len({row[1] for row in expected})
        > len({row[2] for row in expected})
        >= len(originals)
    )


def test_deduplicates_edge_case_rows(awkward):
    groups = find_near_copies(awkward).toArrow()
    assert collect_unsigned_fingerprints(groups) == near_duplicate_groups(
        edge_case_texts()
    )
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    expected_ids = [-8, 1, 4, 5, 6, 7, 2**62, None]
    assert (
        [row[0] for row in collect_sorted_rows(deduplicated_df)]
        == [row[0] for row in collect_sorted_rows(groups) if row[-1]]
        == expected_ids
    )


def test_shingle_length_is_configurable():
    assert SimHash(shingle_words=1).fingerprint(b"a b c") == SimHash(
        shingle_words=1
    ).fingerprint(b"C\tb a")
    assert SimHash().fingerprint(b"a b c") != SimHash().fingerprint(b"c b a")


def test_empty_input_returns_no_rows(no_documents):
    assert collect_sorted_rows(find_near_copies(no_documents)) == []
