import math
import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm.min_slack import (
    solve_subset_sum,
    plan_splits,
    plan_packing_patterns,
)
from tablewright.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from tablewright.llm.tokenizing import TextEncoder, resolve_vocabulary_path
from tests.llm.brute_force import (
    TOKENIZER,
    VOCABULARY,
    packed_token_ids,
    sequence_lengths,
)
from tests.llm.documents import edge_case_texts, sort_rows, generate_text
from tests.support import make_frame, collect_sorted_rows

EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \t\n\x0b\x1c\x85\xa0\u2003'sJΣİß\u030c\u0301.1😀", "<|endoftext|>", "word"]
)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(0, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_solution_is_optimal(available, capacity):
    count_combinations = product(*(range(count + 1) for count in available.values()))
    sums = (
        sum(length * count for length, count in zip(available, counts))
        for counts in count_combinations
    )
    solution = solve_subset_sum(available, capacity)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)
    assert solution <= Counter(available)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(0, 10**12)))
def test_packing_plan_is_compact_and_uses_each_chunk_once(histogram):
    patterns = list(plan_packing_patterns(histogram, 64))
    used_counts = Counter()
    for pattern in patterns:
        assert sum(length * count for length, count in pattern.pieces.items()) <= 64
        used_counts.update(
            {
                length: count * pattern.windows
                for length, count in pattern.pieces.items()
            }
        )
    assert used_counts == +Counter(histogram) and len(patterns) <= 8 * len(histogram)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 256), st.integers(1, 10**9)))
def test_splits_bound_padding_for_any_histogram(histogram):
    counts = Counter()
    for length, parts in plan_splits(histogram, 256, max_padding=0.01).items():
        assert sum(parts) == length
        for part in parts:
            counts[part] += histogram[length]
    total_tokens = sum(length * count for length, count in histogram.items())
    assert (
        sum(pattern.windows for pattern in plan_packing_patterns(counts, 256))
        <= 1.01 * total_tokens / 256 + 1
    )


def test_chunks_that_pack_well_are_not_split():
    assert plan_splits({156: 10, 100: 10, 7: 1}, 256, max_padding=0) == {
        156: [156],
        100: [100],
        7: [7],
    }


def test_duplicates_just_over_half_a_window_are_split_instead_of_padded(documents):
    text = " ".join(map(str, range(22)))
    packed = pack_documents(documents([text] * 64), VOCABULARY, window=64).toArrow()
    token_ids = packed_token_ids(text) + b"\2\0\0\0"
    assert len(token_ids) == 4 * 35 and len(sequence_lengths(packed)) <= 35 + 1
    reassembled = defaultdict(bytes)
    for doc_id, start, chunk in collect_sorted_rows(
        packed.select(["doc_id", "start", "ids"])
    ):
        assert 4 * start == len(reassembled[doc_id])
        reassembled[doc_id] += chunk
    assert reassembled == dict.fromkeys(range(64), token_ids)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join))
)
def test_per_word_tokenization_matches_full_text_tokenization(texts):
    assert TextEncoder(TOKENIZER).encode([text.encode() for text in texts]) == [
        packed_token_ids(text) for text in texts
    ]


def test_whitespace_encoding_vocabulary_uses_full_text_tokenization():
    tokenizer = Tokenizer.from_file(str(resolve_vocabulary_path("byte_bpe_50k.json")))
    text = generate_text(0, 30)
    assert TextEncoder(tokenizer).encode([text.encode()]) == [
        packed_token_ids(text, tokenizer)
    ]


def test_word_cache_respects_max_bytes_regardless_of_word_length():
    encoder = TextEncoder(TOKENIZER, max_bytes=4000)
    for text in ["漢字" * 1000, *(generate_text(seed, 40) for seed in range(50))]:
        assert encoder.encode([text.encode()]) == [packed_token_ids(text)]
    assert 3000 < encoder.remembered.nbytes <= 4000 and len(encoder.remembered) < 250


def test_case_and_punctuation_variants_share_one_cache_entry():
    encoder = TextEncoder(TOKENIZER)
    text = "Lantern lantern, LANTERN. lantern.,. ., ,"
    assert encoder.encode([text.encode()]) == [packed_token_ids(text)]
    assert [
        word
        for word in encoder.remembered["word"].to_pylist()
        if b"lantern" in word.lower()
    ] == [b"lantern"]


def test_invalid_utf8_is_tokenized_as_replacement_characters():
    # Intentionally invalid UTF-8.
    text = b"Ab\xff. \xc3 plain, \xe2\x82"
    assert TextEncoder(TOKENIZER).encode([text]) == [
        packed_token_ids(text.decode(errors="replace"))
    ]


def test_each_token_of_edge_case_rows_is_in_exactly_one_chunk(awkward):
    packed = pack_documents(awkward, VOCABULARY, window=512, end_id=2).toArrow()
    expected = []
    for doc_id, text in edge_case_texts():
        token_ids = packed_token_ids(text) + b"\2\0\0\0"
        chunks = (
            (start // 4, token_ids[start : start + 2048])
            for start in range(0, len(token_ids), 2048)
        )
        expected += [
            (doc_id, start, len(chunk) // 4, len(token_ids) // 4, chunk)
            for start, chunk in chunks
        ]
    assert collect_sorted_rows(
        packed.drop_columns(["sequence_id", "offset"])
    ) == sort_rows(expected)
    assert max(sequence_lengths(packed)) == 512


def test_packing_is_near_optimal_and_independent_of_partitioning_with_tied_lengths(
    spark,
):
    # The chunks come from splitting full windows, so a packing with no padding exists.
    rng = random.Random(0)
    split_points = [[90, 180, rng.randrange(181, 256)] for _ in range(1000)]
    split_points += [sorted(rng.sample(range(1, 256), 2)) for _ in range(700)]
    rows = list(
        enumerate(
            end - start
            for points in split_points
            for start, end in pairwise([0, *points, 256])
        )
    )

    def pack_chunks(session):
        chunks_df = make_frame(session, "doc_id long, length long", rows)
        return assign_chunks_to_sequences(
            chunks_df.selectExpr("*", "0 AS start", "'x' AS offset", "'y' AS rank"),
            window=256,
        ).toArrow()

    packed = pack_chunks(spark)
    other_session = spark.newSession()
    lengths = sequence_lengths(packed)
    assert max(lengths) == 256 and len(lengths) <= 1.005 * math.ceil(sum(lengths) / 256)
    other_session.conf.set("spark.sql.shuffle.partitions", "30")
    assert collect_sorted_rows(pack_chunks(other_session)) == collect_sorted_rows(
        packed
    )


def test_sequences_are_padded_unless_length_is_power_of_two(frame):
    token = b"\1\0\0\0"
    rows = [(0, 1, 2, b"\2\0\0\0" * 2), (0, 0, 1, token), (1, 0, 4, token * 4)]
    sequences_df = assemble_sequences(
        frame("sequence_id long, offset long, length long, ids binary", rows),
        8,
        pad_id=9,
    )
    assert collect_sorted_rows(sequences_df) == [
        (0, 3, [0, 1], token + b"\2\0\0\0" * 2 + b"\t\0\0\0" * 5),
        (1, 4, [0], token * 4),
    ]


def test_rejects_chunk_longer_than_window(frame):
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_chunks_to_sequences(
            frame("doc_id long, start long, length long", [(1, 0, 9)]), window=8
        )


def test_empty_input(no_documents):
    assert collect_sorted_rows(pack_documents(no_documents, VOCABULARY)) == []
