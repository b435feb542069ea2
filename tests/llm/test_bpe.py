from unittest.mock import Mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import bpe
from tablewright.llm.pretokens import splitter
from tests.llm.brute_force import RANKS, TIKTOKEN
from tests.llm.documents import edge_case_texts, sort_rows, generate_text
from tests.support import executed_plan, collect_sorted_rows

SINGLE_WORD_ENCODING = tiktoken.Encoding(
    "word", pat_str="(?s).+", mergeable_ranks=RANKS, special_tokens={}
)
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"  \t\n\x1c\x85\xa0'sdé1².😀\U00010400", "'re", "'LL", "the"]
)


@pytest.fixture
def bundles_of(monkeypatch):
    """The rows that each text gives as a block of its own, outside a task."""
    monkeypatch.setattr(
        bpe, "TaskContext", Mock(**{"get.return_value.partitionId.return_value": 0})
    )

    def explode(*texts: bytes) -> pa.Table:
        batch = pa.record_batch(
            {"doc_id": list(range(len(texts))), "text": list(texts)}
        )
        return pa.Table.from_batches(
            bpe._explode_words(iter([batch]), splitter(), block_bytes=1, buckets=1)
        )

    return explode


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")).map("".join))
def test_texts_are_split_as_tiktoken_splits_them(text):
    words = splitter()(text.encode())
    assert [
        each for word in words for each in SINGLE_WORD_ENCODING.encode_ordinary(word)
    ] == TIKTOKEN.encode_ordinary(text)


@pytest.mark.parametrize("block_bytes", [1, bpe.BLOCK_BYTES])
def test_awkward_rows_encode_like_tiktoken_and_decode_to_themselves(
    awkward, block_bytes
):
    encoded = bpe.encode(awkward, RANKS, block_bytes)
    texts = [(doc_id, text or "") for doc_id, text in edge_case_texts()]
    assert collect_sorted_rows(encoded) == sort_rows(
        (doc_id, TIKTOKEN.encode_ordinary(text)) for doc_id, text in texts
    )
    assert collect_sorted_rows(bpe.decode(encoded, RANKS)) == sort_rows(
        (doc_id, text.encode()) for doc_id, text in texts
    )


def test_texts_are_scanned_once(documents):
    texts = [generate_text(seed % 20, 100) for seed in range(60)] + ["ab" * 50_000]
    encoded = bpe.encode(documents(texts), RANKS, block_bytes=3000)
    assert sorted(map(tuple, encoded.collect())) == list(
        enumerate(map(TIKTOKEN.encode_ordinary, texts))
    )
    assert "ReusedExchange" in executed_plan(encoded)


def test_a_word_is_encoded_once_however_many_blocks_ask(bundles_of):
    encoding = Mock(wraps=SINGLE_WORD_ENCODING)
    answers = list(
        bpe._encode_word_bucket(
            iter(bundles_of(b"a b b", b"a c b", b"a b b").to_batches()), encoding
        )
    )
    assert len(answers) == 3
    assert sorted(call.args[0] for call in encoding.encode_to_numpy.call_args_list) == [
        " b",
        " c",
        "a",
    ]


def test_a_block_whose_words_were_not_answered_is_an_error(bundles_of):
    positions = bundles_of(b"a b").filter(pc.field("destination") >= 0)
    with pytest.raises(RuntimeError, match="checkpoint"):
        bpe._reassemble_block(positions, bpe._ANSWERS.empty_table())


def test_decoding_keeps_other_columns_and_marks_unknown_ids(frame):
    rows = [
        (1, None, "a", "x"),
        (2, [], None, None),
        (None, [RANKS[b"a"], None, -5], "b", "x"),
    ]
    decoded = bpe.decode(
        frame("id long, ids array<int>, bytes string, decoded string", rows), RANKS
    )
    assert collect_sorted_rows(decoded) == [
        (1, "a", b""),
        (2, None, b""),
        (None, "b", "a\ufffd\ufffd".encode()),
    ]


def test_no_documents(no_documents):
    assert collect_sorted_rows(bpe.decode(bpe.encode(no_documents, RANKS), RANKS)) == []
