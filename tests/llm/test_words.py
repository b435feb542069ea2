from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablewright.llm.texts import decode_utf8
from tablewright.llm.words import WORD_PATTERN, index_words

# The last three fragments are synthetic invalid UTF-8 sequences.
FRAGMENTS = [
    *map(str.encode, "aZ9_ .'\n\x00\x1céÉßİΣ٣語😀—\u00a0\u0301"),
    b"\xff",
    b"\xc3",
    b"\xe2\x80",
]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map(b"".join), max_size=4
    )
)
@example([])
@example([b"", b" ", b"word " * 100_000])
def test_index_words_matches_regex_tokenization(texts):
    vocabulary, word_ids_per_text = index_words(texts)
    expected = [
        [word.lower() for word in WORD_PATTERN.findall(decode_utf8(text))]
        for text in texts
    ]
    assert [
        vocabulary.take(word_ids).to_pylist() for word_ids in word_ids_per_text
    ] == expected
    assert len(vocabulary.unique()) == len(vocabulary)
