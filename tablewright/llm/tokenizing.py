"""Tokenize corpora with a ``tokenizers`` vocabulary, caching token ids per word to avoid repeated work."""

import os
import string
import struct
from collections.abc import Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_BYTES = 4
# Enough for about 700,000 cached words per Python worker.
MAX_CACHE_BYTES = 24 * 2**20

_MAX_CHUNKS = 256
_WORDS_PER_CALL = 256
_TRAILING_PUNCTUATION = ".,"
_WORD_IDS_SCHEMA = pa.schema({"word": pa.binary(), "ids": pa.binary()})
_PROBE_TEXT = f"One two,  3\tfour's\nfünf \r\n{string.ascii_letters}. Six..."


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path to ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class TextEncoder:
    """Encodes texts as little-endian uint32 token ids, without adding special tokens.

    If a probe text shows that the tokenizer ignores whitespace and case, texts are encoded word by word. Only words
    missing from the ``remembered`` cache are then tokenized, which is several times faster. Frequent words tend to
    appear early, so the cache stops growing at ``max_bytes`` instead of evicting entries.
    """

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self.tokenizer = tokenizer
        self.max_bytes = max_bytes
        self.remembered = _WORD_IDS_SCHEMA.empty_table()
        self.goes_by_words = self._word_by_word([_PROBE_TEXT.encode()]) == [
            _encode_full_text(tokenizer, _PROBE_TEXT)
        ]

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids for each text."""
        if self.goes_by_words:
            return self._word_by_word(texts)
        return [
            _encode_full_text(self.tokenizer, text.decode(errors="replace"))
            for text in texts
        ]

    def _word_by_word(self, texts: Sequence[bytes]) -> list[bytes]:
        words_by_text = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = words_by_text.values.dictionary_encode()
        parts = (
            pa.concat_arrays(_split_trailing_punctuation(words.dictionary))
            .view(pa.binary())
            .dictionary_encode()
        )
        part_ids = self._ids_of(parts.dictionary).take(parts.indices)
        num_distinct_words = len(words.dictionary)
        ids = pc.binary_join_element_wise(
            part_ids[:num_distinct_words], part_ids[num_distinct_words:], b""
        ).take(words.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words_by_text.offsets, ids), b""
        ).to_pylist()

    def _ids_of(self, words: pa.BinaryArray) -> pa.BinaryArray:
        cache_hits = self.remembered.filter(pc.is_in(self.remembered["word"], words))
        new_entries = _tokenize_words(
            self.tokenizer,
            words.filter(pc.invert(pc.is_in(words, cache_hits["word"]))).to_pylist(),
        )
        if (
            len(new_entries)
            and self.remembered.nbytes + new_entries.nbytes <= self.max_bytes
        ):
            self.remembered = pa.concat_tables([self.remembered, new_entries])
        if self.remembered["word"].num_chunks > _MAX_CHUNKS:
            self.remembered = self.remembered.combine_chunks()
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()


def _split_trailing_punctuation(words: pa.StringArray) -> list[pa.StringArray]:
    """Split words like ``Stop.`` into lowercased letters and trailing punctuation. Other words are left unchanged."""
    stripped = pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION))
    is_alpha = pc.ascii_is_alpha(stripped)
    return [
        pc.if_else(is_alpha, stripped, words),
        pc.if_else(is_alpha, pc.ascii_ltrim(words, string.ascii_letters), ""),
    ]


def _tokenize_words(tokenizer: Tokenizer, words: Sequence[bytes]) -> pa.Table:
    """Return a table of words and their packed token ids.

    Lowercase alphabetic words skip normalization and pre-tokenization, which are the most expensive steps.
    """
    alpha_words = [word for word in words if word.isalpha()]
    other_words = [word for word in words if not word.isalpha()]
    tokenize = tokenizer.model.tokenize
    ids = [
        _pack_token_ids([token.id for token in tokenize(word.decode())])
        for word in alpha_words
    ]
    for start in range(0, len(other_words), _WORDS_PER_CALL):
        batch = other_words[start : start + _WORDS_PER_CALL]
        ids += _encode_words(
            tokenizer, [word.decode(errors="replace") for word in batch]
        )
    return pa.table([alpha_words + other_words, ids], schema=_WORD_IDS_SCHEMA)


def _encode_words(tokenizer: Tokenizer, words: Sequence[str]) -> list[bytes]:
    """Tokenize a batch of words in one call, then split the ids per word using the token start offsets."""
    encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
    word_starts = list(accumulate((len(word) + 1 for word in words), initial=0))
    byte_offsets = (
        np.searchsorted([start for start, _ in encoding.offsets], word_starts)
        * ID_BYTES
    ).tolist()
    ids = _pack_token_ids(encoding.ids)
    return [ids[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])]


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_token_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
