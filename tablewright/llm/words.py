"""Batch tokenization into lowercase words, dictionary-encoded so that Python processes each distinct word only once."""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.texts import decode_utf8

WORD_PATTERN = re.compile(r"\w+")

# Lowercases ASCII word characters and maps all other ASCII to spaces. Non-ASCII bytes are unchanged.
_ASCII_FOLD_TABLE = re.sub(rb"[^\w\x80-\xff]", b" ", bytes(range(256))).lower()


def index_words(texts: Sequence[bytes]) -> tuple[pa.StringArray, list[np.ndarray]]:
    """Return the vocabulary of lowercased ``WORD_PATTERN`` matches, and each text as an array of indices into it."""
    normalized = pa.array(
        [text.translate(_ASCII_FOLD_TABLE) for text in texts], pa.binary()
    )
    runs_by_text = pc.ascii_split_whitespace(normalized.view(pa.string()))
    runs = runs_by_text.values.view(pa.binary()).dictionary_encode()

    words_by_run = pa.array(
        list(
            map(_split_run_into_words, runs.dictionary.to_numpy(zero_copy_only=False))
        ),
        pa.list_(pa.string()),
    )
    words = words_by_run.values.dictionary_encode()
    ordered_word_ids = pa.ListArray.from_arrays(
        words_by_run.offsets, words.indices
    ).take(runs.indices)

    word_ids = ordered_word_ids.values.to_numpy()
    text_offsets = ordered_word_ids.offsets.take(runs_by_text.offsets).to_pylist()
    return words.dictionary, [
        word_ids[start:end] for start, end in zip(text_offsets, text_offsets[1:])
    ]


def _split_run_into_words(run: bytes) -> list[bytes] | list[str]:
    """Split a whitespace-delimited run into words. An ASCII alphanumeric run is always one word, so it skips the regex."""
    return (
        [run]
        if run.isalnum()
        else [word.lower() for word in WORD_PATTERN.findall(decode_utf8(run))]
    )
