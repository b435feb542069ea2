r"""Pre-tokenization for byte-level BPE.

The split pattern is ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. Regular expression
libraries follow different versions of Unicode and so disagree on thousands of letters. The character classes are
therefore extracted from tiktoken itself and expanded into explicit code point ranges.
"""

import re
import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import tiktoken

from tablewright.llm.texts import decode_utf8

_PATTERN = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_MAX_BMP_CODE_POINT = 0xFFFF
_SURROGATES = np.arange(0xD800, 0xE000)
_MIN_FOUR_BYTE_LEAD = 0xF0


@dataclass(frozen=True)
class PreTokenizer:
    """Splits text into pre-tokens.

    Holds two versions of the pattern because ``re`` is much faster when its character classes are limited to the
    Basic Multilingual Plane (BMP).
    """

    basic: re.Pattern
    complete: re.Pattern

    def __call__(self, text: bytes) -> list[str]:
        is_bmp_only = np.frombuffer(text, np.uint8).max(initial=0) < _MIN_FOUR_BYTE_LEAD
        return (self.basic if is_bmp_only else self.complete).findall(decode_utf8(text))


@cache
def splitter() -> PreTokenizer:
    """Return a pre-tokenizer that splits text exactly as the installed tiktoken does."""
    class_code_points = {
        name: _get_class_code_points(pattern) for name, pattern in _CLASSES.items()
    }

    def compile_pattern(max_code_point: int) -> re.Pattern:
        return re.compile(
            _PATTERN.format_map(
                {
                    name: _ranges(points[points <= max_code_point])
                    for name, points in class_code_points.items()
                }
            )
        )

    return PreTokenizer(
        compile_pattern(_MAX_BMP_CODE_POINT), compile_pattern(sys.maxunicode)
    )


def _get_class_code_points(character_class: str) -> np.ndarray:
    """Return the code points that tiktoken matches for a character class.

    An encoding drops text its pattern does not match, so round-tripping every character leaves exactly the class.
    """
    all_characters = (
        np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve",
        pat_str=f"{character_class}+",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    return np.frombuffer(
        bytes(encoding.encode_ordinary(all_characters)).decode().encode("utf-32-le"),
        "<u4",
    )


def _ranges(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
