"""Text statistics that distinguish prose from navigation menus, all-caps text, repetition and other low-quality content.

They apply to any language with whitespace-delimited words.
"""

import math
import string
import zlib
from collections import Counter
from operator import eq

import numpy as np

_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_BYTE_CLASSES = {
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,",
    "exclamations": b"!?",
    "symbols": string.punctuation.encode().translate(None, b".,!?"),
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    float,
)


def compute_text_statistics(text: bytes) -> dict[str, float]:
    """Compute log-scaled sizes and ratios in [0, 1] over the full text. A ratio with a zero denominator is 0."""
    words = text.lower().split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), float, len(words))
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return {
        "words": math.log1p(len(words)),
        "word_length": math.log1p(_safe_ratio(word_lengths.sum(), words)),
        "words_per_line": math.log1p(_safe_ratio(len(words), lines)),
        "short_words": _safe_ratio(
            np.count_nonzero((word_lengths >= 2) & (word_lengths <= 3)), words
        ),
        "distinct_words": _safe_ratio(len(word_counts), words),
        "top_word": _safe_ratio(max(word_counts.values(), default=0), words),
        "echoed_words": _safe_ratio(sum(map(eq, words, words[1:])), words),
        "repeated_lines": _safe_ratio(len(lines) - len(set(lines)), lines),
        "finished_lines": _safe_ratio(
            sum(line.endswith(_SENTENCE_ENDS) for line in lines), lines
        ),
        "compressed_size": min(_safe_ratio(len(zlib.compress(text, 1)), text), 1.0),
        # The square root spreads out small ratios, where most of the variation is.
        **{
            name: math.sqrt(_safe_ratio(count, text))
            for name, count in zip(_BYTE_CLASSES, class_counts)
        },
    }


def _safe_ratio(count: float, items: bytes | list) -> float:
    return count / len(items) if items else 0.0
