"""Synthetic test documents. All PII in them is fictitious."""

import random
from collections.abc import Iterable

COLLIDING_COLUMN_NAMES = (
    "key",
    "row",
    "hash",
    "block",
    "length",
    "serial",
    "digest",
    "kept",
    "found",
    "spans",
    "ids",
    "score",
)
EDGE_CASE_SCHEMA = "doc_id long, text string, " + ", ".join(
    f"`{name}` string" for name in COLLIDING_COLUMN_NAMES
)

_SYLLABLES = (
    "an",
    "bel",
    "co",
    "dür",
    "e",
    "fin",
    "ga",
    "ho",
    "il",
    "jo",
    "ku",
    "lé",
    "mi",
    "no",
    "pa",
    "ri",
    "su",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic multiline text from random syllables."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return (
        "".join(
            word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
            for word in words
        )
        + "end."
    )


def edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return edge-case (doc_id, text) pairs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one  TWO"),
        (6, generate_text(1, 60_000) + " ann@example.org"),
        (7, generate_text(2, 50)),
        (7, generate_text(2, 50)),
        (7, generate_text(3, 50)),
        (-8, generate_text(2, 50)),
        (None, generate_text(3, 50)),
        (
            None,
            "Ünï 😀 漢字 İstanbul ΣΟΦΟΣ\x00\x1c\x85\u2003it's <|endoftext|> 10.0.0.1",
        ),
        (None, None),
        (2**62, generate_text(4, 50)),
    ]


def edge_case_rows() -> list[tuple]:
    return [
        (doc_id, text, None, *COLLIDING_COLUMN_NAMES[1:])
        for doc_id, text in edge_case_texts()
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, in the same order as ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])
