"""Brute-force reference implementations used to verify the operators."""

import re
from collections import defaultdict

import numpy as np
import tiktoken
import xxhash
from tokenizers import Tokenizer

from tablewright.llm import bpe
from tablewright.llm.tokenizing import resolve_vocabulary_path
from tests.llm.documents import sort_rows
from tests.support import collect_sorted_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANKS = bpe.read_bpe_ranks(resolve_vocabulary_path("byte_bpe_multi_50k.tiktoken"))
TIKTOKEN = tiktoken.Encoding(
    "whole", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
VOCABULARY = resolve_vocabulary_path("word_bpe_49k.json")
TOKENIZER = Tokenizer.from_file(str(VOCABULARY))


def connected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    roots = {node: node for edge in edges for node in edge}
    while any(roots[a] != roots[b] for a, b in edges):
        for a, b in edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def near_duplicate_groups(rows: list[tuple], radius: int = 2) -> list[tuple]:
    """Return (id, unsigned fingerprint, minimum id in its connected component) for each (id, text) pair."""
    fingerprints = [fingerprint(text) for _, text in rows]
    roots = connected_components(
        [
            (a, b)
            for a in set(fingerprints)
            for b in set(fingerprints)
            if (a ^ b).bit_count() <= radius
        ]
    )
    min_id_by_root = {}
    for doc_id, fp in sorted(
        (row[0], fp) for row, fp in zip(rows, fingerprints) if row[0] is not None
    ):
        min_id_by_root.setdefault(roots[fp], doc_id)
    return sort_rows(
        (row[0], fp, min_id_by_root.get(roots[fp]))
        for row, fp in zip(rows, fingerprints)
    )


def packed_token_ids(text: str | None, tokenizer: Tokenizer = TOKENIZER) -> bytes:
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4"
    ).tobytes()


def sequence_lengths(packed_chunks) -> list[int]:
    """Return the length of each sequence, asserting that sequence ids and chunk offsets are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_chunks.select(["sequence_id", "offset", "length"])
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert list(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def passes_luhn(digits: str) -> bool:
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def by_plain_patterns(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
