"""Extract identifiers and their context patterns from a text. Every search runs in linear time on any input."""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from xxhash import xxh64_intdigest

from tablewright.llm.texts import decode_utf8

SEED_KINDS = ("email", "ip", "card", "phone")
# Looks like an identifier but matches no seed rule. Only its contexts can determine whether it is PII.
OTHER_KIND = "identifier"
MENTIONS_SCHEMA = "array<struct<kind string, start long, end long, instance long, patterns array<string>>>"

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Three or more space-separated digit groups, or a token of at least seven characters containing a digit or "@".
_CANDIDATE = re.compile(
    r"(?<![\w.@+-])(?:\(?[0-9]{2,4}\)?(?: [0-9]{2,4})(?:[ -][0-9]{2,4})+\b|(?=[\w.+-]*[0-9@])[\w.@+-]{6,}\w)"
)
# Identifiers never span a line break, so only lines containing one of these characters need to be scanned.
_TRIGGER_CHAR = re.compile(r"[0-9@]")
_TRIGGER_BYTES = b"0123456789@"
_CONTEXT_TOKEN = re.compile(r"[^\W\d]+|\d+|\S")
_CONTEXT_CHARACTERS = 60


def find_mentions(text: bytes) -> list[tuple]:
    """Return a ``MENTIONS_SCHEMA`` value: seeds sorted by kind and start, then candidates that overlap no seed."""
    if not any(byte in text for byte in _TRIGGER_BYTES):
        return []
    mentions = []
    for offset, line in _iter_candidate_lines(decode_utf8(text)):
        seeds = list(find_seed_spans(line))
        for kind, start, end in [*seeds, *_find_candidate_spans(line, seeds)]:
            identifier_hash = _hash_identifier(line[start:end])
            mentions.append(
                (
                    kind,
                    offset + start,
                    offset + end,
                    identifier_hash,
                    _extract_context_patterns(line, start, end),
                )
            )
    return sorted(
        mentions, key=lambda mention: (*SEED_KINDS, OTHER_KIND).index(mention[0])
    )


def find_seed_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind. Invalid matches are dropped, not retried."""
    yield from (("email", *span) for span in _find_email_spans(text))
    yield from (
        ("ip", *match.span())
        for match in _IP.finditer(text)
        if all(map(_is_octet, match[0].split(".")))
    )
    yield from (
        ("card", *match.span())
        for match in _CARD.finditer(text)
        if _is_valid_card_number(_extract_digits(match[0]))
    )
    yield from (
        ("phone", *match.span())
        for match in _PHONE.finditer(text)
        if 8 <= len(_extract_digits(match[0])) <= 15
    )


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    end = 0
    while trigger := _TRIGGER_CHAR.search(text, end):
        start = text.rfind("\n", 0, trigger.start()) + 1
        end = text.find("\n", trigger.start())
        end = len(text) if end < 0 else end
        yield start, text[start:end]


def _find_email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, anchoring on "@" because matching the local part first is quadratic on long words."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start() + 1


def _is_octet(digits: str) -> bool:
    significant_digits = digits.lstrip("0") or "0"
    return len(significant_digits) <= 3 and int(significant_digits) <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_valid_card_number(digits: list[int]) -> bool:
    """Return whether the number has 16 to 19 digits and passes the Luhn check."""
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 16 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _find_candidate_spans(
    text: str, seeds: list[tuple[str, int, int]]
) -> Iterator[tuple[str, int, int]]:
    seed_spans = sorted((start, end) for _, start, end in seeds)
    running_max_end = list(accumulate((end for _, end in seed_spans), max, initial=0))
    for match in _CANDIDATE.finditer(text):
        if running_max_end[bisect_left(seed_spans, (match.end(), 0))] <= match.start():
            yield OTHER_KIND, *match.span()


def _hash_identifier(value: str) -> int:
    """Compute Spark's ``xxhash64`` of the value, so that intermediate tables never contain raw identifiers."""
    return (xxh64_intdigest(value.encode(), 42) + 2**63) % 2**64 - 2**63


def _extract_context_patterns(line: str, start: int, end: int) -> list[str]:
    """Return patterns of up to three tokens before the span, two after, or one on each side, each containing a word."""
    left_tokens = _tokenize_context(line[max(start - _CONTEXT_CHARACTERS, 0) : start])
    right_tokens = _tokenize_context(line[end : end + _CONTEXT_CHARACTERS])
    window_sizes = ((1, 0), (2, 0), (3, 0), (0, 1), (0, 2), (1, 1))
    windows = (
        [*left_tokens[len(left_tokens) - num_left :], "<>", *right_tokens[:num_right]]
        for num_left, num_right in window_sizes
        if num_left <= len(left_tokens) and num_right <= len(right_tokens)
    )
    return [
        " ".join(window)
        for window in windows
        if any(token[0].isalpha() for token in window)
    ]


def _tokenize_context(text: str) -> list[str]:
    return [
        "0" if token.isdigit() else token
        for token in _CONTEXT_TOKEN.findall(text.lower())
    ]
