"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from typing import NamedTuple

import numpy as np


class _CandidateSegment(NamedTuple):
    start: int
    end: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower ``total_before``. These back-pointers keep the scan linear.
    lower: int


def find_maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return ``(start, end, score)`` for each maximal-scoring segment, ordered by position.

    These are the highest-scoring segment and, recursively, the highest-scoring segments to its left and right.
    Each segment has a positive score and cannot be shortened without lowering it.
    """
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores)])
    candidates: list[_CandidateSegment] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        total_before = float(prefix_sums[position])
        total_after = float(prefix_sums[position + 1])
        lower_index = len(candidates) - 1
        while True:
            while (
                lower_index >= 0
                and candidates[lower_index].total_before >= total_before
            ):
                lower_index = candidates[lower_index].lower
            if lower_index < 0 or candidates[lower_index].total_after >= total_after:
                break
            to_merge = candidates[lower_index]
            del candidates[lower_index:]
            start = to_merge.start
            total_before = to_merge.total_before
            lower_index = to_merge.lower
        candidates.append(
            _CandidateSegment(
                start, position + 1, total_before, total_after, lower_index
            )
        )
    return [
        (segment.start, segment.end, segment.total_after - segment.total_before)
        for segment in candidates
    ]
