"""Pack sequences into windows from a length histogram using minimum bin slack (Gupta and Ho, 1999).

Runtime depends on the number of distinct lengths, which the window size bounds, and barely on the sequence count.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class PackingPattern:
    """A window layout used ``windows`` times. ``pieces`` maps each sequence length to its count per window."""

    pieces: Mapping[int, int]
    windows: int

    @property
    def load(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


def plan_splits(
    histogram: Mapping[int, int], capacity: int, max_padding: float
) -> dict[int, list[int]]:
    """Plan how to split each sequence length so that padding is at most the ``max_padding`` fraction plus one window.

    Usually nothing is split. But no packing helps if, for example, most sequences are just over half a window. Lengths
    in underfilled windows then have their leading power of two split off, since powers of two pack exactly.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    splits = {length: [length] for length in histogram}
    while True:
        part_counts = Counter()
        for length, parts in splits.items():
            part_counts.update(dict.fromkeys(parts, histogram[length]))
        plan = plan_packing_patterns(part_counts, capacity)
        underfilled = (
            pattern for pattern in plan if pattern.load * (1 + max_padding) < capacity
        )
        split_points = {
            part: 1 << part.bit_length() - 1
            for pattern in underfilled
            for part in pattern.pieces
            if part & part - 1
        }
        if not split_points or sum(pattern.windows for pattern in plan) <= math.ceil(
            total_tokens * (1 + max_padding) / capacity
        ):
            return splits
        for parts in splits.values():
            if split_point := split_points.get(parts[-1]):
                parts[-1:] = [split_point, parts[-1] - split_point]


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack all sequences in ``histogram``, whose lengths must be from 1 to ``capacity``.

    The hardest sequences to place should go first, while short ones remain to fill the gaps. Usually that means the
    longest, but it can be a large group of duplicates. Both orders are tried and the plan with fewer windows is kept.
    """
    dominant_length = max(
        sorted(histogram), key=lambda length: length * histogram[length], default=None
    )
    plans = (
        list(_generate_packing_patterns(histogram, capacity, priority_length))
        for priority_length in (None, dominant_length)
    )
    return min(plans, key=lambda plan: sum(pattern.windows for pattern in plan))


def _generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int, priority_length: int | None
) -> Iterator[PackingPattern]:
    """Greedily fill a window as tightly as possible, then repeat that pattern while enough sequences remain.

    Each window is seeded with as many ``priority_length`` sequences as fit, or the longest sequence if that is longer.
    """
    remaining = {
        length: count
        for length, count in sorted(histogram.items(), reverse=True)
        if count
    }
    while remaining:
        seed_length, seed_count = next(iter(remaining)), 1
        if (
            priority_length in remaining
            and priority_length
            * (
                priority_count := min(
                    remaining[priority_length], capacity // priority_length
                )
            )
            >= seed_length
        ):
            seed_length = priority_length
            seed_count = priority_count
        length_counts = solve_subset_sum(
            remaining | {seed_length: remaining[seed_length] - seed_count},
            capacity - seed_length * seed_count,
        )
        length_counts[seed_length] += seed_count
        num_windows = min(
            remaining[length] // count for length, count in length_counts.items()
        )
        for length, count in length_counts.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                del remaining[length]
        yield PackingPattern(
            dict(sorted(length_counts.items(), reverse=True)), num_windows
        )


def solve_subset_sum(available: Mapping[int, int], capacity: int) -> Counter[int]:
    """Return the count of each length that gives the largest sum up to ``capacity``, preferring earlier lengths.

    Bit ``s`` of the ``reachable`` bitset is set if some subset sums to ``s``. Each length's count is decomposed into
    batches of 1, 2, 4 and so on (binary splitting), from which any smaller count can be formed.
    """
    capacity_mask = (1 << capacity + 1) - 1
    reachable, steps = 1, []
    for length, count in available.items():
        if length > capacity:
            continue
        remaining_count = min(count, capacity // length)
        batch_size = 1
        while remaining_count:
            steps.append((length, batch_size, reachable))
            reachable |= (reachable << length * batch_size) & capacity_mask
            remaining_count -= batch_size
            batch_size = min(2 * batch_size, remaining_count)
        if reachable >> capacity:
            break

    remaining_sum = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, batch_size, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected_counts[length] += batch_size
            remaining_sum -= length * batch_size
    return selected_counts
