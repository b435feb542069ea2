"""Connect all 64-bit fingerprints within a Hamming radius using exact, tiled comparison.

A tile holds fingerprints with the same popcount. The popcount difference is a lower bound on Hamming distance, so
tile pairs whose popcounts differ by more than the radius are never generated. Splitting fingerprints into segments
and summing the per-segment differences gives a tighter bound. Larger inputs use more segments, which limits the
number of tiles that each tile is compared with. The segment count and tile size do not affect the resulting
connectivity.
"""

import json
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.components import compute_local_star_edges
from tablewright.operators.joins import Lookup
from tablewright.runtime import checkpoint

TILE_SIZE = 2048
MAX_SEGMENTS = 16
MAX_NEIGHBOUR_CELLS = 1024
# Number of tile rows compared at once, chosen so that their XOR results fit in the CPU cache.
_STRIP_SIZE = 32


def find_hamming_edges(
    fingerprints: DataFrame,
    radius: int,
    tile_size: int = TILE_SIZE,
    num_segments: int | None = None,
) -> DataFrame:
    """Return ``(high, low)`` edges that connect any two ``fingerprint`` values (longs) within ``radius`` bits.

    Each tile pair emits a spanning forest of its matches rather than every matching pair.
    """
    distinct_df = checkpoint(fingerprints.select("fingerprint").distinct())
    num_segments = num_segments or _choose_segment_count(
        distinct_df.count(), radius, tile_size
    )
    bucketed_df = distinct_df.withColumn(
        "cell", _segment_popcounts(F.col("fingerprint"), num_segments)
    )
    cells = Lookup.of(
        bucketed_df.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_size).alias("parts")
        ),
        ["cell"],
    )
    tile_key = F.struct(
        "cell", F.pmod(F.xxhash64("fingerprint"), "parts").alias("part")
    ).alias("tile")
    tiles = checkpoint(
        cells.attach(bucketed_df)
        .groupBy(tile_key)
        .agg(F.collect_list("fingerprint").alias("members"))
    )

    pairs = _build_candidate_tile_pairs(
        cells.table, _enumerate_popcount_offsets(num_segments, radius)
    )
    pairs = pairs.join(tiles.toDF("left_tile", "left"), "left_tile")
    pairs = pairs.join(tiles.toDF("right_tile", "right"), "right_tile")
    return pairs.select("left", "right").mapInArrow(
        partial(_compare_tiles, radius=radius), "high long, low long"
    )


def _choose_segment_count(num_fingerprints: int, radius: int, tile_size: int) -> int:
    """Return the largest segment count at which a typical random fingerprint's cell still fills half a tile."""
    for num_segments in range(2, MAX_SEGMENTS + 1):
        expected_cell_size = (
            num_fingerprints / math.sqrt(math.pi * 64 / num_segments) ** num_segments
        )
        if (
            expected_cell_size < tile_size / 2
            or len(_enumerate_popcount_offsets(num_segments, radius))
            > MAX_NEIGHBOUR_CELLS
        ):
            return num_segments - 1
    return MAX_SEGMENTS


def _segment_popcounts(fingerprint: Column, num_segments: int) -> Column:
    boundaries = [64 * index // num_segments for index in range(num_segments + 1)]
    segments = (
        F.shiftrightunsigned(F.shiftleft(fingerprint, start), 64 - (end - start))
        for start, end in zip(boundaries, boundaries[1:])
    )
    return F.array(*map(F.bit_count, segments))


def _enumerate_popcount_offsets(num_segments: int, radius: int) -> list[list[int]]:
    """Return every vector of per-segment popcount differences whose L1 norm is at most ``radius``."""
    if num_segments == 0:
        return [[]]
    deltas = range(-radius, radius + 1)
    return [
        [delta, *rest]
        for delta in deltas
        for rest in _enumerate_popcount_offsets(num_segments - 1, radius - abs(delta))
    ]


def _build_candidate_tile_pairs(
    cells: DataFrame, offsets: list[list[int]]
) -> DataFrame:
    """Return each unordered pair of tiles that may contain a match, including self-pairs."""
    forward_offsets_json = json.dumps(
        [offset for offset in offsets if offset >= [0] * len(offset)]
    )
    shifted_cells = cells.withColumn(
        "offset",
        F.explode(F.from_json(F.lit(forward_offsets_json), "array<array<int>>")),
    )
    shifted_cells = shifted_cells.withColumn(
        "neighbour",
        F.zip_with("cell", "offset", lambda popcount, delta: popcount + delta),
    )
    pairs = shifted_cells.join(cells.toDF("neighbour", "neighbour_parts"), "neighbour")
    pairs = pairs.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    pairs = pairs.withColumn("left_tile", F.struct("cell", "part")).repartition(
        "left_tile"
    )
    pairs = pairs.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("neighbour_parts") - 1))
    )
    pairs = pairs.select(
        "left_tile",
        F.struct(F.col("neighbour").alias("cell"), "part").alias("right_tile"),
    )
    return pairs.filter(F.col("left_tile") <= F.col("right_tile"))


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"]):
            high, low = compute_local_star_edges(
                *_find_pairs_within_radius(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
            )
            yield pa.record_batch({"high": high, "low": low})


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    match_indices = []
    for start in range(0, len(left), _STRIP_SIZE):
        xor_bits = (left[start : start + _STRIP_SIZE, None] ^ right).view(np.uint64)
        match_indices.append(
            np.flatnonzero(np.bitwise_count(xor_bits) <= radius) + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(match_indices), len(right))
    return left[left_indices], right[right_indices]
