"""Exact top-k search by inner product, through distributed histogram selection.

Each query block is multiplied with each candidate block, but the full score matrix is never shuffled or sorted.
Each pass builds score histograms and narrows every query's range to the bin containing its k-th score, until the bin
width is 1. A final pass selects the candidates that score at least that value.
"""

import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.runtime import checkpoint, get_shuffle_partitions

# Inner products below this limit are exact in doubles, which multiply much faster than longs.
_MAX_EXACT_DOUBLE_INT = 2**53
_MAX_SCORE = 2**60
_QUERY_BATCH_SIZE = 32


@dataclass(frozen=True)
class BlockingParams:
    """Tuning parameters: rows per block, and ``2**bin_bits`` bins per histogram. They do not affect the results."""

    queries: int = 1024
    candidates: int = 8192
    bin_bits: int = 8


def quantize_embeddings(embeddings: DataFrame, scale: float) -> DataFrame:
    """Return ``vec_id`` and ``vector``, which is ``embedding`` multiplied by ``scale`` and rounded down to longs.

    Rows whose embedding is null or has a null, NaN or infinite component are dropped.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return embeddings.filter(is_finite).select("vec_id", vector.alias("vector"))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    blocking: BlockingParams = BlockingParams(),
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer ``vector``; other columns are ignored. Self-matches (same id) are
    excluded, and ties are broken by the smaller id. A query with fewer than ``k`` candidates returns all of them, so an
    empty input returns no rows. Rows with a null id, vector or component are dropped. Duplicate ids keep the greatest
    vector, and shorter vectors are zero-padded. Raises ``ValueError`` if a score could overflow a long.
    """
    queries = _Vectors.of(queries)
    candidates = _Vectors.of(candidates)
    grid = _Grid.of(queries, candidates, blocking)

    range_bits = grid.bound.bit_length() + 1
    lower_bounds = queries.rows.select(
        F.col("vec_id").alias("query_id"),
        F.lit(-grid.bound).cast("long").alias("floor"),
    )
    while range_bits > 0:
        width_bits = max(range_bits - blocking.bin_bits, 0)
        build_histograms = partial(
            _build_top_score_histograms,
            k=k,
            bins=2 ** (range_bits - width_bits),
            width_bits=width_bits,
        )
        lower_bounds = checkpoint(
            _find_kth_score_bins(
                grid.scan(
                    lower_bounds,
                    build_histograms,
                    "query_id long, floor long, count long",
                ),
                k,
            )
        )
        range_bits = width_bits

    top_candidates = grid.scan(
        lower_bounds,
        partial(_select_top_k_candidates, k=k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


@dataclass(frozen=True)
class _Vectors:
    rows: DataFrame
    count: int
    dimensions: int
    longest: float

    @classmethod
    def of(cls, df: DataFrame) -> "_Vectors":
        vectors = df.select(
            F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
        )
        vectors = vectors.filter(
            F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
        )
        vectors = checkpoint(
            vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
        )
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
        )
        count, dimensions, max_norm = vectors.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        return cls(vectors, count, dimensions or 0, max_norm or 0.0)

    def block_count(self, block_size: int) -> int:
        return max(math.ceil(self.count / block_size), 1)


@dataclass(frozen=True)
class _ScoreBlock:
    """Scores for a batch of queries against one candidate block, with candidates sorted by id."""

    query_ids: np.ndarray
    floors: np.ndarray
    candidate_ids: np.ndarray
    above_floor: np.ndarray


@dataclass(frozen=True)
class _Grid:
    """The cross product of query blocks and candidate blocks. No score exceeds ``bound`` in absolute value."""

    queries: DataFrame
    query_blocks: int
    candidates: DataFrame
    candidate_blocks: int
    bound: int

    @classmethod
    def of(
        cls, queries: _Vectors, candidates: _Vectors, blocking: BlockingParams
    ) -> "_Grid":
        # Cauchy-Schwarz bound, with a margin for rounding error in the norms.
        bound = math.ceil(queries.longest * candidates.longest * (1 + 1e-9)) + 1
        if bound > _MAX_SCORE:
            raise ValueError(
                "inner products of these vectors may overflow a long; use a smaller scale"
            )
        dimensions = max(queries.dimensions, candidates.dimensions)
        num_candidate_blocks = candidates.block_count(blocking.candidates)
        blocks_df = candidates.rows.withColumn(
            "candidate_block", _hash_to_block("vec_id", num_candidate_blocks)
        )
        blocks_df = blocks_df.groupBy("candidate_block").applyInArrow(
            lambda table: _serialize_candidate_block(table, dimensions),
            "candidate_block long, packed binary",
        )
        queries_df = queries.rows.withColumnRenamed("vec_id", "query_id")
        return cls(
            queries_df,
            queries.block_count(blocking.queries),
            checkpoint(blocks_df),
            num_candidate_blocks,
            bound,
        )

    def scan(
        self,
        lower_bounds: DataFrame,
        report: Callable[[_ScoreBlock], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Score all pairs relative to each query's lower bound (``floor``) and apply ``report`` to each score block."""
        queries = self.queries.join(lower_bounds, "query_id")
        queries = queries.groupBy(
            _hash_to_block("query_id", self.query_blocks).alias("query_block")
        )
        queries = queries.agg(
            F.collect_list(F.struct("query_id", "floor", "vector")).alias("queries")
        )

        join_keys = ["query_block", "candidate_block"]
        num_partitions = min(
            get_shuffle_partitions(lower_bounds.sparkSession),
            self.query_blocks * self.candidate_blocks,
        )
        left = queries.withColumn(
            "candidate_block", _explode_block_ids(self.candidate_blocks)
        ).repartition(num_partitions, *join_keys)
        right = self.candidates.withColumn(
            "query_block", _explode_block_ids(self.query_blocks)
        ).repartition(num_partitions, *join_keys)
        number_type = np.float64 if self.bound < _MAX_EXACT_DOUBLE_INT else np.int64
        block_pairs = left.join(right.hint("merge"), join_keys).select(
            "queries", "packed"
        )
        return block_pairs.mapInArrow(
            partial(_score_pairs, report=report, number_type=number_type), schema
        )


def _hash_to_block(id_column: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(id_column), F.lit(num_blocks))


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))


def _find_kth_score_bins(histograms: DataFrame, k: int) -> DataFrame:
    """Return the lower edge of the bin containing each query's k-th score, or its lowest score if it has fewer."""
    merged = histograms.groupBy("query_id", "floor").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("query_id").orderBy(F.desc("floor"))
    ) - F.col("count")
    top_bins = merged.withColumn("higher", count_above).filter(F.col("higher") < k)
    return top_bins.groupBy("query_id").agg(F.min("floor").alias("floor"))


def _to_numpy_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dimensions), np.int64)
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _serialize_candidate_block(table: pa.Table, dimensions: int) -> pa.Table:
    """Serialize a candidate block with the smallest integer dtype that fits, as it is sent to every query block."""
    table = table.sort_by("vec_id")
    matrix = _to_numpy_matrix(table["vector"].combine_chunks(), dimensions)
    min_dtype = np.min_scalar_type(min(matrix.min(initial=-1), ~matrix.max(initial=0)))
    buffer = io.BytesIO()
    np.savez(buffer, ids=table["vec_id"].to_numpy(), matrix=matrix.astype(min_dtype))
    return pa.table(
        {"candidate_block": table["candidate_block"][:1], "packed": [buffer.getvalue()]}
    )


def _score_pairs(
    batches: Iterator[pa.RecordBatch],
    report: Callable[[_ScoreBlock], pa.RecordBatch],
    number_type: type,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for queries, serialized_block in zip(batch["queries"], batch["packed"]):
            block = np.load(io.BytesIO(serialized_block.as_py()))
            candidate_ids = block["ids"]
            candidate_matrix = block["matrix"].astype(number_type)
            query_ids, lower_bounds = (
                queries.values.field(name).to_numpy() for name in ("query_id", "floor")
            )
            query_matrix = _to_numpy_matrix(
                queries.values.field("vector"), candidate_matrix.shape[1]
            ).astype(number_type)
            for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
                query_slice = slice(start, start + _QUERY_BATCH_SIZE)
                relative_scores = (
                    query_matrix[query_slice] @ candidate_matrix.T
                ).astype(np.int64)
                relative_scores -= lower_bounds[query_slice, None]
                _, rows, columns = np.intersect1d(
                    query_ids[query_slice], candidate_ids, True, return_indices=True
                )
                relative_scores[rows, columns] = -1
                yield report(
                    _ScoreBlock(
                        query_ids[query_slice],
                        lower_bounds[query_slice],
                        candidate_ids,
                        relative_scores,
                    )
                )


def _build_top_score_histograms(
    scores: _ScoreBlock, k: int, bins: int, width_bits: int
) -> pa.RecordBatch:
    """Build each query's score histogram starting at its lower bound, with an overflow bin for higher scores.

    Bins below the block's local k-th score cannot contain the global k-th score, so they are not emitted.
    """
    bin_indices = np.clip(scores.above_floor >> width_bits, -1, bins)
    bin_indices += 1 + (bins + 2) * np.arange(len(bin_indices))[:, None]
    counts = np.bincount(
        bin_indices.ravel(), minlength=(bins + 2) * len(bin_indices)
    ).reshape(-1, bins + 2)[:, 1:]
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, columns = np.nonzero((counts > 0) & (count_above < k))
    bin_edges = scores.floors[rows] + (columns << width_bits)
    return pa.record_batch(
        {
            "query_id": scores.query_ids[rows],
            "floor": bin_edges,
            "count": counts[rows, columns],
        }
    )


def _select_top_k_candidates(scores: _ScoreBlock, k: int) -> pa.RecordBatch:
    """Select candidates above the k-th score, plus the k ties with the smallest ids. No others can be in the top k."""
    rows, columns = np.nonzero(scores.above_floor >= 0)
    excess = scores.above_floor[rows, columns]
    preceding_ties = np.cumsum(excess == 0) - (excess == 0)
    is_eligible = (excess > 0) | (
        preceding_ties - preceding_ties[np.searchsorted(rows, rows)] < k
    )
    rows = rows[is_eligible]
    columns = columns[is_eligible]
    excess = excess[is_eligible]
    arrays = [
        scores.query_ids[rows],
        scores.candidate_ids[columns],
        scores.floors[rows] + excess,
    ]
    return pa.record_batch(arrays, ["query_id", "vec_id", "score"])
