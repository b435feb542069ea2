"""Exact deduplication by progressive refinement.

Documents are grouped by length, then by a prefix hash where lengths collide, and finally by a SHA-256 of the full
text where both collide. The colliding keys are applied to the scan as a Bloom filter, so the texts themselves are
never shuffled for comparison. A false positive only costs one extra hash.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.bloom import BlockedBloomFilter
from tablewright.llm.groups import with_group_aggregates
from tablewright.llm.texts import text_bytes
from tablewright.operators.joins import Lookup
from tablewright.runtime import checkpoint

PREFIX_BYTES = 256


def find_exact_copies(
    docs: DataFrame,
    prefix_bytes: int = PREFIX_BYTES,
    carry: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` expressions for each document.

    Texts of any length are duplicates if they are byte-identical; a null text equals an empty one. The row with the
    largest ID is kept, and a null ID sorts lowest. Every row counts towards ``group_size``, and exactly one row per
    group is ``kept``, even if its ID is not unique. Other columns are ignored. Empty input returns no rows.
    """
    carry = carry or {}
    carried = F.struct(*(value.alias(name) for name, value in carry.items())).alias(
        "carried"
    )
    doc_keys = checkpoint(
        docs.select(
            F.col("doc_id").cast("long"), *_prefilter_key_columns(prefix_bytes), carried
        )
    )
    collision_filter = _build_collision_filter(doc_keys)

    unique_docs = collision_filter.sure_misses(
        doc_keys, F.col("length"), F.col("prefix_hash")
    )
    unique_docs = unique_docs.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1), "kept": F.lit(True)}
    )
    resolved_docs = _settle(
        collision_filter.possible_hits(docs, *_prefilter_key_columns(prefix_bytes)),
        carried,
    )
    output_columns = ["doc_id", "keep_id", "group_size", "kept", "carried.*"]
    return resolved_docs.select(*output_columns).union(
        unique_docs.select(*output_columns)
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_bytes: int = PREFIX_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_copies`` keeps, with all input columns unchanged regardless of their names."""
    collision_filter = _build_collision_filter(
        checkpoint(docs.select(*_prefilter_key_columns(prefix_bytes)))
    )
    resolved_docs = _settle(
        collision_filter.possible_hits(docs, *_prefilter_key_columns(prefix_bytes)),
        F.struct("*").alias("carried"),
    )
    return collision_filter.sure_misses(
        docs, *_prefilter_key_columns(prefix_bytes)
    ).union(resolved_docs.filter("kept").select("carried.*"))


def _prefilter_key_columns(prefix_bytes: int) -> list[Column]:
    prefix = F.substring(text_bytes(), 1, prefix_bytes)
    return [
        F.octet_length(text_bytes()).alias("length"),
        F.xxhash64(prefix).alias("prefix_hash"),
    ]


def _build_collision_filter(doc_keys: DataFrame) -> BlockedBloomFilter:
    """Build a Bloom filter of the (length, prefix hash) keys shared by multiple documents."""
    duplicate_lengths = Lookup.of(_find_duplicate_keys(doc_keys, "length"), ["length"])
    candidate_keys = (
        duplicate_lengths.attach(doc_keys.select("length", "prefix_hash"))
        .dropna(subset="count")
        .drop("count")
    )
    return BlockedBloomFilter.of(
        _find_duplicate_keys(candidate_keys, "length", "prefix_hash").drop("count")
    )


def _find_duplicate_keys(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).count().filter(F.col("count") > 1)


def _settle(docs: DataFrame, carried: Column) -> DataFrame:
    """Group documents by their full-text hash and select the row to keep from each group."""
    digest = F.unhex(F.sha2(text_bytes(), 256)).alias("digest")
    row_id = F.monotonically_increasing_id().alias("serial")
    hashed_docs = checkpoint(
        docs.select(F.col("doc_id").cast("long"), digest, row_id, carried)
    )
    aggregates = {
        "group_size": (F.sum, F.lit(1)),
        "survivor": (F.max, F.struct("doc_id", "serial")),
    }
    return with_group_aggregates(
        hashed_docs, "digest", "serial", aggregates
    ).withColumns(
        {
            "keep_id": F.col("survivor.doc_id"),
            "kept": F.col("serial") == F.col("survivor.serial"),
        }
    )
