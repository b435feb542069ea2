"""Near-duplicate detection by SimHash (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Documents are reduced to distinct fingerprints, which are compared in tiles by Hamming distance and clustered into
connected components. Exact duplicates share a fingerprint, so they add no comparisons however many there are.
"""

from dataclasses import dataclass
from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablewright.llm.bloom import BlockedBloomFilter
from tablewright.llm.components import find_connected_components
from tablewright.llm.groups import with_group_aggregates
from tablewright.llm.hamming import find_hamming_edges
from tablewright.llm.texts import map_texts, row_key
from tablewright.operators.joins import Lookup
from tablewright.runtime import checkpoint

# Shingles per batch, small enough that the uint16 bit counts cannot overflow.
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class SimHash:
    """SimHash fingerprinting parameters and the maximum Hamming distance between near-duplicates."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return a signed long with the bits that are set in more than half of the shingles' XXH64 hashes.

        ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle is counted.
        A text shorter than a shingle is treated as one shingle, and a text with no words has fingerprint zero.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        num_shingles = len(words) - shingle_size + 1 if words else 0
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
            shifted = (
                words[start + shift : start + shift + _SHINGLE_BATCH_SIZE]
                for shift in range(shingle_size)
            )
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(self.seed)),
                "<u8",
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])

    def column(self) -> Column:
        """Return an expression that computes the fingerprint of the ``text`` column."""
        return map_texts(
            lambda texts: [self.fingerprint(text) for text in texts], "long"
        )


def find_near_copies(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long), ``component_id``, ``group_size`` and ``kept`` for each document.

    Texts are never truncated. Null and empty texts have fingerprint zero, which is matched like any other value.
    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null. Exactly
    one row per component is ``kept``, even if its id is duplicated. Rows are clustered by text only, never by id.
    Other columns are ignored. Empty input produces empty output.
    """
    return _cluster_near_duplicates(docs, simhash).select(
        "key.doc_id", "fingerprint", "component_id", "group_size", "kept"
    )


def drop_near_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Return the rows that ``find_near_copies`` marks as ``kept``, preserving all columns regardless of their names.

    Ties between rows with the same id and text are broken arbitrarily. Only possible near-duplicates are shuffled.
    """
    clustered = checkpoint(
        _cluster_near_duplicates(docs, simhash).select("key", "group_size", "kept")
    )
    duplicate_bloom = BlockedBloomFilter.of(
        clustered.filter(F.col("group_size") > 1).select("key")
    )
    keys_to_keep = duplicate_bloom.possible_hits(
        clustered.filter("kept").select("key"), F.col("key")
    )
    candidates = duplicate_bloom.possible_hits(docs, row_key()).select(
        row_key().alias("key"), F.struct("*").alias("row")
    )
    deduplicated = (
        candidates.dropDuplicates(["key"])
        .join(keys_to_keep, "key", "semi")
        .select("row.*")
    )
    return duplicate_bloom.sure_misses(docs, row_key()).union(deduplicated)


def _cluster_near_duplicates(docs: DataFrame, simhash: SimHash) -> DataFrame:
    fingerprints = docs.select(
        row_key().alias("key"), simhash.column().alias("fingerprint")
    )
    fingerprints = checkpoint(
        fingerprints.withColumn("serial", F.monotonically_increasing_id())
    )
    components = find_connected_components(
        find_hamming_edges(fingerprints, simhash.max_distance)
    ).withColumnRenamed("node", "fingerprint")
    clustered = (
        Lookup.of(components, ["fingerprint"])
        .attach(fingerprints)
        .withColumn("root", F.coalesce("root", "fingerprint"))
    )

    sort_key = F.struct(F.col("key.doc_id").isNull().alias("no_id"), "key", "serial")
    aggregations = {"group_size": (F.sum, F.lit(1)), "first": (F.min, sort_key)}
    return with_group_aggregates(clustered, "root", "serial", aggregations).withColumns(
        {
            "component_id": F.col("first.key.doc_id"),
            "kept": F.col("serial") == F.col("first.serial"),
        }
    )
