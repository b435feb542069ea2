"""Distributed byte-level BPE using a global shuffle of distinct words.

1. Split texts into pre-tokens ("words") and pre-aggregate them per block of documents. Each block dictionary-encodes
   its words: it assigns each distinct word an index ("slot") and records the slot at each position.
2. Hash-partition the words so that all blocks' requests for a word reach the same bucket. Each distinct word in the
   corpus is then encoded only once.
3. Join the token IDs back to the blocks and reassemble the documents by position.

Each block requests a word only once, so frequent words do not become hot keys. Words and positions are shuffled in
compressed bundles of about two bytes per position; individual rows would be several times the size of the text.
"""

import base64
import zlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tablewright.llm.pretokens import PreTokenizer, splitter
from tablewright.llm.texts import text_bytes
from tablewright.runtime import get_shuffle_partitions

BLOCK_BYTES = 2**23

# ``destination`` is the shuffle key: the non-negative block ID for positions, or a negative hash bucket ID for words.
_BUNDLES = pa.schema(
    {
        "destination": pa.int64(),
        "block": pa.int64(),
        "slots": pa.binary(),
        "words": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": pa.list_(pa.int64()),
    }
)
_ANSWERS = pa.schema(
    {
        "destination": pa.int64(),
        "slots": pa.binary(),
        "id_counts": pa.binary(),
        "ids": pa.binary(),
    }
)
_ENCODED = pa.schema({"doc_id": pa.int64(), "ids": pa.list_(pa.int32())})
# This byte never occurs in UTF-8.
_WORD_SEPARATOR = b"\xff"
# Per-document overhead counted toward the block size, so that blocks of empty texts are also flushed.
_DOCUMENT_BYTES = 64
# Number of token IDs per row in the decode join, since per-row overhead far exceeds the cost of a lookup.
_RUN = 8
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def read_bpe_ranks(path: Path) -> dict[bytes, int]:
    """Read the mapping of token bytes to IDs from a ``.tiktoken`` file."""
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each document into ``doc_id`` and ``ids``, matching tiktoken on the full text without special tokens.

    Null and empty texts yield empty ``ids``. Rows are encoded independently, even with a null or duplicate ``doc_id``.
    A text longer than ``block_bytes`` yields an oversized block. Other columns are ignored. Empty input yields no rows.
    """
    spark = docs.sparkSession
    word_encoding = tiktoken.Encoding(
        "words", pat_str="(?s).+", mergeable_ranks=dict(ranks), special_tokens={}
    )
    broadcast_encoding = spark.sparkContext.broadcast(word_encoding)

    def encode_bucket(requests: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_word_bucket(requests, broadcast_encoding.value)

    # Sort so that a partition recomputed after executor loss produces the same blocks.
    texts_df = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    explode_fn = partial(
        _explode_words,
        split=splitter(),
        block_bytes=block_bytes,
        buckets=get_shuffle_partitions(spark),
    )
    # Both steps below reuse this shuffle, so the texts are scanned and pre-tokenized only once.
    grouped_bundles = texts_df.mapInArrow(
        explode_fn, from_arrow_schema(_BUNDLES)
    ).groupBy("destination")
    encoded_words_df = grouped_bundles.applyInArrow(
        encode_bucket, from_arrow_schema(_ANSWERS)
    )
    return grouped_bundles.cogroup(
        encoded_words_df.groupBy("destination")
    ).applyInArrow(_reassemble_block, from_arrow_schema(_ENCODED))


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Replace ``ids`` with its token bytes in ``decoded``, overwriting any such column and preserving the others.

    Null or empty ``ids`` decode to empty bytes, and a null or unknown ID to the replacement character. The lookup table
    is bounded by the vocabulary size and is broadcast, so each row's tokens stay contiguous and ordered with no shuffle.
    """
    vocab_table = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int64()),
            "bytes": pa.array(ranks.keys(), pa.binary()),
        }
    )
    vocab_df = F.broadcast(encoded_df.sparkSession.createDataFrame(vocab_table))

    rows_df = encoded_df.select(
        F.struct(F.lit(True).alias("_first"), *encoded_df.drop("ids", "decoded")).alias(
            "row"
        ),
        "ids",
    )
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.array_size("ids"), F.lit(1)), F.lit(_RUN)
    )
    id_chunks = F.transform(chunk_starts, lambda start: F.slice("ids", start, _RUN))
    tokens_df = rows_df.select("row", F.posexplode(id_chunks).alias("position", "run"))
    byte_cols = []
    for index in range(_RUN):
        joined_df = tokens_df.join(
            vocab_df.toDF("id", f"bytes{index}"),
            F.get("run", index) == F.col("id"),
            "left",
        )
        fallback = F.when(F.array_size("run") > index, F.lit(_UNKNOWN_TOKEN)).otherwise(
            F.lit(b"")
        )
        tokens_df = joined_df.drop("id")
        byte_cols = [*byte_cols, F.coalesce(f"bytes{index}", fallback)]
    tokens_df = tokens_df.select(
        F.when(F.col("position") == 0, F.col("row")).alias("row"),
        F.concat(*byte_cols).alias("decoded"),
    )
    schema = StructType([tokens_df.schema["row"]]).add("decoded", "binary")
    return (
        tokens_df.mapInArrow(_concatenate_tokens, schema)
        .select("row.*", "decoded")
        .drop("_first")
    )


class _DocumentBlock:
    """A block of documents, each dictionary-encoded as an array of word slots."""

    def __init__(self) -> None:
        self.slots: dict[str, int] = defaultdict(count().__next__)
        self.doc_ids: list[int | None] = []
        self.positions: list[np.ndarray] = []
        self.size = 0

    def add(self, doc_id: int | None, words: Sequence[str], size: int) -> None:
        self.doc_ids.append(doc_id)
        self.positions.append(
            np.fromiter(map(self.slots.__getitem__, words), np.uint32, len(words))
        )
        self.size += size

    def bundles(self, block_index: int, buckets: int) -> pa.RecordBatch:
        """Serialize the block as one row of positions plus one row of words per non-empty hash bucket."""
        words = np.array([word.encode() for word in self.slots], object)
        # Derive the block ID from its words so that it never receives token IDs for a different slot assignment.
        seed = TaskContext.get().partitionId() << 32 | block_index
        block_id = xxhash.xxh64_intdigest(_WORD_SEPARATOR.join(words), seed) >> 1
        doc_metadata = {
            "doc_ids": self.doc_ids,
            "word_counts": [len(slots) for slots in self.positions],
        }
        rows = [
            {
                "destination": block_id,
                "slots": _compress_ints(np.concatenate(self.positions)),
                **doc_metadata,
            }
        ]

        bucket_ids = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
        slots_by_bucket = np.argsort(bucket_ids, kind="stable")
        unique_bucket_ids, bucket_starts = np.unique(
            bucket_ids[slots_by_bucket], return_index=True
        )
        for bucket_id, slots in zip(
            unique_bucket_ids, np.split(slots_by_bucket, bucket_starts[1:])
        ):
            compressed_words = zstandard.compress(_WORD_SEPARATOR.join(words[slots]))
            rows.append(
                {
                    "destination": -1 - bucket_id,
                    "block": block_id,
                    "slots": _compress_ints(slots),
                    "words": compressed_words,
                }
            )
        return pa.RecordBatch.from_pylist(rows, _BUNDLES)


def _explode_words(
    batches: Iterator[pa.RecordBatch],
    split: PreTokenizer,
    block_bytes: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    block, block_counter = _DocumentBlock(), count()
    for batch in batches:
        for doc_id, text_scalar in zip(batch["doc_id"].to_pylist(), batch["text"]):
            text = text_scalar.as_py()
            block.add(doc_id, split(text), len(text) + _DOCUMENT_BYTES)
            if block.size >= block_bytes:
                yield block.bundles(next(block_counter), buckets)
                block = _DocumentBlock()
    if block.doc_ids:
        yield block.bundles(next(block_counter), buckets)


def _encode_word_bucket(
    requests: Iterator[pa.RecordBatch], encoding: tiktoken.Encoding
) -> Iterator[pa.RecordBatch]:
    """Encode the distinct words in one hash bucket and emit their token IDs keyed by requesting block."""
    cache: dict[bytes, bytes] = {}
    for batch in requests:
        for request in (
            batch.select(["block", "slots", "words"]).drop_null().to_pylist()
        ):
            words = zstandard.decompress(request["words"]).split(_WORD_SEPARATOR)
            for word in words:
                if word not in cache:
                    cache[word] = encoding.encode_to_numpy(
                        word.decode(), disallowed_special=()
                    ).tobytes()
            encoded_words = [cache[word] for word in words]
            ids = np.frombuffer(b"".join(encoded_words), np.uint32)
            id_counts = (
                np.fromiter(map(len, encoded_words), np.int64, len(encoded_words))
                // ids.itemsize
            )
            row_values = [
                request["block"],
                request["slots"],
                _compress_ints(id_counts),
                _compress_ints(ids),
            ]
            yield pa.record_batch([[value] for value in row_values], _ANSWERS)


def _reassemble_block(bundles: pa.Table, answers: pa.Table) -> pa.Table:
    """Rebuild the token IDs of each document in a block from its word positions and encoded words."""
    if not answers and bundles["destination"][0].as_py() < 0:
        return _ENCODED.empty_table()
    positions = _decompress_ints(bundles["slots"])
    slots = _decompress_ints(answers["slots"])
    if len(bundles) != 1 or (len(positions) and positions.max() >= len(slots)):
        raise RuntimeError(
            "a partition gave other rows when it was computed again; checkpoint the documents first"
        )

    id_counts = _decompress_ints(answers["id_counts"])
    lookup_indices = np.argsort(slots).astype(np.int32)[positions]
    ids_by_position = pa.ListArray.from_arrays(
        _counts_to_offsets(id_counts), _decompress_ints(answers["ids"])
    ).take(lookup_indices)
    doc_offsets = ids_by_position.offsets.take(
        _counts_to_offsets(bundles["word_counts"][0].values.to_numpy())
    )
    ids = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
    return pa.table([bundles["doc_ids"][0].values, ids], _ENCODED)


def _concatenate_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate token bytes across batches, starting a new output row at each non-null ``row``."""
    pending_batches: list[pa.RecordBatch] = []
    for batch in batches:
        row_starts = np.flatnonzero(batch["row"].is_valid())
        if len(row_starts):
            yield _join_tokens_by_row(
                pa.concat_batches([*pending_batches, batch[: row_starts[-1]]])
            )
            pending_batches = []
            batch = batch[row_starts[-1] :]
        pending_batches.append(batch)
    if pending_batches:
        yield _join_tokens_by_row(pa.concat_batches(pending_batches))


def _join_tokens_by_row(tokens: pa.RecordBatch) -> pa.RecordBatch:
    row_starts = np.flatnonzero(tokens["row"].is_valid())
    chunks_by_row = pa.ListArray.from_arrays(
        np.append(row_starts, len(tokens)), tokens["decoded"]
    )
    return pa.record_batch(
        {
            "row": tokens["row"].take(row_starts),
            "decoded": pc.binary_join(chunks_by_row, b""),
        }
    )


def _counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (all first bytes, then all second bytes, and so on) and compress them with zstd."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes()
    )


def _decompress_ints(column: pa.ChunkedArray) -> np.ndarray:
    """Decompress every row of a column and concatenate the integers into one array."""
    byte_planes = [
        np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(4, -1)
        for compressed in column.to_pylist()
    ]
    return (
        np.concatenate([np.empty((4, 0), np.uint8), *byte_planes], axis=1)
        .T.copy()
        .view("<i4")
        .ravel()
    )
