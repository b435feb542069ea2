"""Pack tokenized documents into training sequences with minimal padding.

Each document is split into context-length chunks and a remainder. ``min_slack`` builds a packing plan from the
histogram of chunk lengths, and the n-th chunk of a given length is assigned to the plan's n-th slot for that length.
Only the histogram and the plan, both bounded by the context length, are held on the driver.
"""

from collections import Counter
from collections.abc import Iterable
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.min_slack import PackingPattern, plan_splits, plan_packing_patterns
from tablewright.llm.texts import map_texts
from tablewright.llm.tokenizing import ID_BYTES, TextEncoder
from tablewright.runtime import checkpoint, materialize, get_shuffle_partitions

CONTEXT_LENGTH = 4096
EOS_TOKEN_ID = 2
MAX_PADDING_RATIO = 0.005


def pack_documents(
    docs: DataFrame,
    tokenizer_file: Path,
    window: int = CONTEXT_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize and chunk documents, then assign each chunk a sequence and an offset."""
    return assign_chunks_to_sequences(
        chunk_documents(docs, tokenizer_file, window, end_id), window
    )


def chunk_documents(
    docs: DataFrame,
    tokenizer_file: Path,
    window: int = CONTEXT_LENGTH,
    end_id: int = EOS_TOKEN_ID,
    max_padding_ratio: float = MAX_PADDING_RATIO,
) -> DataFrame:
    """Tokenize each document once, append ``end_id``, and split it into chunks that pack with minimal padding.

    A chunk that fits in ``window`` tokens is split further only if padding would otherwise exceed ``max_padding_ratio``.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens``, and ``ids`` encoded as little-endian uint32.
    Null or empty text yields only ``end_id``, and long text is never truncated. Each row is a separate document, even
    if its id is null or duplicated. Other columns are ignored. Empty input produces empty output.
    """
    chunks = materialize(_split_by_context_length(docs, tokenizer_file, window, end_id))
    split_plan = plan_splits(
        dict(chunks.groupBy("uncut_length").count().collect()),
        window,
        max_padding_ratio,
    )
    splits = (
        (length, offset, split_length)
        for length, split_lengths in split_plan.items()
        for offset, split_length in zip(
            accumulate(split_lengths, initial=0), split_lengths
        )
    )
    splits = _create_long_dataframe(
        docs.sparkSession, ["uncut_length", "skipped", "length"], splits
    )
    ids = F.substring(
        "ids",
        (F.col("skipped") * ID_BYTES + 1).cast("int"),
        (F.col("length") * ID_BYTES).cast("int"),
    )
    return chunks.join(F.broadcast(splits), "uncut_length").select(
        "doc_id",
        (F.col("start") + F.col("skipped")).alias("start"),
        "length",
        "doc_tokens",
        ids.alias("ids"),
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Add or overwrite ``sequence_id`` and ``offset`` on chunks with columns ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Chunks of equal length are assigned in a deterministic
    pseudo-random order; ties on id and start are broken arbitrarily. A length above ``window`` raises ``ValueError``.
    The input is scanned twice, so it should be materialized, as it is when it comes from ``chunk_documents``.
    """
    spark = chunks.sparkSession
    chunks = chunks.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"), F.col("length").cast("long")
    )
    # Each salt is a contiguous range of the sort key, so ranks do not depend on the number of salts.
    sort_key = F.xxhash64("piece.doc_id", "piece.start")
    num_salts = max(get_shuffle_partitions(spark) // 2, 1)
    chunks = chunks.withColumn(
        "salt", F.shiftright(F.shiftright(sort_key, 32) * num_salts, 32)
    )

    counts = checkpoint(chunks.groupBy("length", "salt").count())
    histogram = dict(counts.groupBy("length").sum("count").collect())
    if not all(length is not None and 0 < length <= window for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {window}")
    placements = _build_placement_table(spark, plan_packing_patterns(histogram, window))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    rank_offsets = counts.select("length", "salt", preceding_count.alias("opening"))
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy(
            sort_key, "piece.doc_id", "piece.start"
        )
    )
    ranked = chunks.join(rank_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("opening") + rank_in_salt - 1
    )

    assigned = ranked.join(F.broadcast(placements), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_window AS sequence_id",
        "first_offset + (rank - first_rank) % per_window * length AS offset",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, window: int = CONTEXT_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``tokens``, chunk start ``offsets`` and concatenated ``ids``.

    The ids are padded to ``window`` with ``pad_id``, unless the token count is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"), sorted_chunks.alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    num_bytes = (padded_length(F.col("tokens"), window) * ID_BYTES).cast("int")
    padded = F.rpad(ids, num_bytes, F.lit(pad_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        padded.alias("ids"),
    )


def padded_length(num_tokens: Column, window: int = CONTEXT_LENGTH) -> Column:
    """Return the length after padding: ``num_tokens`` if it is a power of two, otherwise ``window``."""
    return F.when(F.bit_count(num_tokens) == 1, num_tokens).otherwise(window)


def _split_by_context_length(
    docs: DataFrame, tokenizer_file: Path, window: int, end_id: int
) -> DataFrame:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Python workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})
    eos_bytes = end_id.to_bytes(ID_BYTES, "little")
    chunk_size = window * ID_BYTES

    def split_ids(ids: bytes) -> tuple[int, list[bytes]]:
        return len(ids) // ID_BYTES, [
            ids[start : start + chunk_size] for start in range(0, len(ids), chunk_size)
        ]

    def encode_and_split(texts: list[bytes]) -> list[tuple]:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(worker_state.value["tokenizer"])
        return [
            split_ids(ids + eos_bytes)
            for ids in worker_state.value["encoder"].encode(texts)
        ]

    tokenized = map_texts(encode_and_split, "doc_tokens long, pieces array<binary>")
    chunks = docs.select(F.col("doc_id").cast("long"), tokenized.alias("cut"))
    chunks = chunks.select(
        "doc_id",
        "cut.doc_tokens",
        F.posexplode_outer("cut.pieces").alias("index", "ids"),
    )
    start = F.col("index").cast("long") * window
    length = (F.octet_length("ids") / ID_BYTES).cast("long")
    return chunks.select(
        "doc_id",
        start.alias("start"),
        length.alias("uncut_length"),
        "doc_tokens",
        "ids",
    )


def _build_placement_table(
    spark: SparkSession, patterns: Iterable[PackingPattern]
) -> DataFrame:
    """Build one row per packing pattern and chunk length, with its rank range and its first sequence and offset."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, count in pattern.pieces.items():
            first_rank = assigned_counts[length]
            assigned_counts[length] += count * pattern.windows
            rows.append(
                (
                    length,
                    first_rank,
                    assigned_counts[length],
                    count,
                    sequence_id,
                    offset,
                )
            )
            offset += length * count
        sequence_id += pattern.windows
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "per_window",
        "first_sequence",
        "first_offset",
    ]
    return _create_long_dataframe(spark, column_names, rows)


def _create_long_dataframe(
    spark: SparkSession, column_names: list[str], rows: Iterable[tuple[int, ...]]
) -> DataFrame:
    schema = pa.schema(dict.fromkeys(column_names, pa.int64()))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_names, row)) for row in rows], schema)
    )
