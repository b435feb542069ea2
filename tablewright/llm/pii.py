"""Detect PII by bootstrapping from seeds (based on Agichtein and Gravano, "Snowball", 2000).

Fixed rules match email addresses, IP addresses, card numbers and phone numbers. The words around these seeds yield
context patterns such as ``call me at <>``. Patterns and the distinct values they match form a bipartite graph, over
which confidence is propagated iteratively: a pattern is scored from its values, and a value takes the score of its best
pattern. A value supported by one trusted pattern is then detected wherever it occurs and helps score other patterns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.bloom import BlockedBloomFilter
from tablewright.llm.mentions import MENTIONS_SCHEMA, OTHER_KIND, find_mentions
from tablewright.llm.texts import decode_utf8, map_texts, row_key
from tablewright.operators.joins import Lookup
from tablewright.runtime import checkpoint


@dataclass(frozen=True)
class BootstrapParams:
    """Bootstrapping parameters. ``doubt`` is a smoothing pseudocount of non-PII values added to every pattern."""

    rounds: int = 3
    min_confidence: float = 0.8
    doubt: float = 2.0


@dataclass(frozen=True)
class PiiResult:
    """Result of ``detect_pii``. ``patterns`` holds the trusted patterns: ``pattern``, ``instances``, ``support``."""

    docs: DataFrame
    mentions: DataFrame
    patterns: DataFrame
    discovered: Lookup

    def spans(self) -> DataFrame:
        """Return ``doc_id`` and ``spans`` per document. Each span has ``kind``, and ``start`` and ``end`` in code points.

        Spans are ordered by kind (email, ip, card, phone, then the discovered ``identifier``) and start.
        """
        return self._spans_by_key().select("key.doc_id", "spans")

    def redacted(self, length_column: str | None = None) -> DataFrame:
        """Return all rows and columns, with each span in ``text`` replaced by a placeholder such as ``[EMAIL]``.

        Overlapping spans are merged, and ``length_column`` is updated with the new character count. Rows without PII
        are unchanged, and a Bloom filter keeps almost all of them out of the shuffle.
        """
        spans_lookup = Lookup.of(
            self._spans_by_key().filter(F.size("spans") > 0).dropDuplicates(["key"]),
            ["key"],
        )
        bloom = BlockedBloomFilter.of(spans_lookup.table.select("key"))
        candidates = bloom.possible_hits(self.docs, row_key())
        candidates = candidates.select(
            row_key().alias("key"), F.struct("*").alias("row")
        )
        masked_text = F.arrow_udf(_mask_batch, "string")(
            F.col("row.text").cast("binary"), "spans"
        )
        redacted_row = F.col("row").withField("text", masked_text)
        if length_column:
            length = F.length(masked_text).cast(
                self.docs.schema[length_column].dataType
            )
            redacted_row = redacted_row.withField(length_column, length)
        row = F.when(F.col("spans").isNull(), F.col("row")).otherwise(redacted_row)
        redacted_docs = spans_lookup.attach(candidates).select(row.alias("row"))
        return bloom.sure_misses(self.docs, row_key()).union(
            redacted_docs.select("row.*")
        )

    def _spans_by_key(self) -> DataFrame:
        seed_spans = F.transform(
            F.filter("mentions", lambda mention: mention.kind != OTHER_KIND),
            _to_span_struct,
        )
        joined = self.discovered.attach(
            self.mentions.select("key", seed_spans.alias("seeds"))
        )
        return joined.select(
            "key", F.coalesce(F.concat("seeds", "discovered"), "seeds").alias("spans")
        )


def detect_pii(
    docs: DataFrame,
    known_identifiers: DataFrame | None = None,
    settings: BootstrapParams = BootstrapParams(),
) -> PiiResult:
    """Detect PII in texts of any length. ``known_identifiers`` can supply extra seeds in a ``value`` column.

    Null and empty texts have no spans and are left unchanged. A value counts once per pattern, so duplicate documents
    add no evidence. Each row gets its own result, even if its id is null or duplicated. Other columns are ignored.
    Empty input produces empty output.
    """
    mentions = map_texts(
        lambda texts: [find_mentions(text) for text in texts], MENTIONS_SCHEMA
    )
    mentions = checkpoint(
        docs.select(row_key().alias("key"), mentions.alias("mentions"))
    )
    exploded = mentions.select("key", F.explode("mentions").alias("mention"))

    seeds = exploded.filter(F.col("mention.kind") != OTHER_KIND).select(
        "mention.instance"
    )
    if known_identifiers is not None:
        seeds = seeds.union(
            known_identifiers.dropna(subset="value").select(F.xxhash64("value"))
        )
    edges = exploded.select(
        "mention.instance", F.explode("mention.patterns").alias("pattern")
    ).distinct()
    patterns, accepted_instances = _bootstrap(checkpoint(edges), seeds, settings)

    candidates = exploded.filter(F.col("mention.kind") == OTHER_KIND)
    candidates = candidates.select(
        "key", "mention.instance", _to_span_struct(F.col("mention")).alias("span")
    )
    discovered = (
        accepted_instances.attach(candidates).dropna(subset="confidence").groupBy("key")
    )
    discovered = discovered.agg(F.sort_array(F.collect_set("span")).alias("discovered"))
    return PiiResult(docs, mentions, patterns, Lookup.of(discovered, ["key"]))


def _bootstrap(
    edges: DataFrame, seeds: DataFrame, settings: BootstrapParams
) -> tuple[DataFrame, Lookup]:
    """Return the trusted patterns and a lookup of the accepted instances with their ``confidence``."""
    if settings.rounds < 1:
        raise ValueError("bootstrapping takes at least one round")
    accepted_instances = seed_instances = Lookup.of(
        seeds.distinct().withColumn("confidence", F.lit(1.0)), ["instance"]
    )
    # Leave-one-out: score each instance from the pattern's other instances, so it cannot raise its own confidence.
    smoothed_count = F.col("instances") - 1 + settings.doubt
    for _ in range(settings.rounds):
        weighted_edges = accepted_instances.attach(edges).fillna({"confidence": 0.0})
        patterns = (
            weighted_edges.groupBy("pattern")
            .agg(F.count("*").alias("instances"), F.sum("confidence").alias("support"))
            .filter(
                _round_confidence(F.col("support") / smoothed_count)
                >= settings.min_confidence
            )
        )
        trusted_patterns = Lookup.of(patterns, ["pattern"])

        confidence = _round_confidence(
            (F.col("support") - F.col("confidence")) / smoothed_count
        ).alias("confidence")
        scored = trusted_patterns.attach(weighted_edges).select("instance", confidence)
        scored = scored.filter(F.col("confidence") >= settings.min_confidence).union(
            seed_instances.table
        )
        accepted_instances = Lookup.of(
            scored.groupBy("instance").agg(F.max("confidence").alias("confidence")),
            ["instance"],
        )
    return trusted_patterns.table, accepted_instances


def _round_confidence(confidence: Column) -> Column:
    """Round off floating-point error that depends on summation order."""
    return F.round(confidence, 9)


def _to_span_struct(mention: Column) -> Column:
    return F.struct(*(mention[name].alias(name) for name in ("kind", "start", "end")))


def _mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    masked = (
        (
            _mask_spans(decode_utf8(text.as_py()), doc_spans.as_py())
            if doc_spans.is_valid
            else None
        )
        for text, doc_spans in zip(texts, spans)
    )
    return pa.array(masked, pa.string(), size=len(texts))


def _mask_spans(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
