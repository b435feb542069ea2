"""Reports that run each operator with its default settings on a full table from a corpus folder.

Large outputs are reported as checksums, so that two runs or two implementations are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.llm import bpe, toxicity
from tablewright.llm.corpus import read_corpus_table, is_held_out, read_training_labels
from tablewright.llm.exact_dedup import find_exact_copies
from tablewright.llm.mentions import SEED_KINDS
from tablewright.llm.packing import chunk_documents, assign_chunks_to_sequences
from tablewright.llm.pii import detect_pii
from tablewright.llm.quality import compute_document_statistics, fit_quality_model
from tablewright.llm.simhash import find_near_copies
from tablewright.llm.texts import text_bytes
from tablewright.llm.tokenizing import resolve_vocabulary_path
from tablewright.llm.top_k import quantize_embeddings, top_k_by_inner_product
from tablewright.llm.url_filter import ALLOW, BLOCK, classify_urls
from tablewright.operators.reshape import create_literal_dataframe

PACKING_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
EMBEDDING_SCALE = 64
QUERY_SAMPLE_MODULUS = 20
NUM_NEIGHBOURS = 20
# Default URL allow/block rules.
URL_RULES = (
    {"verdict": ALLOW, "host": "com", "path": "/"},
    {"verdict": BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": BLOCK, "host": "net", "path": "/es/"},
    {"verdict": BLOCK, "host": "net", "path": "/fr/"},
)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training labels and return each document's toxicity score and significant passages (``start:end``)."""
    docs = read_corpus_table(spark, folder, "documents")
    scored = toxicity.fit_toxicity_model(
        docs, read_training_labels(spark, folder, "toxic")
    ).score(docs)
    passages = _format_spans(F.col("passages"), "start", "end").alias("passages")
    return scored.select(*_prediction_columns(toxicity.THRESHOLD), passages)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 neighbors by quantized inner product for each embedding whose id is a multiple of 20."""
    vectors = quantize_embeddings(
        read_corpus_table(spark, folder, "embeddings"), EMBEDDING_SCALE
    )
    return top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_MODULUS == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict and matching rule from ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_literal_dataframe(
        spark, StructType.fromDDL("host string, path string, verdict string"), URL_RULES
    )
    return classify_urls(read_corpus_table(spark, folder, "pages"), rules)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group and the checksum of its text."""
    return find_exact_copies(
        read_corpus_table(spark, folder, "documents"),
        carry={"text_sha256": F.sha2(text_bytes(), 256)},
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and the checksum of its token ids."""
    chunks = chunk_documents(
        read_corpus_table(spark, folder, "documents"),
        resolve_vocabulary_path(PACKING_VOCABULARY),
    )
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the training labels and return each document's probability of being high-quality prose."""
    doc_stats = compute_document_statistics(
        read_corpus_table(spark, folder, "documents")
    )
    model = fit_quality_model(doc_stats, read_training_labels(spark, folder, "quality"))
    return model.score(doc_stats).select(*_prediction_columns(QUALITY_THRESHOLD))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII span count per rule, a checksum of those spans, and all spans including discovered ones."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return (
        detect_pii(read_corpus_table(spark, folder, "documents"))
        .spans()
        .select(
            "doc_id",
            *(
                F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
                for kind in SEED_KINDS
            ),
            F.sha2(
                _format_spans(
                    filter_spans_by_kind(*SEED_KINDS), "kind", "start", "end"
                ),
                256,
            ).alias("base_sha256"),
            _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        )
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte-level BPE token count and checksums of its token ids and decoded text."""
    ranks = bpe.read_bpe_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
    encoded = bpe.encode(
        read_corpus_table(spark, folder, "documents"), ranks
    ).withColumns(
        {
            "n_tokens": F.size("ids").cast("long"),
            "ids_sha256": F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256),
        }
    )
    return (
        bpe.decode(encoded, ranks)
        .withColumn("decoded_sha256", F.sha2("decoded", 256))
        .drop("decoded")
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and its near-duplicate cluster."""
    clusters = find_near_copies(read_corpus_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _prediction_columns(threshold: float) -> list[Column]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        F.col("doc_id"),
        is_held_out().alias("held_out"),
        F.col("score"),
        predicted.alias("predicted"),
    ]


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
