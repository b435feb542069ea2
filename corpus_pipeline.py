"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove exact and near duplicates, redact PII, then tokenize and pack the result.
Each stage reads the materialized output of the previous one, so losing an executor recomputes at most part of a stage.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Every stage reads ``doc_id`` and ``text``, treats null text as empty, never truncates text, and accepts null IDs,
duplicate rows and empty input. All but the last pass other columns through, regardless of their names or contents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.corpus import read_corpus_table, read_training_labels
from tablewright.llm.exact_dedup import drop_exact_duplicates
from tablewright.llm.packing import pack_documents
from tablewright.llm.pii import detect_pii
from tablewright.llm.reports import PACKING_VOCABULARY
from tablewright.llm.simhash import drop_near_duplicates
from tablewright.llm.tokenizing import resolve_vocabulary_path
from tablewright.llm.toxicity import fit_toxicity_model
from tablewright.runtime import create_scratch_folder
from tablewright.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``sf_dir`` and drop flagged documents. With no toxic labels, keep all."""
    return fit_toxicity_model(
        docs, read_training_labels(spark, sf_dir, "toxic")
    ).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest ID in each SimHash cluster."""
    return drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type, keeping all rows. Update ``n_chars``, if present, where the text changes."""
    return detect_pii(docs).redacted(
        length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a packed sequence."""
    chunks_df = pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY)
    ).withColumn("ids_crc32", F.crc32("ids"))
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to its own subdirectory of ``output_folder``, which defaults to a scratch directory.
    """
    output_folder = output_folder or create_scratch_folder(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_folder}/{name}")
        docs = spark.read.parquet(f"{output_folder}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder that gets one table per stage")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.corpus, args.output)


if __name__ == "__main__":
    main()
