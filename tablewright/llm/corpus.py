"""Read the tables of a corpus directory and split its labels into training and holdout sets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HOLDOUT_MODULUS = 5


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read ``<table_name>.parquet`` from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id``'s label is held out from training. False for a null ID, which matches no label."""
    return (F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)


def read_training_labels(
    spark: SparkSession, corpus_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (as ``label``) from the labels table, excluding held-out rows."""
    return (
        read_corpus_table(spark, corpus_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``. Null IDs and other label values are dropped; conflicts resolve to 1."""
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("label").cast("int")
    )
    valid_labels = valid_labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
