"""Tests for executor loss, which forces Spark to recompute that executor's shuffle output from lineage."""

import pytest

from tablewright.llm import bpe
from tablewright.llm.exact_dedup import find_exact_copies
from tablewright.llm.packing import pack_documents
from tablewright.llm.reports import BYTE_VOCABULARY
from tablewright.llm.simhash import find_near_copies
from tablewright.llm.tokenizing import resolve_vocabulary_path
from tests.llm.brute_force import VOCABULARY
from tests.llm.documents import generate_text

# These operators assign ids to rows or blocks, so their results could be wrong if a retry assigned different ids.
OPERATORS = {
    "exact_copies": find_exact_copies,
    "near_copies": find_near_copies,
    "packing": lambda docs: pack_documents(docs, VOCABULARY, window=128),
    "tokens": lambda docs: bpe.encode(
        docs,
        bpe.read_bpe_ranks(resolve_vocabulary_path(BYTE_VOCABULARY)),
        block_bytes=1000,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_recomputation(spark, documents, name):
    result_df = OPERATORS[name](
        documents([generate_text(seed % 20, 60) for seed in range(50)])
    )
    expected = sorted(result_df.collect())

    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_ids = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses().keySet()
    )
    last_shuffle_id = max(shuffle_ids)
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    assert tracker.getNumAvailableOutputs(last_shuffle_id) == 0

    assert sorted(result_df.collect()) == expected
    assert tracker.getNumAvailableOutputs(last_shuffle_id) > 0
