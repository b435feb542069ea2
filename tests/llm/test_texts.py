import pytest

from tablewright.llm.texts import (
    BATCH_BYTES_CONFIG_KEY,
    SLICE_BYTES,
    map_texts,
    configure_arrow_batch_size,
)
from tests.support import collect_sorted_rows

TEXT_BYTES = SLICE_BYTES // 4


def make_long_texts(session):
    return session.range(12, numPartitions=1).selectExpr(
        "id", f"repeat('x', {TEXT_BYTES} + int(id)) AS text"
    )


def test_arrow_batch_size_is_about_one_slice(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    first_rows_df = make_long_texts(session).mapInArrow(
        lambda batches: (batch[:1] for batch in batches), "id long, text string"
    )
    assert collect_sorted_rows(first_rows_df.select("id")) == [(0,), (4,), (8,)]


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"


@pytest.mark.parametrize(("batch_bytes", "texts_at_once"), [("1k", 1), ("32m", 4)])
def test_map_texts_slices_batches_without_splitting_texts(
    spark, batch_bytes, texts_at_once
):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, batch_bytes)
    sizes_col = map_texts(
        lambda texts: [(len(text), len(texts)) for text in texts],
        "size long, together long",
    )
    result_df = (
        make_long_texts(session)
        .select("id", sizes_col.alias("seen"))
        .select("id", "seen.*")
    )
    assert collect_sorted_rows(result_df) == [
        (row_id, TEXT_BYTES + row_id, texts_at_once) for row_id in range(12)
    ]
