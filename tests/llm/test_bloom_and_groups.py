import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.bloom import BlockedBloomFilter
from tablewright.llm.components import (
    find_connected_components,
    compute_local_star_edges,
)
from tablewright.llm.groups import with_group_aggregates
from tests.llm.brute_force import connected_components
from tests.support import executed_plan, make_frame, collect_sorted_rows


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000))
    df = spark.range(120_000)
    hits_df = bloom.possible_hits(df, F.col("id"))
    assert hits_df.filter("id < 20000").count() == 20_000
    assert 20_000 < hits_df.count() < 20_300
    assert hits_df.count() + bloom.sure_misses(df, F.col("id")).count() == 120_000
    assert "hashpartitioning" not in executed_plan(hits_df)


def test_bloom_filter_respects_max_blocks_without_false_negatives(spark):
    bloom = BlockedBloomFilter.of(spark.range(20_000), max_blocks=4)
    assert bloom.blocks.count() == 4
    assert bloom.possible_hits(spark.range(20_000), F.col("id")).count() == 20_000


def test_skewed_group_is_spread_across_partitions(spark_without_broadcasts):
    session = spark_without_broadcasts.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    skewed_df = session.range(30_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS kind")
    group_sizes_df = with_group_aggregates(
        skewed_df, "kind", "id", {"size": (F.sum, F.lit(1))}
    )
    result = group_sizes_df.select(
        "size", F.spark_partition_id().alias("task")
    ).toPandas()
    assert result["size"].value_counts().to_dict() == {1: 20_000, 10_000: 10_000}
    assert result["task"].value_counts().max() < 3_000


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_connected_components_of_chain_star_and_random_edges(request, session):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1012), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((2050, leaf) for leaf in range(2000, 2100) if leaf != 2050),
    ]
    edges += [tuple(rng.sample(range(-100, 100), 2)) for _ in range(60)]
    edges_df = make_frame(
        request.getfixturevalue(session),
        "high long, low long",
        [(max(e), min(e)) for e in edges * 2],
    )
    assert dict(
        collect_sorted_rows(find_connected_components(edges_df))
    ) == connected_components(edges)


def test_local_star_edges_preserve_connected_components():
    left, right = np.random.default_rng(0).integers(-200, 200, (2, 220))
    roots = connected_components(list(zip(left.tolist(), right.tolist())))
    assert dict(zip(*compute_local_star_edges(left, right))) == {
        node: root for node, root in roots.items() if node != root
    }
