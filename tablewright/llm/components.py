"""Connected components of a graph with long node IDs."""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import Lookup
from tablewright.operators.reshape import to_struct_array
from tablewright.runtime import checkpoint

EDGES_PER_TASK = 250_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the smallest node in its connected component.

    Each edge points from a node ``high`` to a smaller node ``low``. Large-star and small-star steps alternate until
    every edge ends at a root (Kiveris et al., "Connected components in MapReduce and beyond", 2014). Each step is an
    aggregation and a join that salts hot keys, so no task holds all neighbours of a node.
    """
    edges = checkpoint(edges)
    num_partitions = max(
        math.ceil(edges.count() / EDGES_PER_TASK),
        edges.sparkSession.sparkContext.defaultParallelism,
    )
    while True:
        neighbourhoods = Lookup.of(
            _summarize_neighbourhoods(edges).coalesce(num_partitions), ["low"]
        )
        if neighbourhoods.table.filter("unsettled").isEmpty():
            return neighbourhoods.table.select(
                F.col("low").alias("node"), F.col("least").alias("root")
            )
        large_star_edges = checkpoint(
            neighbourhoods.attach(edges).select("high", F.col("least").alias("low"))
        )
        edges = checkpoint(
            _run_small_star(large_star_edges, num_partitions).coalesce(num_partitions)
        )


def compute_local_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal set of ``(high, low)`` edges with the same connectivity as the ``(src, dst)`` edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """For each node (``low``), compute the minimum of it and its neighbours, and flag it if neither root nor leaf."""
    high, low = F.col("high"), F.col("low")
    bidirectional = edges.select(
        F.inline(
            to_struct_array([{"low": low, "other": high}, {"low": high, "other": low}])
        )
    )
    return bidirectional.groupBy("low").agg(
        F.least(F.min("other"), low).alias("least"),
        ((F.min("other") < low) & (F.min("other") != F.max("other"))).alias(
            "unsettled"
        ),
    )


def _run_small_star(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = Lookup.of(
        edges.groupBy("high").agg(F.min("low").alias("least")).coalesce(num_partitions),
        ["high"],
    )
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return (
        min_neighbours.attach(edges)
        .select(high.alias("high"), F.col("least").alias("low"))
        .distinct()
    )
