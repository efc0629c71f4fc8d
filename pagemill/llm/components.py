"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from pagemill.operators.relational import with_group_aggregates
from pagemill.runtime import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce `high, low` edges to one edge from each node to the minimum node in its component.

    The minimum node has no row of its own. The number of iterations is logarithmic in the size of
    the largest component, and no step collects a node's neighbours into a single task.
    """
    edges = checkpoint(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))).distinct())
    return edges


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes - 1` with the minimum node in their component, in memory."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        roots_differ = root[left] != root[right]
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
    return root


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    return edges.select(inline(array(*directions)))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = _symmetrize_edges(edges).groupBy("node")
    degrees = degrees.agg(
        count("*").alias("degree"), F.min("neighbour").alias("lowest")
    )
    return not degrees.filter("lowest < node AND degree > 1").count()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "neighbour", lowest=F.min("neighbour")
    )
    return edges_with_min.filter("neighbour > node").select(
        col("neighbour").alias("high"), least("node", "lowest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = with_group_aggregates(edges, ["high"], "low", lowest=F.min("low"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return edges_with_min.select(new_high.alias("high"), col("lowest").alias("low"))
