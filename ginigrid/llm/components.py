"""Distributed connected components using large-star/small-star rounds (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ginigrid.workspace import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge has a ``node`` and a smaller ``parent``. The number of rounds is logarithmic in the
    longest path, and each round is checkpointed, so losing an executor costs at most one round.
    A node's neighbors are only aggregated or joined, never collected into a list, and adaptive
    query execution splits the skewed joins of high-degree nodes.
    """
    while True:
        edges = store(edges.distinct(), "links")
        min_parents = store(
            edges.groupBy("node").agg(
                F.min("parent").alias("root"), F.count("*").alias("n_links")
            ),
            "lowest",
        )
        # Large-star step: repoint each edge from its parent to that parent's smallest neighbor.
        grandparents = min_parents.select(F.col("node").alias("parent"), "root").hint(
            "merge"
        )
        joined = store(edges.join(grandparents, "parent", "left"), "raised")
        unconverged = joined.filter("root IS NOT NULL").select("node")
        if unconverged.union(
            min_parents.filter("n_links > 1").select("node")
        ).isEmpty():
            return min_parents.select("node", "root")
        edges = _small_star(
            joined.select("node", F.coalesce("root", "parent").alias("parent"))
        )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    min_parents = store(
        edges.groupBy("node").agg(F.min("parent").alias("root")), "lowest"
    )
    child = F.when(F.col("parent") == F.col("root"), F.col("node")).otherwise(
        F.col("parent")
    )
    joined = edges.join(min_parents.hint("merge"), "node")
    return joined.select(child.alias("node"), F.col("root").alias("parent"))


def reduce_to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x n edge array to (node, smallest node in its component) edges within a task."""
    nodes, endpoints = np.unique(edges.reshape(-1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    star_edges = np.stack([nodes, nodes[roots]])
    return star_edges[:, star_edges[0] != star_edges[1]]
