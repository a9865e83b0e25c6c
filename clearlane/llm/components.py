"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, struct, when

from clearlane.llm.steps import store_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its component's minimum node, `root`, given edges (`high`, `low`) with high > low.

    The number of iterations is logarithmic in component size. Minima are aggregated map-side and joined
    back, so no task has to collect all neighbours of a high-degree node.

    Edges are materialized before the shuffle. A task retried after executor loss may read its rows in a
    different order and get different output from `contract_to_stars`. Mixing partial output from the two
    attempts could break connectivity.
    """
    edges = store_step(edges)
    while True:
        edges = store_step(edges.distinct())
        symmetric_edges = edges.select(
            inline(array(_edge_struct("high", "low"), _edge_struct("low", "high")))
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("neighbour").alias("least"), count("*").alias("degree")
        )
        if not nodes.filter((col("least") < col("node")) & (col("degree") > 1)).count():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        large_star = edges.join(nodes, col("low") == col("node")).select(
            "high", least("low", "least").alias("low")
        )
        min_neighbours = large_star.groupBy("high").agg(F.min("low").alias("least"))
        new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
        edges = large_star.join(min_neighbours, "high").select(
            new_high.alias("high"), col("least").alias("low")
        )


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract a batch of edges to at most one per node, pointing to the minimum node of its component in the batch."""
    nodes, endpoints = np.unique(np.stack([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        roots = find_roots(roots)
        endpoints = roots[endpoints]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of every node in a forest by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def _edge_struct(node: str, neighbour: str) -> Column:
    return struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
