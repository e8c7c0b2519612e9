"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.joins import with_group_totals
from panelrisk.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its connected component.

    Expects edges `(node, root)` with `root < node`. The smallest node of a component has no output
    row of its own. A chain converges in a logarithmic number of iterations, each of which is
    checkpointed, and the edges of a high-degree node are spread over many tasks to avoid skew.
    """
    edges = materialize(edges.select("node", "root").distinct())
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node, using only the edges local to one task."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        left_roots = roots[left]
        right_roots = roots[right]
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("root", "node")).toDF("hub", "neighbour")
    with_min = with_group_totals(
        symmetric_edges, "hub", "neighbour", F.min("neighbour").alias("lowest")
    )
    larger_neighbours = with_min.filter("neighbour > hub")
    return larger_neighbours.selectExpr(
        "neighbour AS node", "least(hub, lowest) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    with_min = with_group_totals(edges, "node", "root", F.min("root").alias("lowest"))
    return with_min.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _has_converged(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, has_root)")
    degrees = endpoints.groupBy("id").agg(
        F.expr("bool_or(has_root) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").count() == 0
