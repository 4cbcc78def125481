"""Connected components of a graph with integer node ids."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwise.sources.storage import Workspace, materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its component's smallest node, `root`, given edges with `low < high`.

    Roots themselves are omitted. In each iteration every node takes its smallest neighbour as its
    parent, edges to a parent are shortcut to the grandparent, and all other edges move to their
    endpoints' parents (Liu and Tarjan 2019). The edge count never grows, and a chain converges in
    O(log n) iterations. High-degree nodes do not cause skew: minima are aggregated map-side, and
    every join is between two plain shuffles, so adaptive query execution can split a hot key.
    """
    with Workspace(edges.sparkSession) as workspace:
        edges = workspace.store(edges.select("low", "high", F.lit(True).alias("moved")))
        while edges.filter("moved").count():
            min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
                F.min("low").alias("parent")
            )
            previous_edges, parents = edges, workspace.store(min_neighbours)
            edges = workspace.store(_contract_edges(edges, parents))
            workspace.release(previous_edges)
            workspace.release(parents)
        return materialise(edges.selectExpr("high AS node", "low AS root"))


def _contract_edges(edges: DataFrame, parents: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        endpoint_parents = parents.selectExpr(
            f"node AS {endpoint}", f"parent AS above_{endpoint}"
        )
        edges = edges.join(endpoint_parents, endpoint, "left")
    low, high = F.col("low"), F.col("high")
    src = F.coalesce("above_low", low)
    dst = F.when(F.col("above_high") == low, high).otherwise(F.col("above_high"))
    return (
        edges.filter(src != dst)
        .groupBy(F.least(src, dst).alias("low"), F.greatest(src, dst).alias("high"))
        .agg(F.bool_or((src != low) | (dst != high)).alias("moved"))
    )


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Find the smallest node in the component of each node `0..n_nodes-1`, within a single task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots
