"""Local and distributed connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from postlens.llm.hot_keys import salted_join
from postlens.sources.workspace import Workspace


def merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges ``left[i] - right[i]`` and return each node's smallest reachable node. Seed ``roots`` with ``arange``.

    Tasks use this to reduce edges locally, so a near-duplicate cluster emits one edge per member, not one per pair.
    """
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges ``(node, other)``, return ``(node, root)`` for every node except the smallest in each component.

    In each iteration a node picks its smallest neighbour as its parent and shortcuts to its grandparent, while its
    other edges move to the parents of their endpoints (Liu and Tarjan, 2019). The edge count never grows, the number of
    iterations is polylogarithmic, and no node's adjacency list is ever collected in one place.
    """
    edges = workspace.store(
        _canonicalize_edges(input_edges.withColumn("moved", lit(True)))
    )
    while not edges.filter("moved").isEmpty():
        parents = workspace.store(
            edges.groupBy("node").agg(F.min("other").alias("parent"))
        )
        is_parent_edge = col("other") == col("parent")
        with_parents = salted_join(edges, parents, "node", workspace)
        next_edges = salted_join(
            with_parents,
            parents.toDF("other", "grandparent"),
            "other",
            workspace,
            "left",
            edges,
        ).select(
            when(is_parent_edge, col("node")).otherwise(col("parent")).alias("node"),
            coalesce("grandparent", "other").alias("other"),
            (~is_parent_edge | col("grandparent").isNotNull()).alias("moved"),
        )
        edges = workspace.store(_canonicalize_edges(next_edges))
    return edges.select("node", col("other").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = greatest("node", "other").alias("node"), least("node", "other").alias(
        "other"
    )
    return (
        edges.filter(col("node") != col("other"))
        .groupBy(*endpoints)
        .agg(F.max("moved").alias("moved"))
    )
