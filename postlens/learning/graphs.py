"""Iterative graph algorithms (PageRank and label propagation) on the term co-occurrence graph.

Two different terms share an edge if they are adjacent in a post; the edge weight counts these occurrences, in either
order. Posts are deduplicated first.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from postlens.functions.arrays import adjacent_pairs
from postlens.functions.numbers import or_zero
from postlens.insights.terms import post_terms
from postlens.operators.history import deduplicate_posts
from postlens.operators.lookup import join_lookup
from postlens.session import temporary_settings
from postlens.sources.folders import checkpoint
from postlens.sources.workspace import materialize

EDGES_PER_TASK = 1_000_000

_STEPS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class TermGraph:
    """A weighted, undirected term graph for each group of the ``by`` columns.

    ``links`` holds the edges as ``(term, neighbour, weight)`` in both directions. ``nodes`` holds each term's ID
    (``node``), its ``degree`` and its total edge weight (``strength``).
    """

    by: list[str]
    nodes: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, posts: DataFrame, by: Sequence[str] = ()) -> TermGraph:
        """Build the graph from the ``processed_text`` of the posts."""
        terms = deduplicate_posts(posts, *by, "processed_text").select(
            *by, post_terms().alias("terms")
        )
        pairs = terms.select(*by, inline(adjacent_pairs(col("terms")))).filter(
            "first != second"
        )
        endpoints = [
            least("first", "second").alias("low"),
            greatest("first", "second").alias("high"),
        ]
        weights = checkpoint(
            pairs.groupBy(*by, *endpoints).agg(count("*").alias("weight"))
        )
        edges = weights.selectExpr(
            *by, "stack(2, low, high, high, low) AS (term, neighbour)", "weight"
        )
        nodes = edges.groupBy(*by, "term").agg(
            F.sum("weight").alias("strength"), count("*").alias("degree")
        )
        # Node IDs are non-deterministic, so checkpoint them before anything references them.
        return cls(
            list(by),
            checkpoint(nodes.withColumn("node", monotonically_increasing_id())),
            edges,
        )

    def iterate(
        self, node_params: DataFrame, steps: int, links_per_task: int = EDGES_PER_TASK
    ) -> DataFrame:
        """Return each node with its ``value`` after ``steps`` synchronous updates.

        ``node_params`` is ``nodes`` with four extra columns. Each value is initialized to ``start``, then updated to
        ``base + gain * sum(weight * neighbour.send * neighbour.value)``, summing over the node's edges.

        Edges are partitioned once and cached; only per-node sums are shuffled. To handle skew, a hub (a node with more
        than ``links_per_task`` edges) is salted, and its value is replicated to each salt bucket.
        """
        spark = node_params.sparkSession
        edge_count, max_degree = self.nodes.agg(
            or_zero(F.sum("degree")), or_zero(F.max("degree"))
        ).first()
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(edge_count / links_per_task),
        )
        has_hubs = max_degree > links_per_task
        join_keys = ["source", "part"] if has_hubs else ["source"]
        node_params = node_params.withColumn(
            "parts", ceil(col("degree") / links_per_task)
        )
        edges = (
            self._edges(node_params, has_hubs)
            .repartition(num_partitions, *join_keys)
            .persist()
        )
        try:
            values = node_params.selectExpr("node", "parts", "start AS value")
            # Match the edges' partition count so that updated values are co-partitioned for the next iteration.
            with temporary_settings(
                spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
            ):
                for step in range(1, steps + 1):
                    values = _propagate_values(edges, values, join_keys)
                    if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
                        values = checkpoint(values)
        finally:
            edges.unpersist()
        return node_params.join(values.select("node", "value"), "node")

    def _edges(self, node_params: DataFrame, has_hubs: bool) -> DataFrame:
        src = node_params.selectExpr(
            *self.by,
            "term AS neighbour",
            "node AS source",
            "send",
            "parts AS source_parts",
        )
        dst = node_params.select(*self.by, "term", "node", "gain", "base", "parts")
        edges = self.links
        for nodes, term_col, parts_col in (
            (src, "neighbour", "source_parts"),
            (dst, "term", "parts"),
        ):
            keys = [*self.by, term_col]
            edges = (
                skew_join_edges(edges, nodes, keys, col(parts_col) > 1)
                if has_hubs
                else edges.join(nodes, keys)
            )
        salt_expr = "pmod(hash(node), source_parts) AS part"
        share_expr = "gain * weight * send AS share"
        return edges.selectExpr(
            "source", salt_expr, "node", "parts", "base", share_expr
        )


def skew_join_edges(
    edges: DataFrame, nodes: DataFrame, join_keys: list[str], is_hub: Column
) -> DataFrame:
    """Join edges to the node at one endpoint, without shuffling all of a hub's edges to a single task.

    Each hub exceeds the per-task edge limit, so there are fewer hubs than tasks and they are safe to broadcast.
    """
    hubs = broadcast(nodes.filter(is_hub))
    non_hub_edges = edges.join(hubs, join_keys, "left_anti").join(
        nodes.filter(~is_hub), join_keys
    )
    return edges.join(hubs, join_keys).unionByName(non_hub_edges)


def _propagate_values(
    edges: DataFrame, values: DataFrame, join_keys: list[str]
) -> DataFrame:
    src_values = values.withColumnRenamed("node", "source")
    if "part" in join_keys:
        src_values = src_values.withColumn(
            "part", expr("explode(sequence(0, parts - 1))")
        )
    messages = edges.join(
        src_values.select(*join_keys, "value").hint("shuffle_hash"), join_keys
    )
    new_value = expr("max(base) + sum(share * value)")
    return messages.groupBy("node").agg(
        F.max("parts").alias("parts"), new_value.alias("value")
    )


def central_terms(
    posts: DataFrame,
    steps: int = 20,
    damping: float = 0.85,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each term in its brand's graph. Scores sum to 1 per brand."""
    graph = TermGraph.of(posts, by=["brand"])
    node_params = graph.nodes.withColumns(
        {
            "start": lit(1.0),
            "base": lit(1 - damping),
            "gain": lit(damping),
            "send": 1 / col("strength"),
        }
    )
    # Updates are linear, so normalizing by the brand's node count can be deferred to the end.
    node_counts = materialize(graph.nodes.groupBy("brand").count(), "graph-sizes")
    ranked = join_lookup(
        graph.iterate(node_params, steps, links_per_task), "brand", node_counts
    )
    return ranked.selectExpr("brand", "term", "strength", "value / count AS score")


def slang_polarity(
    posts: DataFrame,
    lexicon: DataFrame,
    steps: int = 10,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute a ``polarity`` from 0 (negative) to 1 (positive) for each term in the graph by label propagation.

    Slang terms in the lexicon are seed nodes (``anchor``) with a fixed polarity, positive if listed as both. Every
    other term starts at 0.5 and is repeatedly updated to the weighted mean of its neighbours.
    """
    graph = TermGraph.of(posts)
    slang = lexicon.filter(col("kind").isin("slang_pos", "slang_neg"))
    anchors = slang.groupBy("term").agg(
        F.max(col("kind") == "slang_pos").cast("double").alias("fixed")
    )
    is_anchor = col("fixed").isNotNull()
    node_params = graph.nodes.join(anchors, "term", "left").withColumns(
        {
            "anchor": is_anchor,
            "start": coalesce("fixed", lit(0.5)),
            "base": coalesce("fixed", lit(0.0)),
            "gain": when(is_anchor, 0.0).otherwise(1 / col("strength")),
            "send": lit(1.0),
        }
    )
    # Cap at 1, since floating-point error can push a mean of ones slightly above it.
    return graph.iterate(node_params, steps, links_per_task).selectExpr(
        "term", "anchor", "least(value, 1D) AS polarity"
    )
