"""K-means clustering of posts by text similarity.

Vectors and centroids are stored as tables with one row per term, so the vocabulary can be of any size. MLlib would
hold the centroids as dense vectors on a single machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    expr,
    get,
    lit,
    log,
    monotonically_increasing_id,
    nullifzero,
    pmod,
    posexplode,
    sqrt,
    transform,
    xxhash64,
)

from postlens.insights.terms import explode_distinct_terms
from postlens.operators.history import deduplicate_posts
from postlens.operators.lookup import join_lookup
from postlens.operators.ranking import top_per_group
from postlens.sources.folders import checkpoint
from postlens.sources.workspace import materialize

_POSTS_PER_TASK = 200_000
_MIN_EXPLAINED_VARIANCE = 0.005


@dataclass(frozen=True)
class Clusters:
    """K-means result: ``members`` as ``(post_id, brand, cluster_no, distance)``, plus ``term_sums`` and ``sizes``.

    ``distance`` is the squared distance from a post to the centroid of its cluster's final members.
    """

    members: DataFrame
    term_sums: DataFrame
    sizes: list[int]

    @classmethod
    def find(
        cls,
        posts: DataFrame,
        k: int = 8,
        min_posts: int = 5,
        tolerance: float = 0.04,
        max_iterations: int = 100,
    ) -> Clusters:
        """Run k-means until the fraction of posts that would be reassigned is at most ``tolerance``.

        While any post would be reassigned, iteration also continues until the minimum explained variance is reached.

        Each post is an L2-normalized vector of IDF weights; terms in fewer than ``min_posts`` posts are ignored.
        Posts are deduplicated, and those with a zero vector are left unassigned.
        """
        posts = checkpoint(deduplicate_posts(posts, "brand", "processed_text"))
        num_posts = posts.count()
        vocabulary = _vocabulary(posts, num_posts, min_posts)
        num_partitions = max(
            posts.sparkSession.sparkContext.defaultParallelism,
            num_posts // _POSTS_PER_TASK,
        )
        vectors = _unit_vectors(posts, vocabulary, num_partitions).persist()
        try:
            assignments = checkpoint(_initial_assignments(vectors, k))
            sizes, _ = _count_sizes_and_reassignments(assignments, k)
            for _ in range(max_iterations):
                # Shuffle only the cluster ID of each post; the cached vectors keep their partitioning.
                cluster_ids = assignments.selectExpr(
                    "post_id", "nearest AS cluster_no"
                ).hint("shuffle_hash")
                assigned_vectors = vectors.join(cluster_ids, "post_id")
                per_cluster = _aggregate_per_cluster(
                    "sum(if(cluster_no = {n}, value, 0))", k
                )
                sums = materialize(
                    assigned_vectors.groupBy("term_no").agg(per_cluster.alias("sums")),
                    "cluster-sums",
                )
                assignments = checkpoint(
                    _compute_centroid_distances(assigned_vectors, sums, sizes)
                )
                next_sizes, num_reassigned = _count_sizes_and_reassignments(
                    assignments, k
                )
                if not num_reassigned or (
                    num_reassigned <= tolerance * sum(sizes)
                    and _explained_variance_ratio(assignments, sums)
                    >= _MIN_EXPLAINED_VARIANCE
                ):
                    members = posts.join(assignments, "post_id").select(
                        "post_id", "brand", "cluster_no", "distance"
                    )
                    return cls(
                        members,
                        sums.join(vocabulary, "term_no").select("term", "sums"),
                        sizes,
                    )
                sizes = next_sizes
        finally:
            vectors.unpersist()
        raise RuntimeError(f"The clusters did not settle within {max_iterations} steps")

    def leading_terms(self, limit: int = 10) -> DataFrame:
        """Return the highest-weighted terms of each centroid as ``(cluster_no, posts, term, weight, place)``."""
        sums = self.term_sums.select(
            "term", posexplode("sums").alias("cluster_no", "sum")
        ).filter("sum > 0")
        size = get(lit(self.sizes), "cluster_no").cast("long")
        centroids = sums.select(
            "cluster_no",
            size.alias("posts"),
            "term",
            (col("sum") / size).alias("weight"),
        )
        return top_per_group(centroids, ["cluster_no"], [desc("weight"), "term"], limit)


def _vocabulary(posts: DataFrame, size: int, min_posts: int) -> DataFrame:
    doc_freqs = (
        explode_distinct_terms(posts)
        .groupBy("term")
        .count()
        .filter(col("count").between(min_posts, size - 1))
    )
    # The generated IDs are nondeterministic, so materialize them before anything references them.
    with_ids = doc_freqs.withColumn("term_no", monotonically_increasing_id())
    return materialize(
        with_ids.select("term", "term_no", log(size / col("count")).alias("rarity")),
        "vocabulary",
    )


def _unit_vectors(
    posts: DataFrame, vocabulary: DataFrame, num_partitions: int
) -> DataFrame:
    normalized_idf = col("rarity") / sqrt(
        F.sum(col("rarity") ** 2).over(Window.partitionBy("post_id"))
    )
    in_vocabulary = join_lookup(
        explode_distinct_terms(posts), "term", vocabulary
    ).filter(col("term_no").isNotNull())
    terms = in_vocabulary.repartition(num_partitions, "post_id")
    return terms.select(
        "post_id",
        "term_no",
        xxhash64("term").alias("term_hash"),
        normalized_idf.alias("value"),
    )


def _initial_assignments(vectors: DataFrame, k: int) -> DataFrame:
    # Hash terms into k buckets and assign each post to its highest-weighted bucket. Randomly partitioning the posts
    # gives a large corpus nearly identical centroids, and seeding from single posts puts short texts in tiny clusters.
    weights = _aggregate_per_cluster("sum(if(dealt_to = {n}, value * value, 0))", k)
    top_bucket = (array_position(weights, array_max(weights)) - 1).cast("int")
    bucketed = vectors.withColumn("dealt_to", pmod("term_hash", lit(k)))
    return bucketed.groupBy("post_id").agg(
        top_bucket.alias("cluster_no"), top_bucket.alias("nearest")
    )


def _compute_centroid_distances(
    assigned_vectors: DataFrame, sums: DataFrame, sizes: list[int]
) -> DataFrame:
    """Compute each post's squared distance to its assigned centroid and find its ``nearest`` cluster.

    For a unit vector x and a cluster of n posts whose vectors sum to s, the squared distance is
    1 - 2 dot(x, s) / n + dot(s, s) / n^2.
    """
    (squared_norms,) = sums.select(
        _aggregate_per_cluster("coalesce(sum(sums[{n}] * sums[{n}]), 0)", len(sizes))
    ).first()

    def squared_distance(dot_product: Column, cluster_no: Column) -> Column:
        size = nullifzero(get(lit(sizes), cluster_no))
        return (
            1
            - 2 * dot_product / size
            + get(lit(squared_norms), cluster_no) / size / size
        )

    return (
        join_lookup(assigned_vectors, "term_no", sums)
        .groupBy("post_id", "cluster_no")
        .agg(
            _aggregate_per_cluster("sum(value * sums[{n}])", len(sizes)).alias(
                "products"
            )
        )
        .withColumn("distances", transform("products", squared_distance))
        .selectExpr(
            "post_id",
            "cluster_no",
            "greatest(distances[cluster_no], 0D) AS distance",
            "int(array_position(distances, array_min(distances)) - 1) AS nearest",
        )
    )


def _explained_variance_ratio(assignments: DataFrame, sums: DataFrame) -> float:
    """Return 1 minus the ratio of the within-cluster sum of squares to the total sum of squares."""
    num_posts, within_ss = assignments.agg(count("*"), F.sum("distance")).first()
    (squared_norm,) = sums.agg(
        F.sum(aggregate("sums", lit(0.0), lambda acc, x: acc + x) ** 2)
    ).first()
    total_ss = num_posts - squared_norm / num_posts
    return 1 - within_ss / total_ss if total_ss > 1e-9 else 1.0


def _count_sizes_and_reassignments(
    assignments: DataFrame, k: int
) -> tuple[list[int], int]:
    num_reassigned = count_if(col("nearest") != col("cluster_no"))
    return tuple(
        assignments.select(
            _aggregate_per_cluster("count_if(nearest = {n})", k), num_reassigned
        ).first()
    )


def _aggregate_per_cluster(sql_template: str, k: int) -> Column:
    return array(*(expr(sql_template.format(n=cluster_no)) for cluster_no in range(k)))
