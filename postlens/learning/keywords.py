"""Suggest new topic keywords based on co-occurrence with existing keywords. Posts are deduplicated first."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode_outer,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
)

from postlens.functions.text import NEGATION_PREFIX
from postlens.insights.terms import (
    ALL_POSTS_SENTINEL,
    distinct_terms_with_sentinel,
    explode_distinct_terms,
)
from postlens.operators.partitioning import broadcast_if_small, repartition_if_small
from postlens.operators.ranking import top_per_group
from postlens.sources.folders import checkpoint
from postlens.sources.tables import collect_settings


def suggest_keywords(
    posts: DataFrame, topic_keywords: DataFrame, limit: int = 20, min_posts: int = 5
) -> DataFrame:
    """Return the terms most correlated with each topic's keywords, excluding existing keywords.

    ``similarity`` is the correlation, over all posts, between containing the term and containing any of the topic's
    keywords. Stored topic flags are ignored. Each candidate, and at least one of the topic's keywords, must appear in
    ``min_posts`` or more posts.
    """
    counts = checkpoint(
        _cooccurrences(posts, topic_keywords).filter(col("posts") >= min_posts)
    )
    existing_keywords = topic_keywords.selectExpr("topic", "keyword AS term")
    topic_sizes = (
        counts.filter(col("term") == ALL_POSTS_SENTINEL)
        .selectExpr("topic", "posts AS all_posts", "together AS topic_posts")
        .join(
            counts.join(existing_keywords, ["topic", "term"], "left_semi"),
            "topic",
            "left_semi",
        )
    )
    p_joint, p_term, p_topic = (
        col(name) / col("all_posts") for name in ("together", "posts", "topic_posts")
    )
    similarity = try_divide(
        p_joint - p_term * p_topic,
        sqrt(p_term * (1 - p_term) * p_topic * (1 - p_topic)),
    )
    candidates = (
        counts.filter(
            (col("term") != ALL_POSTS_SENTINEL)
            & ~col("term").startswith(NEGATION_PREFIX)
        )
        .join(existing_keywords, "term", "left_anti")
        # Safe to broadcast: one row per topic, and the topic count was checked when the names were collected.
        .join(broadcast(topic_sizes), "topic")
        .select(
            "topic", "term", coalesce(similarity, lit(0.0)).alias("similarity"), "posts"
        )
    )
    ranked = top_per_group(candidates, ["topic"], [desc("similarity"), "term"], limit)
    return ranked.select("topic", "term", "place", "similarity", "posts")


def _cooccurrences(posts: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Per term and topic, count the ``posts`` with the term and those that also have a topic keyword (``together``)."""
    topics = sorted(
        row.topic
        for row in collect_settings(topic_keywords.select("topic").distinct(), "topic")
    )
    keywords = broadcast_if_small(topic_keywords).selectExpr("keyword AS term", "topic")
    texts = repartition_if_small(
        posts.select("post_id", "processed_text")
    ).dropDuplicates(["post_id"])
    matched_topics = (
        explode_distinct_terms(texts)
        .join(keywords, "term")
        .groupBy("post_id")
        .agg(collect_set("topic").alias("raised"))
    )
    topic_counts = (
        struct(lit(topic), count_if(array_contains("raised", topic)))
        for topic in topics
    )
    return (
        texts.join(matched_topics, "post_id", "left")
        .select("raised", explode_outer(distinct_terms_with_sentinel()).alias("term"))
        .groupBy("term")
        .agg(
            count("*").alias("posts"),
            array(*topic_counts)
            .cast("array<struct<topic: string, together: bigint>>")
            .alias("topics"),
        )
        .select("term", "posts", inline("topics"))
    )
