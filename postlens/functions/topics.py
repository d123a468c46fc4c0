"""Topic flags: one 0/1 column per topic, identified by prefix so that new topics require no code changes."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_contains, coalesce, col, lit, struct

from postlens.functions.arrays import labels_where

TOPIC_PREFIX = "TOPIC_"


def topic_flags(topics: Column, configured_topics: Iterable[str]) -> dict[str, Column]:
    """Build a flag column for each configured topic: 1 if the ``topics`` array contains it, otherwise 0."""
    return {
        topic.lower(): array_contains(topics, topic).cast("long")
        for topic in configured_topics
    }


def topic_columns(posts: DataFrame) -> dict[str, str]:
    """Map each topic in the DataFrame's schema to its flag column name."""
    return {
        column.upper(): column
        for column in posts.columns
        if column.upper().startswith(TOPIC_PREFIX)
    }


def has_topic(column: str) -> Column:
    """Check whether a topic flag is set. A null flag yields null, which filters and ``count_if`` treat as false."""
    return col(column) > 0


def flagged_topics(posts: DataFrame) -> Column:
    """Return an array of the topics whose flag is set."""
    return labels_where(
        {topic: has_topic(column) for topic, column in topic_columns(posts).items()}
    )


def per_topic_counts(totals: DataFrame) -> Column:
    """Convert a row's topic columns to an array of ``(topic, posts)`` structs, treating null as 0."""
    counts = [
        struct(lit(topic), coalesce(column, lit(0)))
        for topic, column in topic_columns(totals).items()
    ]
    return array(*counts).cast("array<struct<topic: string, posts: bigint>>")
