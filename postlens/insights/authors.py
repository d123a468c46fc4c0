"""Sentiment transitions between an author's consecutive posts about a brand."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lag,
    last,
    spark_partition_id,
)

from postlens.operators.history import filter_dated_posts, deduplicate_posts

_AUTHOR_KEYS = ("brand", "author_id")


def sentiment_transitions(posts: DataFrame) -> DataFrame:
    """Count transitions between an author's consecutive posts, and distinct authors, per brand and label pair.

    Posts are deduplicated, and an unchanged label also counts as a transition. The history may be skewed towards one
    account, such as a bot, so timelines are range-partitioned into segments of similar size. Transitions are counted
    within each segment, and only those counts are shuffled to one task to link each segment to the previous one.
    """
    authored_posts = filter_dated_posts(posts).filter(col("author_id").isNotNull())
    segments = (
        deduplicate_posts(authored_posts, *_AUTHOR_KEYS, "date", "sentiment")
        .repartitionByRange(*_AUTHOR_KEYS, "date", "post_id")
        .withColumn("segment", spark_partition_id())
    )
    segment_window = Window.partitionBy(*_AUTHOR_KEYS, "segment").orderBy(
        "date", "post_id"
    )
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    transitions = segments.select(
        *_AUTHOR_KEYS,
        "segment",
        lag("sentiment").over(segment_window).alias("from_sentiment"),
        col("sentiment").alias("to_sentiment"),
        last("sentiment").over(full_segment_window).alias("closing_sentiment"),
    )
    preceding_window = (
        Window.partitionBy(*_AUTHOR_KEYS)
        .orderBy("segment")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        transitions.groupBy(*transitions.columns)
        .count()
        .withColumn(
            "from_sentiment",
            coalesce(
                "from_sentiment", last("closing_sentiment").over(preceding_window)
            ),
        )
        .filter(col("from_sentiment").isNotNull())
        .groupBy("brand", "from_sentiment", "to_sentiment")
        .agg(
            F.sum("count").alias("shifts"), count_distinct("author_id").alias("authors")
        )
    )
