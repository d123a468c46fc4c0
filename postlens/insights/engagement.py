"""Engagement metrics (ratings and comments) by sentiment."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_prepend, col, count, explode, when

ALL_TOPICS = "ALL"


def engagement(
    scored_posts: DataFrame, rating_col: str = "rating", comments_col: str = "comments"
) -> DataFrame:
    """Return post and ``rated`` counts, total and median rating, and total comments per brand, topic and sentiment.

    Every post counts under ``ALL`` and under each of its topics. The median is exact and is computed from a histogram
    of ratings, so a group's posts are never collected.
    """
    group_cols = ["brand", "topic", "sentiment"]
    histogram = (
        scored_posts.withColumn("topic", explode(array_prepend("topics", ALL_TOPICS)))
        .groupBy(*group_cols, col(rating_col).alias("rating"))
        .agg(
            count("*").alias("posts"),
            count(rating_col).alias("rated"),
            F.sum(comments_col).alias("comments"),
        )
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_counts = histogram.withColumns(
        {
            "all": F.sum("rated").over(group_window),
            "up_to": F.sum("rated").over(group_window.orderBy("rating")),
        }
    )

    def min_rating_where(condition: Column) -> Column:
        return F.min(when(condition, col("rating"))).cast("double")

    midpoint_offset = 2 * col("up_to") - col("all")
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum("posts").alias("posts"),
        F.sum("rated").alias("rated"),
        F.sum(col("rating") * col("rated")).alias("total_rating"),
        (
            (
                min_rating_where(midpoint_offset >= 0)
                + min_rating_where(midpoint_offset > 0)
            )
            / 2
        ).alias("median_rating"),
        F.sum("comments").alias("total_comments"),
    )
