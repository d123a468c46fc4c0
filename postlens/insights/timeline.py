"""Time series metrics per brand. Undated posts are excluded and rows are not deduplicated.

Posts are aggregated by brand and period first, so window functions run over calendar periods rather than posts.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    when,
)

from postlens.functions.dates import to_day, trunc_to_month, week_of
from postlens.functions.numbers import or_zero
from postlens.functions.sentiment import NEGATIVE, POSITIVE, has_sentiment
from postlens.functions.topics import has_topic, per_topic_counts, topic_columns
from postlens.operators.history import filter_dated_posts


def share_of_voice(posts: DataFrame) -> DataFrame:
    """Compute each brand's weekly ``share`` of posts. ``previous_share`` is null after a week with no posts at all."""
    weekly = (
        filter_dated_posts(posts)
        .groupBy(week_of(col("date")).alias("week"), "brand")
        .count()
    )
    # Emit each count twice: for its own week and as the following week's previous count.
    stacked = weekly.selectExpr(
        "brand",
        "stack(2, week, count, 0L, week + 7, 0L, count) AS (week, posts, previous)",
    )
    week_window = Window.partitionBy("week")
    share, previous_share = (
        try_divide(name, F.sum(name).over(week_window))
        for name in ("posts", "previous")
    )
    return (
        stacked.groupBy("week", "brand")
        .agg(F.sum("posts").alias("posts"), F.sum("previous").alias("previous"))
        .select(
            "week",
            "brand",
            "posts",
            share.alias("share"),
            previous_share.alias("previous_share"),
        )
        .filter(col("posts") > 0)
    )


def rolling_sentiment(posts: DataFrame) -> DataFrame:
    """Compute rolling seven-day volume and net sentiment, filling gaps between each brand's first and last day."""
    net = count_if(has_sentiment(POSITIVE)) - count_if(has_sentiment(NEGATIVE))
    by_day = filter_dated_posts(posts).groupBy(
        "brand", to_day(col("date")).alias("active_day")
    )
    next_active_day = lead("active_day").over(
        Window.partitionBy("brand").orderBy("active_day")
    )
    is_active = col("day") == col("active_day")
    series = (
        by_day.agg(count("*").alias("posts"), net.alias("net"))
        .withColumn("last_day", coalesce(date_sub(next_active_day, 1), "active_day"))
        .withColumn("day", explode(sequence("active_day", "last_day")))
        .select(
            "brand",
            "day",
            *(
                when(is_active, col(name)).otherwise(0).alias(name)
                for name in ("posts", "net")
            )
        )
    )
    window_7d = _trailing_days_window("day", 6, 0)
    posts_7d = F.sum("posts").over(window_7d)
    net_7d = try_divide(F.sum("net").over(window_7d), posts_7d)
    return series.select(
        "brand", "day", "posts", posts_7d.alias("posts_7d"), net_7d.alias("net_7d")
    )


def negative_spikes(
    posts: DataFrame, baseline_days: int = 28, factor: int = 4, min_posts: int = 3
) -> DataFrame:
    """Detect days when a brand's negative post count exceeds ``factor`` times its daily mean over the preceding days.

    ``top_topic`` is the most frequent topic among that day's negative posts, or null if none has a topic.
    """
    daily = (
        filter_dated_posts(posts)
        .filter(has_sentiment(NEGATIVE))
        .groupBy("brand", to_day(col("date")).alias("day"))
        .agg(count("*").alias(NEGATIVE), *_topic_counts(posts))
    )
    baseline_total = col("earlier")
    day_count = col(NEGATIVE)
    active_topics = F.filter(per_topic_counts(daily), lambda entry: entry["posts"] > 0)
    top_topic = array_min(
        transform(
            active_topics,
            lambda entry: struct(-entry["posts"], entry["topic"].alias("topic")),
        )
    )
    return (
        daily.withColumn(
            "earlier",
            or_zero(
                F.sum(NEGATIVE).over(_trailing_days_window("day", baseline_days, 1))
            ),
        )
        .filter(
            (day_count >= min_posts)
            & (day_count * baseline_days > factor * baseline_total)
        )
        .select(
            "brand",
            "day",
            day_count,
            (baseline_total / baseline_days).alias("baseline"),
            top_topic["topic"].alias("top_topic"),
        )
    )


def topic_trends(posts: DataFrame) -> DataFrame:
    """Compute each topic's monthly ``share`` of a brand's posts. ``previous_share`` is null after an empty month."""
    monthly = (
        filter_dated_posts(posts)
        .groupBy("brand", trunc_to_month(col("date")).alias("month"))
        .agg(count("*").alias("total"), *_topic_counts(posts))
    )
    topic_window = Window.partitionBy("brand", "topic").orderBy("month")
    is_consecutive = lag("month").over(topic_window) == add_months("month", -1)
    return (
        monthly.select("brand", "month", "total", inline(per_topic_counts(monthly)))
        .withColumn("share", col("posts") / col("total"))
        .withColumn(
            "previous_share", when(is_consecutive, lag("share").over(topic_window))
        )
        .drop("total")
    )


def _trailing_days_window(
    day_column: str, start_days_ago: int, end_days_ago: int
) -> WindowSpec:
    return (
        Window.partitionBy("brand")
        .orderBy(unix_date(day_column))
        .rangeBetween(-start_days_ago, -end_days_ago)
    )


def _topic_counts(posts: DataFrame) -> list[Column]:
    return [
        count_if(has_topic(column)).alias(column)
        for column in topic_columns(posts).values()
    ]
