"""Streaming metrics over scored posts.

Posts can arrive months late and must still be counted, so no monitor uses a watermark. Aggregation state grows with
the number of brands and time windows, not the number of posts. Monitors that deduplicate also keep every post ID in
an on-disk state store.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    make_dt_interval,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.dates import to_day
from postlens.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    count_sentiment,
    has_sentiment,
)
from postlens.functions.text import text_length
from postlens.functions.topics import flagged_topics
from postlens.insights.overview import average_length, sentiment_shares
from postlens.operators.history import filter_dated_posts
from postlens.sources.revisions import KeyedTable
from postlens.streaming.runner import StreamRun


@dataclass(frozen=True)
class Monitor:
    """A streaming aggregation whose updated rows are upserted by ``keys`` after each micro-batch.

    ``present`` transforms the stored rows on read. ``remembers_ids`` means the state grows with the number of posts.
    """

    keys: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] | None = None
    remembers_ids: bool = False

    def start(self, posts: DataFrame, output: str, config: StreamRun) -> StreamingQuery:
        """Start a query that aggregates scored posts and upserts the results into ``output``."""
        table = KeyedTable(posts.sparkSession, output, self.keys)
        return config.start(
            self.aggregate(posts),
            output,
            table.upsert,
            "update",
            large_state=self.remembers_ids,
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        """Read the metrics as of the last completed micro-batch."""
        metrics = KeyedTable(spark, output, self.keys).read()
        return self.present(metrics) if self.present else metrics


def daily_sentiment() -> Monitor:
    """Build a monitor that counts posts by brand, day and sentiment."""

    def aggregate(posts: DataFrame) -> DataFrame:
        grouped = filter_dated_posts(posts).groupBy(
            "brand", to_day(col("date")).alias("day"), "sentiment"
        )
        return grouped.agg(count("*").alias("posts"))

    return Monitor(("brand", "day", "sentiment"), aggregate)


def brand_kpis() -> Monitor:
    """Build a monitor that computes per-brand KPIs over deduplicated posts."""

    def aggregate(posts: DataFrame) -> DataFrame:
        length = text_length(col("processed_text")).alias("text_length")
        unique_posts = _deduplicate_posts(posts, "brand", "date", "sentiment", length)
        totals = unique_posts.groupBy("brand").agg(
            count("*").alias("posts"),
            F.sum("text_length").alias("total_length"),
            count_sentiment(POSITIVE),
            count_sentiment(NEGATIVE),
            F.max("date").alias("last_date"),
        )
        return totals.select(
            "brand", "posts", average_length(), *sentiment_shares(), "last_date"
        )

    return Monitor(("brand",), aggregate, remembers_ids=True)


def topic_windows(length: str = "24 hours", slide: str = "6 hours") -> Monitor:
    """Build a monitor that counts total and negative posts per topic in sliding windows aligned to midnight."""

    def aggregate(posts: DataFrame) -> DataFrame:
        return (
            filter_dated_posts(posts)
            .withColumn("topic", explode(flagged_topics(posts)))
            .groupBy(window("date", length, slide).start.alias("window_start"), "topic")
            .agg(count("*").alias("posts"), count_sentiment(NEGATIVE))
        )

    return Monitor(("window_start", "topic"), aggregate)


def negative_alerts(
    period: str = "6 hours", min_negative: int = 3, min_percent: int = 60
) -> Monitor:
    """Build a monitor that flags tumbling windows in which a brand's deduplicated posts are mostly negative.

    If later posts push the negative share below ``min_percent``, the alert is marked inactive and filtered on read.
    """

    def aggregate(posts: DataFrame) -> DataFrame:
        return (
            _deduplicate_posts(filter_dated_posts(posts), "brand", "date", "sentiment")
            .groupBy("brand", window("date", period).start.alias("period_start"))
            .agg(count("*").alias("posts"), count_sentiment(NEGATIVE))
            # Counts only increase, so a window below this threshold has no earlier alert to retract.
            .filter(col(NEGATIVE) >= min_negative)
            .withColumn("active", 100 * col(NEGATIVE) >= min_percent * col("posts"))
        )

    def filter_active_alerts(alerts: DataFrame) -> DataFrame:
        return alerts.filter("active").drop("active")

    return Monitor(
        ("brand", "period_start"), aggregate, filter_active_alerts, remembers_ids=True
    )


def complaint_bursts(quiet_minutes: int = 60) -> Monitor:
    """Build a monitor that sessionizes negative posts by brand and topic, with a maximum gap of ``quiet_minutes``.

    The stream aggregates into tumbling windows of that length, so all posts in a window belong to the same burst.
    Windows are merged into bursts on read. Unlike a session window, this pre-aggregates traffic spikes before the
    shuffle, and lets a late post merge two bursts of any age.
    """

    def aggregate(posts: DataFrame) -> DataFrame:
        return (
            filter_dated_posts(posts)
            .filter(has_sentiment(NEGATIVE))
            .withColumn("topic", explode(flagged_topics(posts)))
            .groupBy(
                "brand",
                "topic",
                window("date", f"{quiet_minutes} minutes").start.alias("slot"),
            )
            .agg(
                F.min("date").alias("started"),
                F.max("date").alias("ended"),
                count("*").alias("posts"),
            )
        )

    def sessionize(window_counts: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("brand", "topic").orderBy("slot")
        session_cutoff = lag("ended").over(window_spec) + make_dt_interval(
            mins=lit(quiet_minutes)
        )
        return (
            window_counts.withColumn("after_pause", col("started") > session_cutoff)
            .withColumn("burst_no", count_if("after_pause").over(window_spec))
            .groupBy("brand", "topic", "burst_no")
            .agg(
                F.min("started").alias("started"),
                F.max("ended").alias("ended"),
                F.sum("posts").alias("posts"),
            )
            .drop("burst_no")
        )

    return Monitor(("brand", "topic", "slot"), aggregate, sessionize)


def _deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate the stream by ``post_id``, keeping only that column and ``columns``."""

    # Streaming deduplication shuffles every duplicate to the task holding that ID's state, with no map-side combine.
    # Deduplicating each Arrow batch first prevents a heavily redelivered post from overloading that task.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch["post_id"], return_index=True)
            yield batch.take(first_indices)

    projected_df = posts.select("post_id", *columns)
    return projected_df.mapInArrow(
        deduplicate_within_batches, projected_df.schema
    ).dropDuplicates(["post_id"])
