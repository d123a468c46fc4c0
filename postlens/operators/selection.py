"""Analyst-defined filters for scored posts."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from postlens.functions.topics import has_topic, topic_columns
from postlens.sources.layout import DAY_COLUMN


@dataclass(frozen=True)
class Selection:
    """Six optional post filters, combined with AND. The default matches every post.

    ``sentiments`` lists the labels to keep: an empty list matches nothing and None matches everything. An empty list of
    ``sources``, ``brands`` or ``topics`` disables that filter, and a post may match any of the listed topics.
    ``search_pattern`` is a case-sensitive Java regex on ``processed_text``; an invalid pattern matches nothing. The
    date filter requires both bounds and ends at 00:00 on ``date_to``, unless ``whole_end_day`` is set.
    """

    sentiments: Sequence[str] | None = None
    sources: Sequence[str] | None = None
    brands: Sequence[str] | None = None
    search_pattern: str | None = None
    date_from: dt.date | None = None
    date_to: dt.date | None = None
    topics: Sequence[str] | None = None
    whole_end_day: bool = False

    def apply(self, posts: DataFrame) -> DataFrame:
        """Return the matching posts. Filters are pushed down to the scan, and the brand filter prunes partitions."""
        return posts.filter(self.condition(posts))

    def condition(self, posts: DataFrame) -> Column:
        """Combine the filters into a single predicate on ``posts``. A null result means the post does not match."""
        conditions = []
        if self.sentiments is not None:
            conditions.append(col("sentiment").isin(*self.sentiments))
        if self.sources:
            conditions.append(col("source").isin(*self.sources))
        if self.brands:
            conditions.append(col("brand").isin(*self.brands))
        if self.date_from and self.date_to:
            conditions.append(self._within_dates())
            if DAY_COLUMN in posts.columns:
                # The day column is null for files that were written without it.
                conditions.append(
                    col(DAY_COLUMN).between(self.date_from, self.date_to)
                    | isnull(DAY_COLUMN)
                )
        if self.topics:
            flags = [
                has_topic(column)
                for topic, column in topic_columns(posts).items()
                if topic in self.topics
            ]
            conditions.append(reduce(operator.or_, flags, lit(False)))
        # The regex search is the most expensive filter, so it runs last, on posts that match all other filters.
        if self.search_pattern:
            conditions.append(self._matches_search(posts.sparkSession))
        return reduce(operator.and_, conditions) if conditions else lit(True)

    def _within_dates(self) -> Column:
        date = col("date")
        if self.whole_end_day:
            return (date >= _midnight(self.date_from)) & (
                date < _midnight(self.date_to + dt.timedelta(days=1))
            )
        return date.between(_midnight(self.date_from), _midnight(self.date_to))

    def _matches_search(self, spark: SparkSession) -> Column:
        pattern = with_unicode_classes(self.search_pattern)
        return (
            col("processed_text").rlike(pattern)
            if is_valid_pattern(spark, pattern)
            else lit(False)
        )


SELECT_ALL = Selection()


def with_unicode_classes(pattern: str) -> str:
    r"""Enable Unicode matching for ``\w``, ``\b`` and similar constructs, which are ASCII-only by default."""
    return f"(?U){pattern}"


def is_valid_pattern(spark: SparkSession, pattern: str) -> bool:
    """Check whether the pattern compiles as a Java regex, whose syntax differs from Python's."""
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException:
        return False
    return True


def _midnight(day: dt.date) -> Column:
    return lit(day.isoformat()).cast("timestamp_ntz")
