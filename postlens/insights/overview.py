"""Metrics for the standard report.

Posts are pre-aggregated into additive *totals* by sentiment and any extra grouping columns. KPIs and counts are derived
from these totals, so they need only one pass over the posts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    greatest,
    grouping,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_like,
    row_number,
    split,
    try_divide,
    when,
)

from postlens.functions.dates import to_day, trunc_to_month
from postlens.functions.numbers import or_zero
from postlens.functions.sentiment import LABELS, NEGATIVE, POSITIVE, has_sentiment
from postlens.functions.text import text_length
from postlens.functions.topics import per_topic_counts, topic_columns
from postlens.operators.history import union_tables
from postlens.operators.ranking import row_number_per_group
from postlens.operators.selection import with_unicode_classes

PREVIEW_SIZE = 100
FACETS = ("source", "brand", "sentiment")
CUBE_DIMENSIONS = ("brand", "source", "month", "sentiment")


def totals(posts: DataFrame, *by: Column | str) -> DataFrame:
    """Compute the ``posts`` count, text ``total_length`` and sum of each topic flag per group and sentiment."""
    return posts.groupBy(*by, "sentiment").agg(*measure_aggregates(posts))


def compute_daily_totals(posts: DataFrame, *by: str) -> DataFrame:
    """Compute totals per group and ``day``, which is null for undated posts."""
    return totals(posts, *by, to_day(col("date")).alias("day"))


def roll_up_daily_totals(post_totals: DataFrame, *by: str) -> DataFrame:
    """Like :func:`compute_daily_totals`, but roll up finer-grained totals that have a ``date`` column."""
    return post_totals.groupBy(*by, to_day(col("date")).alias("day"), "sentiment").agg(
        *rollup_aggregates(post_totals)
    )


def kpis(post_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute KPIs from totals. With no posts, the counts are 0 and the average and shares are null."""
    counts = post_totals.groupBy(*by).agg(
        or_zero(F.sum("posts")).alias("posts"),
        *(
            or_zero(F.sum(when(has_sentiment(label), col("posts")))).alias(label)
            for label in LABELS
        ),
        F.sum("total_length").alias("total_length"),
    )
    return counts.select(*by, "posts", *LABELS, average_length(), *sentiment_shares())


def average_length() -> Column:
    """Compute ``avg_length``, rounded down, from the ``total_length`` and ``posts`` columns."""
    return expr("total_length DIV nullif(posts, 0)").alias("avg_length")


def sentiment_shares(total: str = "posts") -> list[Column]:
    """Compute ``positive_share`` and ``negative_share`` from the label count columns."""
    return [
        try_divide(label, total).alias(f"{label}_share")
        for label in (POSITIVE, NEGATIVE)
    ]


def sentiment_counts(post_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return post counts per label from totals."""
    return (
        post_totals.groupBy(*by, "sentiment")
        .agg(F.sum("posts").alias("posts"))
        .filter(col("posts") > 0)
    )


def daily_counts(daily_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return post counts per day and label from daily totals. Undated posts are excluded and gaps are not filled."""
    return daily_totals.filter(col("day").isNotNull()).select(
        *by, "day", "sentiment", "posts"
    )


def topic_counts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(topic, posts)`` counts from posts or totals, including zeros. A post counts for each of its topics."""
    sums = df.groupBy(*by).agg(
        count("*").alias("rows"), *_sum_columns(topic_columns(df).values())
    )
    return sums.select(*by, inline(per_topic_counts(sums)))


def figures(daily_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all report metrics from daily totals as a long-format ``(section, item, day, value)`` table."""

    def build_section(
        df: DataFrame, name: str, item_col: str, value_col: str = "posts"
    ) -> DataFrame:
        day = col("day") if "day" in df.columns else lit(None).cast("date")
        cols = {
            "section": lit(name),
            "item": col(item_col),
            "day": day,
            "value": col(value_col).cast("double"),
        }
        return df.withColumns(cols).select(*by, *cols)

    kpi_cols = ["posts", "avg_length", "positive_share", "negative_share"]
    return union_tables(
        build_section(
            kpis(daily_totals, by).unpivot(list(by), kpi_cols, "item", "value"),
            "kpi",
            "item",
            "value",
        ),
        build_section(sentiment_counts(daily_totals, by), "sentiment", "sentiment"),
        build_section(daily_counts(daily_totals, by), "daily", "sentiment"),
        build_section(topic_counts(daily_totals, by), "topic", "topic"),
    )


def date_span() -> list[Column]:
    """Return aggregate expressions for a group's ``first_date`` and ``last_date``."""
    return [F.min("date").alias("first_date"), F.max("date").alias("last_date")]


def merged_date_span() -> list[Column]:
    """Return aggregate expressions that merge a group's date ranges into one overall range."""
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]


def facets(posts: DataFrame) -> DataFrame:
    """List each source, brand and label with its sort position (``place``) and date range, in a single pass.

    An extra row with facet ``all`` covers the whole table.
    """
    return facets_from_combinations(posts.groupBy(*FACETS).agg(*date_span()))


def facets_from_combinations(combinations: DataFrame) -> DataFrame:
    """Like :func:`facets`, but from date ranges pre-aggregated by source, brand and label."""
    # Add an all-null placeholder row so the ``all`` facet is present even when there are no posts.
    placeholder = combinations.sparkSession.range(1, numPartitions=1).drop("id")
    values = (
        combinations.unionByName(placeholder, allowMissingColumns=True)
        .withColumn("all", lit(""))
        .unpivot(["first_date", "last_date"], [*FACETS, "all"], "facet", "value")
        .filter(col("value").isNotNull())
        .groupBy("facet", "value")
        .agg(*merged_date_span())
    )
    return row_number_per_group(values, "facet", "value").select(
        "facet", "value", "place", "first_date", "last_date"
    )


def preview(posts: DataFrame, size: int = PREVIEW_SIZE) -> DataFrame:
    """Return the first ``size`` posts by id with their original text. Each task keeps only its local top ``size``."""
    first_posts = (
        posts.select("post_id", "date", "sentiment", "combined_text")
        .orderBy("post_id")
        .limit(size)
    )
    return first_posts.select(
        row_number().over(Window.orderBy("post_id")).alias("place"), "*"
    )


def search(posts: DataFrame, pattern: str, context: int = 30) -> DataFrame:
    """Return the posts whose ``processed_text`` matches a Java regular expression.

    Adds the number of ``matches``, the ``first_match``, and a ``snippet`` of it with ``context`` characters per side.
    """
    text = col("processed_text")
    regex = lit(with_unicode_classes(pattern))
    # The prefix length gives the match offset in code points; regexp_instr would count an emoji as two characters.
    hits = posts.filter(regexp_like(text, regex)).withColumns(
        {
            "matches": regexp_count(text, regex).cast("long"),
            "first_match": regexp_extract(text, with_unicode_classes(pattern), 0),
            "_offset": length(split(text, regex, 2)[0]),
        }
    )
    start = greatest(col("_offset") - context, lit(0))
    end = col("_offset") + length("first_match") + context
    return hits.withColumn("snippet", text.substr(start + 1, end - start)).drop(
        "_offset"
    )


def brand_summary(posts: DataFrame) -> DataFrame:
    """Return the post count, average length, date range and topic counts per brand and sentiment."""
    summary = posts.groupBy("brand", "sentiment").agg(
        *measure_aggregates(posts), *date_span()
    )
    topic_cols = topic_columns(posts).values()
    return summary.select(
        "brand",
        "sentiment",
        "posts",
        average_length(),
        "first_date",
        "last_date",
        *topic_cols,
    )


def cube(posts: DataFrame) -> DataFrame:
    """Compute totals for every grouping set of brand, source, month and sentiment; ``grouped_by`` names the set.

    The cube runs on pre-aggregated totals to avoid expanding each post into sixteen rows.
    """
    base_totals = totals(
        posts, "brand", "source", trunc_to_month(col("date")).alias("month")
    )
    measure_cols = base_totals.drop(*CUBE_DIMENSIONS).columns
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in CUBE_DIMENSIONS)
    )
    cubed = base_totals.cube(*CUBE_DIMENSIONS).agg(
        grouped_by.alias("grouped_by"), *_sum_columns(measure_cols)
    )
    return cubed.select("grouped_by", *CUBE_DIMENSIONS, *measure_cols)


def measure_aggregates(posts: DataFrame) -> list[Column]:
    """Return aggregate expressions that compute totals from posts."""
    total_length = F.sum(text_length(col("processed_text"))).alias("total_length")
    return [
        count("*").alias("posts"),
        total_length,
        *_sum_columns(topic_columns(posts).values()),
    ]


def rollup_aggregates(post_totals: DataFrame) -> list[Column]:
    """Return aggregate expressions that roll up existing totals."""
    return _sum_columns(["posts", "total_length", *topic_columns(post_totals).values()])


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [or_zero(F.sum(column)).alias(column) for column in columns]
