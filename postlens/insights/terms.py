"""Term statistics over the scored history. Terms are matched exactly, so a negated form is a separate term."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    struct,
    unix_date,
)

from postlens.functions.arrays import adjacent_pairs
from postlens.functions.dates import week_of
from postlens.functions.numbers import exact_product, fraction_sort_key, or_zero
from postlens.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    count_sentiment,
    has_sentiment,
)
from postlens.functions.text import NEGATION_PREFIX, split_terms, strip_prefix
from postlens.operators.history import filter_dated_posts, deduplicate_posts
from postlens.operators.items import count_items
from postlens.operators.ranking import top_per_group
from postlens.sources.folders import checkpoint
from postlens.sources.workspace import materialize

# Real terms are never empty, so the sentinel cannot collide with one.
ALL_POSTS_SENTINEL = ""


def post_terms() -> Column:
    """Split ``processed_text`` into an ordered array of terms."""
    return split_terms(col("processed_text"))


def distinct_terms_with_sentinel() -> Column:
    """Return a post's distinct terms plus :data:`ALL_POSTS_SENTINEL`, so that per-term counts also include totals."""
    return array_union(post_terms(), lit([ALL_POSTS_SENTINEL]))


def explode_distinct_terms(posts: DataFrame) -> DataFrame:
    """Explode each post into one row per distinct ``term`` and drop ``processed_text``."""
    return posts.withColumn("term", explode(array_distinct(post_terms()))).drop(
        "processed_text"
    )


def top_terms(posts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top terms per brand and sentiment by post count. Repeats within a post do not affect the rank."""
    group_keys = ["brand", "sentiment"]
    counts = count_items(posts, post_terms(), "term", by=group_keys).select(
        *group_keys, "term", "posts", "occurrences"
    )
    return top_per_group(counts, group_keys, [desc("posts"), "term"], limit)


def complaint_terms(posts: DataFrame, min_posts: int = 5) -> DataFrame:
    """Compute the ``ratio`` of each term's smoothed rate in negative posts to its smoothed rate in positive posts."""
    non_neutral = posts.filter(col("sentiment").isin(NEGATIVE, POSITIVE))
    class_sizes = non_neutral.agg(
        struct(count_sentiment(NEGATIVE), count_sentiment(POSITIVE))
    ).scalar()
    rate = {
        label: (col(f"{label}_posts") + 1) / (col("sizes")[label] + 2)
        for label in (NEGATIVE, POSITIVE)
    }
    return (
        explode_distinct_terms(non_neutral)
        .groupBy("term")
        .agg(
            *(
                count_if(has_sentiment(label)).alias(f"{label}_posts")
                for label in (NEGATIVE, POSITIVE)
            )
        )
        .filter(col("negative_posts") + col("positive_posts") >= min_posts)
        .withColumn("sizes", class_sizes)
        .select(
            "term",
            "negative_posts",
            "positive_posts",
            (rate[NEGATIVE] / rate[POSITIVE]).alias("ratio"),
        )
    )


def trending_terms(posts: DataFrame, limit: int = 10, min_posts: int = 3) -> DataFrame:
    """Return the top terms per calendar week by week-over-week growth in distinct posts."""
    unique_posts = deduplicate_posts(
        filter_dated_posts(posts), week_of(col("date")).alias("week"), "processed_text"
    )
    previous_week = (
        Window.partitionBy("term").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    current = col("posts")
    previous = col("previous_posts")
    trending = (
        explode_distinct_terms(unique_posts)
        .groupBy("week", "term")
        .agg(count("*").alias("posts"))
        .withColumn("previous_posts", or_zero(F.sum("posts").over(previous_week)))
        .filter((current >= min_posts) & (current > previous))
        .withColumn("growth", (current + 1) / (previous + 1))
    )
    return top_per_group(
        trending,
        ["week"],
        [fraction_sort_key(current + 1, previous + 1).desc(), current.desc(), "term"],
        limit,
    )


def negated_terms(posts: DataFrame) -> DataFrame:
    """Count ``negated`` and ``plain`` occurrences per brand for each lemma that is negated at least once."""
    term = col("term")
    is_negated = term.startswith(NEGATION_PREFIX)
    return (
        posts.select("brand", explode(post_terms()).alias("term"))
        .groupBy("brand", strip_prefix(term, NEGATION_PREFIX).alias("lemma"))
        .agg(
            count_if(is_negated).alias("negated"), count_if(~is_negated).alias("plain")
        )
        .filter(col("negated") > 0)
        .withColumn("negated_share", col("negated") / (col("negated") + col("plain")))
    )


def key_phrases(posts: DataFrame, min_posts: int = 3, min_lift: int = 5) -> DataFrame:
    """Find bigram collocations in deduplicated posts by ``lift``, the ratio of observed to expected frequency."""
    counts = count_items(
        deduplicate_posts(posts, "processed_text"), adjacent_pairs(post_terms()), "pair"
    )
    bigrams = checkpoint(counts.select("pair.*", "occurrences", "posts"))
    # Common terms occur in many bigrams and would skew a window, so aggregate the totals and join them back.
    unpivoted = bigrams.selectExpr(
        "stack(2, first, occurrences, 0L, second, 0L, occurrences) AS (term, as_first, as_second)"
    )
    sums = (F.sum(column).alias(column) for column in ("as_first", "as_second"))
    totals = materialize(unpivoted.groupBy("term").agg(*sums), "term-totals")
    lift = col("observed").cast("double") / col("expected").cast("double")
    return (
        bigrams.filter(col("posts") >= min_posts)
        .withColumnsRenamed({"first": "first_term", "second": "second_term"})
        .join(totals.selectExpr("term AS first_term", "as_first"), "first_term")
        .join(totals.selectExpr("term AS second_term", "as_second"), "second_term")
        .withColumn(
            "observed",
            exact_product(col("occurrences"), totals.agg(F.sum("as_first")).scalar()),
        )
        .withColumn("expected", exact_product(col("as_first"), col("as_second")))
        .filter(col("observed") >= min_lift * col("expected"))
        .select("first_term", "second_term", "occurrences", "posts", lift.alias("lift"))
    )
