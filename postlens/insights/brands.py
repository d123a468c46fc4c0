"""Brand comparisons over the scored history. Rows are not deduplicated unless a function says otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    count_distinct,
    explode,
    rank,
    size,
    sort_array,
    try_divide,
    when,
)

from postlens.functions.numbers import fraction_sort_key
from postlens.functions.sentiment import (
    NEGATIVE,
    POSITIVE,
    count_sentiment,
    has_sentiment,
)
from postlens.functions.tags import mentioned_brands
from postlens.functions.topics import flagged_topics
from postlens.insights.overview import sentiment_shares
from postlens.operators.history import deduplicate_posts
from postlens.operators.items import count_items, explode_items
from postlens.sources.folders import checkpoint


def scorecard(posts: DataFrame) -> DataFrame:
    """Return each brand's post count, distinct authors and sentiment, ranked by net sentiment. Ties share a rank."""
    brand_stats = posts.groupBy("brand").agg(
        count("*").alias("posts"),
        count_distinct("author_id").alias("authors"),
        count_sentiment(POSITIVE),
        count_sentiment(NEGATIVE),
        avg("sentiment_confidence").alias("avg_confidence"),
    )
    net_count = col(POSITIVE) - col(NEGATIVE)
    # The unpartitioned window holds only one row per brand.
    net_rank = rank().over(
        Window.orderBy(fraction_sort_key(net_count, col("posts")).desc())
    )
    return brand_stats.select(
        "brand",
        "posts",
        "authors",
        *sentiment_shares(),
        (net_count / col("posts")).alias("net_sentiment"),
        "avg_confidence",
        net_rank.alias("net_rank"),
    )


def topic_sentiment(posts: DataFrame) -> DataFrame:
    """Compare each brand's share of negative posts per topic with that of all other brands combined."""
    counts = (
        posts.withColumn("topic", explode(flagged_topics(posts)))
        .groupBy("brand", "topic")
        .agg(
            count("*").alias("posts"),
            count_sentiment(POSITIVE),
            count_sentiment(NEGATIVE),
        )
    )
    peer_counts = {
        name: F.sum(name).over(Window.partitionBy("topic")) - col(name)
        for name in ("posts", NEGATIVE)
    }
    return counts.withColumns(
        {
            "negative_share": col(NEGATIVE) / col("posts"),
            "peer_negative_share": try_divide(
                peer_counts[NEGATIVE], peer_counts["posts"]
            ),
        }
    )


def mention_matrix(posts: DataFrame) -> DataFrame:
    """Count mentions and posts for each ``mentioned`` brand in a ``brand``'s posts, with a sentiment breakdown."""
    counts_by_sentiment = count_items(
        posts, mentioned_brands(col("tags")), "mentioned", by=["brand", "sentiment"]
    )
    return counts_by_sentiment.groupBy("brand", "mentioned").agg(
        F.sum("occurrences").alias("mentions"),
        F.sum("posts").alias("posts"),
        *(
            F.sum(when(has_sentiment(s), col("posts")).otherwise(0)).alias(s)
            for s in (POSITIVE, NEGATIVE)
        ),
    )


def co_mentions(posts: DataFrame) -> DataFrame:
    """For each co-mentioned brand pair, count the distinct ``posts`` mentioning both and compute the Jaccard index.

    Posts are pre-aggregated by brand set, so pairs are generated once per distinct set. The alias list bounds set size.
    """
    brands = sort_array(array_distinct(mentioned_brands(col("tags")))).alias("names")
    brand_set_counts = (
        deduplicate_posts(posts, brands)
        .filter(size("names") > 0)
        .groupBy("names")
        .count()
    )
    # Each brand is also paired with itself to get the total number of posts that mention it.
    remaining_brands = F.slice("items", col("pos") + 1, size("items"))
    pair_counts = checkpoint(
        explode_items(brand_set_counts, col("names"), "brand_a")
        .withColumn("brand_b", explode(remaining_brands))
        .groupBy("brand_a", "brand_b")
        .agg(F.sum("count").alias("posts"))
    )
    brand_totals = pair_counts.filter(col("brand_a") == col("brand_b"))
    union_size = col("posts_a") + col("posts_b") - col("posts")
    return (
        pair_counts.filter(col("brand_a") != col("brand_b"))
        .join(brand_totals.selectExpr("brand_a", "posts AS posts_a"), "brand_a")
        .join(brand_totals.selectExpr("brand_b", "posts AS posts_b"), "brand_b")
        .select(
            "brand_a", "brand_b", "posts", (col("posts") / union_size).alias("overlap")
        )
    )
