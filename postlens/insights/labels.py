"""Tag distribution by sentiment and topic co-occurrence. Rows are not deduplicated."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
)

from postlens.functions.sentiment import NEGATIVE, has_sentiment
from postlens.functions.topics import has_topic, topic_columns
from postlens.operators.items import count_items

_TOPIC_PAIRS = "array<struct<topic_a: string, topic_b: string, posts: bigint, negative: bigint, lift: double>>"


def tag_profile(posts: DataFrame) -> DataFrame:
    """Count ``posts`` and ``occurrences`` per sentiment and tag, with the tag's ``share`` of the sentiment's posts."""
    sentiment_totals = posts.groupBy("sentiment").count()
    counts = count_items(posts, col("tags"), "tag", by=["sentiment"]).join(
        sentiment_totals, "sentiment"
    )
    return counts.select(
        "sentiment",
        "tag",
        "posts",
        "occurrences",
        (col("posts") / col("count")).alias("share"),
    )


def topic_cooccurrence(posts: DataFrame) -> DataFrame:
    """For each topic pair, return the number of ``posts`` with both, how many are ``negative``, and the ``lift``.

    All pairs are computed as conditional counts in a single aggregation, so posts are neither exploded nor shuffled.
    """
    flags = {topic: has_topic(column) for topic, column in topic_columns(posts).items()}
    total_posts = count("*").cast("double")
    is_negative = has_sentiment(NEGATIVE)
    pairs = []
    for topic_a, topic_b in combinations(sorted(flags), 2):
        both = flags[topic_a] & flags[topic_b]
        marginal_product = count_if(flags[topic_a]).cast("double") * count_if(
            flags[topic_b]
        )
        lift = try_divide(count_if(both) * total_posts, marginal_product)
        pairs.append(
            struct(
                lit(topic_a),
                lit(topic_b),
                count_if(both),
                count_if(both & is_negative),
                lift,
            )
        )
    return posts.agg(array(*pairs).cast(_TOPIC_PAIRS).alias("pairs")).select(
        inline("pairs")
    )
