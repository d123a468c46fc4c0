"""Analyses of raw post text. Input posts must have a unique ``post_id`` and a ``combined_text`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    greatest,
    lit,
    sequence,
    sort_array,
    when,
)

from postlens.functions.arrays import join_labels
from postlens.functions.text import extract_hashtags, tokenize
from postlens.language import RUSSIAN, Language
from postlens.operators.items import count_items, explode_items
from postlens.operators.partitioning import broadcast_if_small
from postlens.operators.ranking import top_per_group
from postlens.operators.tokens import (
    annotate,
    is_negator,
    expand_negation_variants,
    token_table,
)
from postlens.sources.wordlists import WordLists


def topic_evidence(posts: DataFrame, word_lists: WordLists) -> DataFrame:
    """Explain each post's topic assignments with its keyword ``hits`` and the ``negated_hits`` that were excluded."""
    keywords = expand_negation_variants(
        word_lists.topic_keywords.select("topic", "keyword").distinct(), "keyword"
    )
    terms = annotate(token_table(posts, word_lists.language), word_lists).select(
        "post_id", "pos", "term"
    )
    is_hit = ~col("negated")
    return (
        terms.join(broadcast_if_small(keywords), "term")
        .groupBy("post_id", "topic")
        .agg(
            count_if(is_hit).alias("hits"),
            count_if("negated").alias("negated_hits"),
            join_labels(sort_array(collect_set(when(is_hit, col("keyword"))))).alias(
                "keywords"
            ),
            F.min(when(is_hit, col("pos"))).alias("first_pos"),
        )
    )


def mention_context(
    posts: DataFrame, word_lists: WordLists, radius: int = 5, limit: int = 20
) -> DataFrame:
    """Return the most frequent terms within ``radius`` tokens of each brand's mentions.

    ``pairs`` counts mention-term co-occurrences. Each mention's context window is sliced from the post's token array,
    which avoids a self-join on tokens and limits the analysis to tokens near a mention.
    """
    tokens = explode_items(
        posts, tokenize(col("combined_text"), word_lists.language), "alias"
    )
    # Include one extra token on the left to detect whether the leftmost context token is negated.
    start = greatest(col("pos") - radius - 1, lit(0))
    mentions = tokens.select(
        "post_id",
        "alias",
        (col("pos") - start).alias("centre"),
        F.slice("items", start + 1, 2 * radius + 2).alias("around"),
    ).join(broadcast_if_small(word_lists.brand_aliases), "alias")
    token_pos = col("at")
    mention_pos = col("centre")
    context_tokens = mentions.withColumn(
        "at", explode(sequence(mention_pos - radius, mention_pos + radius))
    ).select(
        "post_id",
        col("canonical").alias("mentioned"),
        get("around", token_pos).alias("word"),
        is_negator(get("around", token_pos - 1), word_lists.language).alias("negated"),
    )
    counts = (
        annotate(context_tokens, word_lists)
        .filter(col("term").isNotNull())
        .groupBy(col("mentioned").alias("canonical"), "term")
        .agg(count("*").alias("pairs"), count_distinct("post_id").alias("posts"))
    )
    return top_per_group(counts, ["canonical"], [desc("pairs"), "term"], limit)


def hashtag_ranking(
    posts: DataFrame, limit: int = 10, language: Language = RUSSIAN
) -> DataFrame:
    """Return the top hashtags per ``brand`` by post count."""
    counts = count_items(
        posts, extract_hashtags(col("combined_text"), language), "hashtag", by=["brand"]
    )
    hashtag_usage = counts.selectExpr(
        "brand", "hashtag", "posts", "occurrences AS uses"
    )
    return top_per_group(
        hashtag_usage, ["brand"], [desc("posts"), desc("uses"), "hashtag"], limit
    )
