"""Lemma dictionary coverage per brand and its impact on topics and sentiment labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, size, struct, when

from postlens.functions.sentiment import DEFAULT_BLEND, Blend
from postlens.models.linear import LinearModel
from postlens.operators.analysis import aggregate_tokens, explode_tokens
from postlens.operators.items import VARIANT
from postlens.operators.partitioning import repartition_by_post
from postlens.operators.scoring import label_logits
from postlens.operators.tokens import screen_tokens, with_lemma, with_terms
from postlens.sources.wordlists import WordLists


def dictionary_coverage(
    posts: DataFrame,
    word_lists: WordLists,
    model: LinearModel,
    blend: Blend = DEFAULT_BLEND,
) -> DataFrame:
    """Per brand, count ``tokens`` that need a lemma, those that have one, and results an empty dictionary would change.

    Each ``combined_text`` is read and tokenised once. Its tokens are then processed within one task as two variants:
    lemmatised and unlemmatised (``bare``).
    """
    texts = repartition_by_post(posts.select("post_id", "brand", "combined_text"))
    tokens = with_lemma(
        screen_tokens(explode_tokens(texts, word_lists), word_lists), word_lists.lemmas
    )
    is_raw = col(VARIANT)
    variants = tokens.withColumn(VARIANT, explode(lit([False, True])))
    terms = with_terms(
        variants.withColumn("lemma", when(is_raw, col("form")).otherwise(col("lemma"))),
        word_lists,
    )
    scored = label_logits(
        aggregate_tokens(
            terms, word_lists, model, forms=count("form"), known=count_if("known")
        ),
        blend,
    )

    def get_result(condition: Column) -> Column:
        return F.max(when(condition, struct("forms", "known", "topics", "sentiment")))

    paired = scored.groupBy("post_id", "brand").agg(
        get_result(~is_raw).alias("full"), get_result(is_raw).alias("bare")
    )
    return paired.groupBy("brand").agg(
        count("*").alias("posts"),
        F.sum("full.forms").alias("tokens"),
        F.sum("full.known").alias("known_tokens"),
        count_if(size("full.topics") > 0).alias("topic_posts"),
        count_if(size("bare.topics") > 0).alias("bare_topic_posts"),
        count_if(col("full.topics") != col("bare.topics")).alias("changed_topics"),
        count_if(col("full.sentiment") != col("bare.sentiment")).alias(
            "changed_labels"
        ),
    )
