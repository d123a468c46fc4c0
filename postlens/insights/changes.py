"""Impact analysis for model, keyword and negation rule changes, to decide whether reprocessing is worth the cost."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, explode, get

from postlens.functions.sentiment import DEFAULT_BLEND, Blend
from postlens.functions.text import tokenize
from postlens.functions.topics import flagged_topics
from postlens.insights.terms import explode_distinct_terms
from postlens.language import RUSSIAN, Language
from postlens.operators.history import union_with_origin
from postlens.operators.items import explode_items
from postlens.operators.partitioning import broadcast_if_small, repartition_if_small
from postlens.operators.scoring import SentimentModel, explain_scores
from postlens.operators.tokens import is_negator


def label_drift(
    history: DataFrame, model: SentimentModel, blend: Blend = DEFAULT_BLEND
) -> DataFrame:
    """Rescore distinct posts and count them per brand, ``stored_sentiment`` and new label.

    ``share`` is relative to the brand's posts with that stored label.
    """
    stored = [
        col("sentiment").alias("stored_sentiment"),
        col("sentiment_confidence").alias("stored_confidence"),
    ]
    # Deduplicating on post_id alone produces the partitioning that scoring needs.
    deduped = repartition_if_small(
        history.select("post_id", "brand", "processed_text", "tags", *stored)
    ).dropDuplicates(["post_id"])
    rescored = explain_scores(deduped, model, blend)
    transitions = rescored.groupBy("brand", "stored_sentiment", "sentiment").agg(
        count("*").alias("posts"),
        avg("stored_confidence").alias("avg_stored_confidence"),
        avg("sentiment_confidence").alias("avg_confidence"),
    )
    stored_label_window = Window.partitionBy("brand", "stored_sentiment")
    return transitions.withColumn(
        "share", col("posts") / F.sum("posts").over(stored_label_window)
    )


def keyword_change_impact(history: DataFrame, topic_keywords: DataFrame) -> DataFrame:
    """Count the distinct posts per brand that ``kept``, ``gained`` or ``lost`` each topic under the given keywords.

    Uses the stored terms, so no text is reanalysed. A null topic flag is treated as unset.
    """
    keywords = broadcast_if_small(topic_keywords).selectExpr("keyword AS term", "topic")
    stored_topics = history.select(
        "post_id", "brand", explode(flagged_topics(history)).alias("topic")
    )
    new_topics = (
        explode_distinct_terms(history)
        .join(keywords, "term")
        .select(*stored_topics.columns)
    )
    before, after = col("before"), col("after")
    return (
        union_with_origin({"before": stored_topics, "after": new_topics})
        .groupBy(*stored_topics.columns)
        .agg(
            *(
                bool_or(col("origin") == origin).alias(origin)
                for origin in ("before", "after")
            )
        )
        .groupBy("brand", "topic")
        .agg(
            count_if(before & after).alias("kept"),
            count_if(~before).alias("gained"),
            count_if(~after).alias("lost"),
        )
    )


def negation_agreement(
    posts: DataFrame, parses: DataFrame, language: Language = RUSSIAN
) -> DataFrame:
    """Count how often each negator's syntactic head is the next token, a later token, an earlier token or itself.

    Higher ``agreement`` means less benefit from a dependency parser. Occurrences with no head in the post are excluded.
    """
    tokens = explode_items(
        posts.join(parses, "post_id"),
        tokenize(col("combined_text"), language),
        "negator",
    )
    head = get("heads", col("pos"))
    distance = col("distance")
    return (
        tokens.filter(
            is_negator(col("negator"), language) & get("items", head).isNotNull()
        )
        .select("negator", (head - col("pos")).alias("distance"))
        .groupBy("negator")
        .agg(
            count("*").alias("uses"),
            count_if(distance == 1).alias("next_token"),
            count_if(distance > 1).alias("later_token"),
            count_if(distance < 0).alias("earlier_token"),
            count_if(distance == 0).alias("itself"),
        )
        .withColumn("agreement", col("next_token") / col("uses"))
    )
