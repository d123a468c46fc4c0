"""Aspect-based sentiment: score each topic in a post using only the sentences that mention it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from postlens.functions.sentiment import DEFAULT_BLEND, Blend
from postlens.functions.text import combine_text, split_sentences
from postlens.operators.analysis import analyze
from postlens.operators.partitioning import repartition_by_post
from postlens.operators.scoring import SentimentModel, explain_scores
from postlens.sources.wordlists import WordLists


def aspect_sentiment(
    posts: DataFrame,
    word_lists: WordLists,
    model: SentimentModel,
    blend: Blend = DEFAULT_BLEND,
) -> DataFrame:
    """Return the number of ``sentences``, their sentiment and the overall ``post_sentiment`` per post and topic.

    Each sentence of ``title`` and ``post_text`` is analysed separately, so negation never crosses a sentence boundary.
    A topic's sentences are then concatenated in order and scored as one text. The full post is processed in the same
    pass as sentence 0, and all steps share one shuffle.
    """
    title, body = col("title"), col("post_text")
    text_units = concat(
        array(combine_text(title, body)), split_sentences(title), split_sentences(body)
    )
    sentences = repartition_by_post(
        posts.select("post_id", "brand", title, body)
    ).select(
        "post_id",
        "brand",
        posexplode_outer(text_units).alias("sentence_no", "combined_text"),
    )
    topics = when(col("sentence_no") == 0, array(lit(None).cast("string"))).otherwise(
        col("topics")
    )
    sorted_sentences = sort_array(
        collect_list(struct("sentence_no", "processed_text", "tags"))
    )
    topic_texts = (
        analyze(sentences, word_lists)
        .withColumn("topic", explode(topics))
        .groupBy("post_id", "brand", "topic")
        .agg(
            count("*").alias("sentences"),
            array_join(sorted_sentences["processed_text"], " ").alias("processed_text"),
            flatten(sorted_sentences["tags"]).alias("tags"),
        )
    )
    post_sentiment = F.max(when(col("topic").isNull(), col("sentiment"))).over(
        Window.partitionBy("post_id")
    )
    labelled = explain_scores(topic_texts, model, blend).select(
        "post_id",
        "topic",
        "brand",
        "sentences",
        "sentiment",
        "sentiment_confidence",
        post_sentiment.alias("post_sentiment"),
    )
    return labelled.filter(col("topic").isNotNull())
