"""Sentiment scoring: run a model on each post's terms and adjust its output with tag-based boosts."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postlens.functions.arrays import or_empty_array
from postlens.functions.sentiment import (
    DEFAULT_BLEND,
    NEGATIVE_BOOSTS,
    POSITIVE_BOOSTS,
    Blend,
    ClassScores,
    count_tags,
)
from postlens.functions.text import or_empty

_WORKING_COLUMNS = (
    *(
        f"{prefix}_{suffix}"
        for prefix in ("logit", "p", "score")
        for suffix in ClassScores._fields
    ),
    "boost_pos",
    "boost_neg",
)


class SentimentModel(Protocol):
    """Interface for models that map text to three class logits. See :mod:`postlens.models` for implementations."""

    def with_logits(
        self, posts: DataFrame, text_column: str, keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Add ``logit_neg``, ``logit_neu`` and ``logit_pos`` to every row, retaining all columns or only ``keep``."""


def with_scoring_defaults(posts: DataFrame) -> DataFrame:
    """Fill null ``processed_text`` with an empty string and null ``tags`` with an empty array."""
    return posts.withColumns(
        {
            "processed_text": or_empty(col("processed_text")),
            "tags": or_empty_array(col("tags")),
        }
    )


def probabilities(
    posts: DataFrame, model: SentimentModel, text_column: str = "processed_text"
) -> DataFrame:
    """Return each ``post_id`` with the model's logits and class probabilities ``p_neg``, ``p_neu`` and ``p_pos``."""
    return _with_softmax(model.with_logits(posts, text_column, keep=["post_id"]))


def classify(
    posts: DataFrame, model: SentimentModel, text_column: str = "processed_text"
) -> DataFrame:
    """Return each post's class probabilities and predicted ``model_label``, without applying boosts."""
    model_label = ClassScores.of("p").label().alias("model_label")
    return probabilities(posts, model, text_column).select(
        "post_id", *ClassScores.of("p"), model_label
    )


def with_boosts(posts: DataFrame) -> DataFrame:
    """Add ``boost_pos`` and ``boost_neg``, the counts of tags that boost positive and negative sentiment."""
    tags = col("tags")
    return posts.withColumns(
        {
            "boost_pos": count_tags(tags, POSITIVE_BOOSTS),
            "boost_neg": count_tags(tags, NEGATIVE_BOOSTS),
        }
    )


def blended_scores(blend: Blend) -> ClassScores:
    """Blend each row's class probabilities and boosts into class scores."""
    return blend.scores(ClassScores.of("p"), col("boost_pos"), col("boost_neg"))


def score(
    posts: DataFrame,
    model: SentimentModel,
    blend: Blend = DEFAULT_BLEND,
    text_column: str = "processed_text",
) -> DataFrame:
    """Add ``sentiment`` and ``sentiment_confidence`` to analysed posts, including those with empty text."""
    return label_logits(
        model.with_logits(with_scoring_defaults(posts), text_column), blend
    )


def label_logits(posts: DataFrame, blend: Blend = DEFAULT_BLEND) -> DataFrame:
    """Replace the logit columns with ``sentiment`` and ``sentiment_confidence``."""
    return _with_sentiment(with_boosts(posts), blend).drop(*_WORKING_COLUMNS)


def explain_scores(
    posts: DataFrame,
    model: SentimentModel,
    blend: Blend = DEFAULT_BLEND,
    text_column: str = "processed_text",
) -> DataFrame:
    """Return sentiment labels with the intermediate ``logit_*``, ``p_*``, ``boost_*`` and ``score_*`` columns.

    Text and tags are omitted. Both are reduced to numeric values map-side, so neither is shuffled.
    """
    boosted = with_boosts(posts)
    return _with_sentiment(
        model.with_logits(
            boosted, text_column, keep=boosted.drop(text_column, "tags").columns
        ),
        blend,
    )


def _with_softmax(posts: DataFrame) -> DataFrame:
    return posts.withColumns(ClassScores.of("logit").softmax().named("p"))


def _with_sentiment(posts: DataFrame, blend: Blend) -> DataFrame:
    scores = ClassScores.of("score")
    sentiment_columns = {
        "sentiment": scores.label(),
        "sentiment_confidence": scores.confidence(),
    }
    return (
        _with_softmax(posts)
        .withColumns(blended_scores(blend).named("score"))
        .withColumns(sentiment_columns)
    )
