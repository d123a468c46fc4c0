"""Naive Bayes sentiment models trained on human labels.

Training is a single aggregation and the model is a table, so neither is limited by vocabulary size. ``labels`` has
columns ``(post_id, label, held_out)``; held-out labels are never used for training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from postlens.functions.arrays import or_empty_array
from postlens.functions.numbers import or_zero
from postlens.functions.sentiment import LABELS, LABEL_BY_SUFFIX, ClassScores
from postlens.functions.text import split_terms
from postlens.insights.quality import judged
from postlens.models.linear import MODEL_INPUT_LIMIT, model_input, sum_weights
from postlens.operators.scoring import classify
from postlens.sources.folders import checkpoint
from postlens.sources.tables import SCHEMAS, store_table

# Sentinel feature added to every post. It cannot collide with a real term, and its weights are the class priors.
_PRIOR_TOKEN = " prior"


def fit_token_weights(
    posts: DataFrame, labels: DataFrame, max_terms: int | None = MODEL_INPUT_LIMIT
) -> DataFrame:
    """Fit a multinomial weight table with add-one smoothing for :class:`~postlens.models.linear.LinearModel`."""
    counts = _class_counts(posts, labels, model_input(col("processed_text"), max_terms))
    totals = counts.agg(count("*").alias("terms"), *_class_sums()).first()
    weights = (
        log((col(suffix) + 1) / (totals[suffix] + totals.terms))
        for suffix in LABEL_BY_SUFFIX
    )
    return _weight_table(counts, ClassScores(*weights))


@dataclass(frozen=True)
class BayesClassifier:
    """A sentiment classifier with binary term and tag features, for texts of any length.

    Using presence rather than frequency prevents a post that repeats a word hundreds of times from dominating that
    word's weight. The classifier can be passed to the scoring job like any other model.
    """

    weights: DataFrame

    @classmethod
    def train(
        cls, posts: DataFrame, labels: DataFrame, smoothing: float = 8.0
    ) -> BayesClassifier:
        """Fit the weights, adding ``smoothing`` class-neutral pseudo-counts per feature to regularise rare features."""
        counts = _class_counts(posts, labels, _features("processed_text"))
        totals = {
            suffix: total + 1
            for suffix, total in counts.agg(*_class_sums()).first().asDict().items()
        }
        smoothing_rate = smoothing / sum(totals.values())
        weights = (
            log(
                when(col("token") == _PRIOR_TOKEN, col(suffix) + 1).otherwise(
                    col(suffix) / total + smoothing_rate
                )
            )
            for suffix, total in totals.items()
        )
        return cls(_weight_table(counts, ClassScores(*weights)))

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> BayesClassifier:
        """Load a saved model."""
        return cls(spark.read.schema(SCHEMAS["token_weights"]).parquet(location))

    def save(self, location: str) -> None:
        """Save the model, overwriting any existing one."""
        store_table(self.weights, location)

    def with_logits(
        self,
        posts: DataFrame,
        text_column: str = "processed_text",
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add ``logit_neg``, ``logit_neu`` and ``logit_pos`` to posts with ``tags`` and a unique ``post_id``."""
        return sum_weights(posts, _features(text_column), self.weights, keep)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Return the class probabilities and most probable ``sentiment`` for each post."""
        features = posts.select("post_id", "processed_text", "tags")
        return classify(features, self).withColumnRenamed("model_label", "sentiment")


def training_labels(labels: DataFrame) -> DataFrame:
    """Return the non-null labels that are not held out."""
    return labels.filter(col("label").isNotNull() & ~col("held_out"))


def held_out_accuracy(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the ``accuracy`` and the majority-class ``baseline`` on held-out posts."""
    post_count = count("*")
    majority_count = greatest(*(count_if(col("label") == label) for label in LABELS))
    return judged(predictions, labels.filter("held_out")).agg(
        post_count.alias("posts"),
        try_divide(count_if(col("label") == col("sentiment")), post_count).alias(
            "accuracy"
        ),
        try_divide(majority_count, post_count).alias("baseline"),
    )


def _features(text_column: str) -> Column:
    return array_distinct(
        concat(
            lit([_PRIOR_TOKEN]),
            split_terms(col(text_column)),
            or_empty_array(col("tags")),
        )
    )


def _class_counts(posts: DataFrame, labels: DataFrame, tokens: Column) -> DataFrame:
    examples = posts.join(training_labels(labels), "post_id").select(
        "label", explode(tokens).alias("token")
    )
    count_exprs = (
        count_if(col("label") == label).alias(suffix)
        for suffix, label in LABEL_BY_SUFFIX.items()
    )
    return checkpoint(
        examples.filter(col("token").isNotNull()).groupBy("token").agg(*count_exprs)
    )


def _class_sums() -> list[Column]:
    return [or_zero(F.sum(suffix)).alias(suffix) for suffix in LABEL_BY_SUFFIX]


def _weight_table(counts: DataFrame, weights: ClassScores) -> DataFrame:
    return counts.withColumns(weights.named("w")).drop(*LABEL_BY_SUFFIX)
