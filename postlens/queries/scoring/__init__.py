"""Queries that score the preprocessed posts and evaluate the predictions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.sentiment import NEGATIVE, NEUTRAL, POSITIVE
from postlens.insights import aspects, changes, quality
from postlens.models.batched import BatchedModel, load_weight_table
from postlens.operators.partitioning import repartition_by_post, repartition_if_small
from postlens.operators.scoring import classify, explain_scores, probabilities, score
from postlens.queries import inputs
from postlens.sources.folders import qualify_path
from postlens.sources.tables import table_path
from postlens.sources.wordlists import WordLists


def sentiment_logits(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the linear model's logits and class probabilities for each post."""
    return probabilities(
        inputs.prepared_posts(spark, tables), inputs.linear_model(spark, tables)
    )


def custom_model_inference(spark: SparkSession, tables: str) -> DataFrame:
    """Predict probabilities and labels using a Python model with a custom class order."""
    label_order = (NEUTRAL, POSITIVE, NEGATIVE)
    load_model = partial(
        load_weight_table,
        qualify_path(spark, table_path(tables, "token_weights")),
        label_order,
    )
    return classify(
        repartition_if_small(inputs.prepared_posts(spark, tables)),
        BatchedModel(load_model, label_order),
    )


def blend_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Return each post's tag boosts and three blended class scores."""
    return _load_score_breakdown(spark, tables).select(
        "post_id", "boost_pos", "boost_neg", "score_neg", "score_neu", "score_pos"
    )


def boost_effect(spark: SparkSession, tables: str) -> DataFrame:
    """Measure how often tag boosts change the model's label, per brand."""
    return quality.boost_effect(_load_score_breakdown(spark, tables))


def negative_drivers(spark: SparkSession, tables: str) -> DataFrame:
    """Return the top 10 terms per brand by contribution to negative sentiment."""
    model = inputs.linear_model(spark, tables)
    return quality.negative_drivers(
        score(repartition_by_post(_load_scoring_inputs(spark, tables)), model), model
    )


def blend_weight_sweep(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate accuracy against human labels for 10 model-versus-tag blend weights."""
    return quality.sweep_blend(_load_score_breakdown(spark, tables, only_judged=True))


def evaluate_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the scoring job's confusion matrix, precision, recall and F1 against human labels."""
    return quality.evaluate(_load_score_breakdown(spark, tables, only_judged=True))


def corrected_brand_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each brand's sentiment shares with a margin of error, using human labels to correct for model error."""
    return quality.corrected_shares(
        _load_score_breakdown(spark, tables), inputs.human_labels(spark, tables)
    )


def confidence_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Measure agreement with human labels by prediction confidence."""
    return quality.calibration(_load_score_breakdown(spark, tables, only_judged=True))


def review_queue(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 highest-priority labels for manual review from each brand's history."""
    return quality.review_queue(inputs.history(spark, tables))


def label_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each brand's stored labels with the current model's predictions on each post's first 512 terms."""
    return changes.label_drift(
        inputs.history(spark, tables), inputs.linear_model(spark, tables)
    )


def aspect_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Score each topic in each raw post from the sentences that mention it, alongside the post's overall sentiment."""
    word_lists = WordLists.read(spark, tables)
    model = inputs.linear_model(spark, tables)
    return aspects.aspect_sentiment(inputs.raw_posts(spark, tables), word_lists, model)


def _load_scoring_inputs(spark: SparkSession, tables: str) -> DataFrame:
    return inputs.prepared_posts(spark, tables).select(
        "post_id", "brand", "processed_text", "tags"
    )


def _load_score_breakdown(
    spark: SparkSession, tables: str, only_judged: bool = False
) -> DataFrame:
    breakdown = explain_scores(
        _load_scoring_inputs(spark, tables), inputs.linear_model(spark, tables)
    )
    return (
        quality.judged(breakdown, inputs.human_labels(spark, tables))
        if only_judged
        else breakdown
    )
