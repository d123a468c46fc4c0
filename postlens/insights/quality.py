"""Sentiment model evaluation and diagnostics.

``explained`` posts come from :func:`postlens.operators.scoring.explain_scores`. ``labels`` holds human annotations as
``(post_id, label)``; skipped annotations and labels with no matching post are ignored.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from postlens.functions import tags
from postlens.functions.sentiment import (
    LABELS,
    NEGATIVE,
    POSITIVE,
    Blend,
    ClassScores,
    has_sentiment,
)
from postlens.models.linear import LinearModel, model_input
from postlens.operators.history import deduplicate_posts
from postlens.operators.items import count_items
from postlens.operators.ranking import top_per_group
from postlens.operators.scoring import blended_scores
from postlens.sources.workspace import materialize


def judged(posts: DataFrame, labels: DataFrame) -> DataFrame:
    """Join posts to their human ``label``, dropping unlabelled posts."""
    return posts.join(labels.filter(col("label").isNotNull()), "post_id")


def evaluate(labelled_posts: DataFrame) -> DataFrame:
    """Compute per-class confusion counts, precision, recall and F1 of ``sentiment`` against ``label``."""
    metrics = labelled_posts.agg(
        array(*(_class_metrics(label) for label in LABELS)).alias("classes")
    )
    return metrics.select(inline("classes"))


def _class_metrics(label: str) -> Column:
    is_actual = col("label") == label
    actual = count_if(is_actual)
    predicted = count_if(has_sentiment(label))
    confusion_counts = {
        prediction: count_if(is_actual & has_sentiment(prediction))
        for prediction in LABELS
    }
    return struct(
        lit(label).alias("label"),
        actual.alias("actual"),
        predicted.alias("predicted"),
        *(
            count.alias(f"as_{prediction}")
            for prediction, count in confusion_counts.items()
        ),
        try_divide(confusion_counts[label], predicted).alias("precision_rate"),
        try_divide(confusion_counts[label], actual).alias("recall_rate"),
        try_divide(2 * confusion_counts[label], actual + predicted).alias("f1"),
    )


def corrected_shares(
    explained: DataFrame, labels: DataFrame, z: float = 1.96
) -> DataFrame:
    """Estimate each brand's sentiment shares, corrected for the model's errors on its labelled posts.

    Uses the difference estimator from survey sampling. A labelled post's error is 1 for a false negative and -1 for a
    false positive, and the mean error is added to the ``model_share`` of all posts. The estimate is unbiased if the
    labelled posts are a random sample, so it is not clipped. ``margin`` is ``z`` standard errors and shrinks to 0 once
    all posts are labelled. The correction requires at least one labelled post and the margin at least two.
    """
    label = col("label")
    sample_size = col("judged")

    def class_counts(sentiment: str) -> Column:
        return struct(
            lit(sentiment).alias("sentiment"),
            count_if(has_sentiment(sentiment)).alias("predicted"),
            count_if((label == sentiment) & ~has_sentiment(sentiment)).alias("missed"),
            count_if((label != sentiment) & has_sentiment(sentiment)).alias("mistaken"),
        )

    brand_counts = (
        explained.join(labels, "post_id", "left")
        .groupBy("brand")
        .agg(
            F.count("*").alias("posts"),
            F.count(label).alias("judged"),
            array(*map(class_counts, LABELS)).alias("tallies"),
        )
    )
    model_share = col("predicted") / col("posts")
    mean_error = try_divide(col("missed") - col("mistaken"), sample_size)
    variance = (
        col("missed") + col("mistaken") - sample_size * mean_error * mean_error
    ) / (sample_size - 1)
    return brand_counts.select("*", inline("tallies")).select(
        "brand",
        "sentiment",
        "posts",
        "judged",
        model_share.alias("model_share"),
        (model_share + mean_error).alias("corrected_share"),
        when(
            sample_size > 1,
            z * sqrt((1 - sample_size / col("posts")) * variance / sample_size),
        ).alias("margin"),
    )


def calibration(labelled_posts: DataFrame) -> DataFrame:
    """Compare accuracy with mean confidence per predicted sentiment and confidence bin (``band``) of width 0.1."""
    # Cast to decimal so that floating-point error cannot push a boundary value into the lower bin.
    confidence_bin = floor(col("sentiment_confidence").cast("decimal(5,4)") * 10).cast(
        "int"
    )
    correct = count_if(col("label") == col("sentiment"))
    return labelled_posts.groupBy(
        "sentiment", least(confidence_bin, lit(9)).alias("band")
    ).agg(
        F.count("*").alias("posts"),
        correct.alias("correct"),
        (correct / F.count("*")).alias("accuracy"),
        avg("sentiment_confidence").alias("avg_confidence"),
    )


def sweep_blend(
    labelled_explained: DataFrame, percents: Sequence[int] = range(10, 101, 10)
) -> DataFrame:
    """Compute accuracy for each model weight ``alpha_pct``, giving each boost a tenth of the remaining weight.

    The model runs once and all weights are evaluated in one aggregation. ``best`` prefers the higher weight on a tie.
    """
    trials = []
    for percent in percents:
        prediction = blended_scores(
            Blend(model_weight=10 * percent, boost_weight=100 - percent)
        ).label()
        correct = count_if(prediction == col("label"))
        trials.append(struct(correct.alias("correct"), lit(percent).alias("alpha_pct")))
    counts = labelled_explained.agg(
        F.count("*").alias("judged"), array(*trials).alias("trials")
    )
    return counts.select("*", inline("trials")).select(
        "alpha_pct",
        "judged",
        "correct",
        try_divide("correct", "judged").alias("accuracy"),
        (col("alpha_pct") == array_max("trials")["alpha_pct"]).alias("best"),
    )


def boost_effect(explained: DataFrame) -> DataFrame:
    """Compute the distribution of final labels after tag boosts, per brand and ``model_label``."""
    model_label = ClassScores.of("p").label().alias("model_label")
    counts = explained.groupBy("brand", model_label, "sentiment").agg(
        F.count("*").alias("posts")
    )
    return counts.withColumn(
        "share", expr("posts / sum(posts) OVER (PARTITION BY brand, model_label)")
    )


def negative_drivers(
    scored: DataFrame, model: LinearModel, limit: int = 10
) -> DataFrame:
    """Return the top terms in each brand's negative posts by negative-minus-positive contribution to a linear model."""
    weight_diff = col("w_neg") - col("w_pos")
    negative_terms = model.weights.filter(weight_diff > 0).withColumnRenamed(
        "token", "term"
    )
    input_terms = model_input(col("processed_text"), model.max_terms)
    contributions = (
        count_items(
            scored.filter(has_sentiment(NEGATIVE)), input_terms, "term", by=["brand"]
        )
        .join(negative_terms, "term")
        .select(
            "brand",
            "term",
            "occurrences",
            "posts",
            (col("occurrences") * weight_diff).alias("push"),
        )
    )
    return top_per_group(contributions, ["brand"], [desc("push"), "term"], limit)


def review_queue(scored: DataFrame, limit: int = 20) -> DataFrame:
    """Select each brand's posts for manual review: positive posts tagged as sarcasm first, then by lowest confidence.

    Posts are ranked without their text, which is joined back only for the selected rows.
    """
    sarcastic_praise = has_sentiment(POSITIVE) & coalesce(
        array_contains("tags", tags.SARCASM), lit(False)
    )
    candidates = deduplicate_posts(
        scored,
        "brand",
        sarcastic_praise.alias("sarcastic_praise"),
        "sentiment_confidence",
    )
    queue = top_per_group(
        candidates,
        ["brand"],
        [desc("sarcastic_praise"), "sentiment_confidence", "post_id"],
        limit,
    )
    return (
        scored.select("post_id", "sentiment", "combined_text")
        .join(materialize(queue, "review-queue"), "post_id")
        .select(
            "brand",
            "place",
            "post_id",
            "sarcastic_praise",
            "sentiment",
            "sentiment_confidence",
            "combined_text",
        )
        .distinct()
    )
