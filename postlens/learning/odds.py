"""Estimate each topic's effect on the odds of a complaint, controlling for other factors."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    concat_ws,
    count,
    exp,
    inline,
    lit,
    struct,
    when,
)

from postlens.functions.arrays import empty_string_array
from postlens.functions.dates import trunc_to_month
from postlens.functions.numbers import or_zero
from postlens.functions.sentiment import NEGATIVE, has_sentiment
from postlens.functions.topics import flagged_topics, topic_columns
from postlens.operators.history import deduplicate_posts
from postlens.sources.workspace import materialize

# Limits model size: each brand, source, month and topic has a coefficient that is sent to every task.
MAX_FACTORS = 2_000_000

_INTERCEPT = "intercept"


def topic_complaint_odds(posts: DataFrame) -> DataFrame:
    """Return each topic's distinct post count, negative count, odds ratio and expected negatives without its effect.

    The odds come from a logistic regression on brand, source, month and all topics, where a null source or month is its
    own category. An L2 penalty of half the sum of squared coefficients, intercept included, is added to the loss, so a
    topic with no posts has an odds ratio of 1. Posts with identical factors and label are fitted as one weighted row.
    More than ``MAX_FACTORS`` distinct values raise ``ValueError`` rather than being truncated.
    """
    controls = {
        "brand": col("brand"),
        "source": col("source"),
        "month": trunc_to_month(col("date")).cast("string"),
    }
    factors = array(
        lit(_INTERCEPT),
        *(concat_ws("=", lit(name), value) for name, value in controls.items()),
    )
    unique_posts = deduplicate_posts(
        posts, "brand", "source", "date", "sentiment", *topic_columns(posts).values()
    )
    grouped = unique_posts.groupBy(
        concat(factors, flagged_topics(posts)).alias("factors"),
        has_sentiment(NEGATIVE).cast("int").alias("label"),
    )
    cells, coefficients = _fit_logistic_regression(
        materialize(grouped.agg(count("*").alias("posts")), "complaint-cells")
    )

    def build_metrics(topic: str) -> Column:
        topic_posts = when(array_contains("factors", topic), col("posts"))
        coefficient = lit(coefficients.get(topic, 0.0))
        return struct(
            lit(topic).alias("topic"),
            or_zero(F.sum(topic_posts)).alias("posts"),
            or_zero(F.sum(topic_posts * col("label"))).alias("negative"),
            exp(coefficient).alias("odds_ratio"),
            or_zero(
                F.sum(topic_posts / (1 + exp(coefficient - col("log_odds"))))
            ).alias("expected_negative"),
        )

    schema = "array<struct<topic: string, posts: long, negative: long, odds_ratio: double, expected_negative: double>>"
    return cells.agg(
        array(*map(build_metrics, topic_columns(posts))).cast(schema).alias("topics")
    ).select(inline("topics"))


def _fit_logistic_regression(cells: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Fit a weighted logistic regression and return ``cells`` with ``log_odds``, plus each factor's coefficient."""
    (total_posts,) = cells.agg(F.sum("posts")).first()
    if not total_posts:
        return cells.withColumn("log_odds", lit(0.0)), {}
    encoder = CountVectorizer(
        inputCol="factors", outputCol="features", vocabSize=MAX_FACTORS + 1
    ).fit(cells)
    if len(encoder.vocabulary) > MAX_FACTORS:
        raise ValueError(
            f"Found more than {MAX_FACTORS:,} brands, sources, months and topics"
        )
    # MLlib ignores zero-variance features, such as a factor present in every row. A dummy row with no factors prevents
    # that and only adds a constant to the loss.
    dummy_row = cells.sparkSession.range(1, numPartitions=1).select(
        empty_string_array(), lit(1), lit(total_posts)
    )
    estimator = LogisticRegression(
        family="binomial",
        weightCol="posts",
        regParam=1 / (2 * total_posts),
        fitIntercept=False,
        standardization=False,
        maxIter=1000,
        tol=1e-9,
    )
    model = estimator.fit(encoder.transform(cells.union(dummy_row)))
    predictions = model.transform(encoder.transform(cells)).withColumn(
        "log_odds", vector_to_array("rawPrediction")[1]
    )
    return predictions, dict(
        zip(encoder.vocabulary, model.coefficients.toArray().tolist())
    )
