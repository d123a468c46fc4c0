"""Classification of keyword-defined topics in posts that lack the keywords. Posts are deduplicated first."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    inline,
    lit,
    log,
    sqrt,
    struct,
    when,
)

from postlens.functions.numbers import or_zero
from postlens.functions.topics import has_topic, topic_columns
from postlens.insights.terms import ALL_POSTS_SENTINEL, distinct_terms_with_sentinel
from postlens.operators.history import deduplicate_posts
from postlens.operators.lookup import join_lookup
from postlens.operators.partitioning import broadcast_if_small
from postlens.sources.folders import checkpoint
from postlens.sources.workspace import materialize


def classify_topics(
    posts: DataFrame,
    topic_keywords: DataFrame,
    is_test: Column,
    smoothing: float = 30.0,
) -> DataFrame:
    """Learn each topic flag from non-keyword terms and predict it for the posts matching ``is_test``.

    Returns ``(post_id, topic, flagged, probability)``. Naive Bayes sums the log-likelihood ratios of a post's terms for
    all topics in one pass. These scores are overconfident, so a small logistic regression calibrates them using the
    post's length and the topic's base rate. Null flags and the flags of test posts are excluded from training.
    """
    flags = topic_columns(posts)
    unique_posts = deduplicate_posts(
        posts,
        coalesce(is_test, lit(False)).alias("is_test"),
        *flags.values(),
        "processed_text",
    )
    keywords = (
        broadcast_if_small(topic_keywords)
        .selectExpr("keyword AS term")
        .filter(col("term") != ALL_POSTS_SENTINEL)
    )
    terms = (
        unique_posts.withColumn("term", explode(distinct_terms_with_sentinel()))
        .drop("processed_text")
        .join(keywords, "term", "left_anti")
    )
    indicators = {
        name: in_class
        for column in flags.values()
        for name, in_class in _class_indicators(column).items()
    }
    count_exprs = (
        count_if(in_class).alias(name) for name, in_class in indicators.items()
    )
    counts = materialize(
        terms.filter(~col("is_test")).groupBy("term").agg(*count_exprs),
        "topic-term-counts",
    )
    totals = counts.agg(*(_class_totals(name) for name in indicators)).first()

    per_topic = (
        struct(
            lit(topic).alias("topic"),
            F.max(column).alias("flagged"),
            _features(column, totals, smoothing),
        )
        for topic, column in flags.items()
    )
    by_post = (
        join_lookup(terms, "term", counts)
        .groupBy("post_id", "is_test")
        .agg(array(*per_topic).alias("topics"))
    )
    examples = checkpoint(by_post).select("post_id", "is_test", inline("topics"))
    log_odds = _fit_log_odds(
        examples.filter(~col("is_test") & col("flagged").isNotNull())
    )
    probability = 1 / (1 + exp(-log_odds))
    return examples.filter("is_test").select(
        "post_id", "topic", "flagged", probability.alias("probability")
    )


def _class_indicators(column: str) -> dict[str, Column]:
    """Return boolean columns marking the positive and negative training examples for a topic flag."""
    flag = when(~col("is_test"), has_topic(column))
    return {
        f"with_{column}": flag.eqNullSafe(True),
        f"without_{column}": flag.eqNullSafe(False),
    }


def _class_totals(name: str) -> Column:
    # The sentinel term appears in every post, so the maximum count equals the number of posts.
    return expr(
        f"struct(coalesce(sum({name}), 0) + 1 AS terms, coalesce(max({name}), 0) + 1 AS posts)"
    ).alias(name)


def _features(column: str, totals: Row, smoothing: float) -> Column:
    """Aggregate a post's terms into features: scaled log-likelihood ratio, log term count and prior log odds."""
    indicators = _class_indicators(column)
    smoothing_rate = smoothing / sum(totals[name].terms for name in indicators)
    # Leave-one-out: subtract a training post's own counts so that it is scored like an unseen post.
    pos_rate, neg_rate = (
        (or_zero(col(name)) - in_class.cast("int")) / totals[name].terms
        + smoothing_rate
        for name, in_class in indicators.items()
    )
    num_pos, num_neg = (totals[name].posts for name in indicators)
    term_count = count("*")
    score = F.sum(log(pos_rate / neg_rate)) / sqrt(term_count)
    return array(score, log(term_count), lit(math.log(num_pos / num_neg))).alias(
        "features"
    )


def _fit_log_odds(examples: DataFrame) -> Column:
    if examples.isEmpty():
        return lit(0.0)
    label = has_topic("flagged").cast("double")
    training = examples.select(
        label.alias("label"), array_to_vector("features").alias("features")
    )
    model = LogisticRegression(family="binomial", maxIter=20, tol=1e-4).fit(training)
    weighted = (
        col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return sum(weighted, lit(model.intercept))
