"""Queries for brand, author and term trends over the scored history."""

from pyspark.sql import DataFrame, SparkSession

from postlens.insights import authors, brands, terms, timeline
from postlens.queries.inputs import history


def brand_scorecard(spark: SparkSession, tables: str) -> DataFrame:
    """Compare all brands by post volume, reach and net sentiment."""
    return brands.scorecard(history(spark, tables))


def brand_topic_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each brand's sentiment per topic with that of all other brands."""
    return brands.topic_sentiment(history(spark, tables))


def brand_mention_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize brand mentions and their sentiment in the posts collected for each brand."""
    return brands.mention_matrix(history(spark, tables))


def brand_co_mentions(spark: SparkSession, tables: str) -> DataFrame:
    """Find brands that are mentioned together."""
    return brands.co_mentions(history(spark, tables))


def share_of_voice(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each brand's weekly share of all posts."""
    return timeline.share_of_voice(history(spark, tables))


def rolling_brand_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Build a gap-filled daily series per brand with rolling seven-day volume and net sentiment."""
    return timeline.rolling_sentiment(history(spark, tables))


def negative_spikes(spark: SparkSession, tables: str) -> DataFrame:
    """Detect daily spikes in each brand's negative posts, with the top topic of each spike."""
    return timeline.negative_spikes(history(spark, tables))


def topic_trends(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each topic's monthly share of a brand's posts."""
    return timeline.topic_trends(history(spark, tables))


def author_sentiment_shifts(spark: SparkSession, tables: str) -> DataFrame:
    """Compute sentiment transition frequencies between an author's consecutive posts about a brand."""
    return authors.sentiment_transitions(history(spark, tables))


def top_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 20 most common terms per brand and sentiment."""
    return terms.top_terms(history(spark, tables))


def complaint_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each term's frequency in negative versus positive posts."""
    return terms.complaint_terms(history(spark, tables))


def trending_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the 10 fastest-growing terms per week."""
    return terms.trending_terms(history(spark, tables))


def negated_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the negated terms in each brand's posts."""
    return terms.negated_terms(history(spark, tables))


def key_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Find collocations: bigrams that occur far more often than expected by chance."""
    return terms.key_phrases(history(spark, tables))
