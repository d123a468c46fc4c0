"""Reporting queries over the scored history: filters, exact aggregates and approximate aggregates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod

from postlens.functions.sentiment import NEGATIVE
from postlens.insights import estimates, labels, overview
from postlens.insights.search_index import SearchIndex
from postlens.insights.summary import Summary
from postlens.insights.views import SavedViews
from postlens.operators.partitioning import repartition_if_small
from postlens.operators.selection import Selection
from postlens.queries.inputs import history, output_folder
from postlens.sources.tables import read_table, store_table

FEES_PATTERN = "(NEG_)?(тариф|купон)[а-яё]*"
SERVICE_COMPLAINTS = Selection(
    sentiments=[NEGATIVE], topics=["TOPIC_DELIVERY_TIME", "TOPIC_CHATBOT"]
)
SUMMARY_BATCHES = 3


def report_facets(spark: SparkSession, tables: str) -> DataFrame:
    """Return the source, brand and sentiment facet values, each with its date range."""
    return overview.facets(history(spark, tables))


def filter_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the posts matching each saved view."""
    return (
        _saved_views(spark, tables)
        .matches(history(spark, tables))
        .select("view_name", "post_id")
    )


def saved_view_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the KPIs for each saved view."""
    return _saved_views(spark, tables).kpis(history(spark, tables))


def saved_view_reports_from_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Compute all metrics for each saved view from a summary of the history built incrementally in three batches."""
    posts = history(spark, tables)
    summary = Summary.create(spark, output_folder(spark, "summary"))
    for batch_id in range(SUMMARY_BATCHES):
        summary.add(
            posts.filter(pmod("post_id", lit(SUMMARY_BATCHES)) == batch_id), batch_id
        )
    return _saved_views(spark, tables).figures(summary.cells(), posts)


def topic_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Rank topics by post count within each saved view."""
    return _saved_views(spark, tables).topic_ranking(history(spark, tables))


def search_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Find posts that mention tariffs or coupons, with a snippet around the first match."""
    results = overview.search(history(spark, tables), FEES_PATTERN)
    return results.select(
        "post_id", "brand", "date", "sentiment", "matches", "first_match", "snippet"
    )


def indexed_search(spark: SparkSession, tables: str) -> DataFrame:
    """Write a trigram index of the history and use it to match posts for each saved view with a search pattern."""
    index = SearchIndex.create(spark, output_folder(spark, "search-index"))
    views = _saved_views(spark, tables)
    index.add(
        repartition_if_small(history(spark, tables).drop("combined_text", "tags")),
        batch_id=0,
    )
    searches = {
        name: selection
        for name, selection in views.selections.items()
        if selection.search_pattern
    }
    return index.matches(searches).select("view_name", "post_id", "sentiment")


def daily_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Count posts by day and sentiment over the full history."""
    return overview.daily_counts(overview.compute_daily_totals(history(spark, tables)))


def post_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 100 negative posts about delivery or the chatbot, with their original text."""
    return overview.preview(SERVICE_COMPLAINTS.apply(history(spark, tables)))


def report_cube(spark: SparkSession, tables: str) -> DataFrame:
    """Compute and write an aggregate cube over brand, source, month and sentiment."""
    return store_table(
        overview.cube(history(spark, tables)), output_folder(spark, "cube")
    )


def tag_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute tag frequencies by sentiment."""
    return labels.tag_profile(history(spark, tables))


def topic_cooccurrence(spark: SparkSession, tables: str) -> DataFrame:
    """Find co-occurring topics and measure negative sentiment in the posts they share."""
    return labels.topic_cooccurrence(history(spark, tables))


def approx_brand_reach(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct author count for each brand, per month and overall."""
    return estimates.brand_reach(history(spark, tables))


def approx_post_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute approximate percentiles of text length and confidence per brand."""
    return estimates.post_quantiles(history(spark, tables))


def approx_frequent_terms(spark: SparkSession, tables: str) -> DataFrame:
    """Return the most frequent terms per sentiment, with approximate counts."""
    return estimates.frequent_terms(history(spark, tables))


def sampled_brand_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Write a random sample of 1,000 rows per brand and compute each brand's sentiment shares from it."""
    sample = store_table(
        estimates.sample_per_brand(history(spark, tables)),
        output_folder(spark, "sample"),
    )
    return estimates.sampled_kpis(sample)


def _saved_views(spark: SparkSession, tables: str) -> SavedViews:
    return SavedViews(read_table(spark, tables, "saved_views"))
