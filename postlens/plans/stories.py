"""Upsert rescraped stories, keeping the latest analysed version of each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, max_by, struct

from postlens.functions.dates import trunc_to_month
from postlens.operators.history import union_tables
from postlens.operators.normalize import with_brand, with_utc_date
from postlens.operators.partitioning import repartition_by_post
from postlens.plans.preprocess import Preprocessor
from postlens.sources.revisions import KeyedTable
from postlens.sources.tables import collect_settings

STORY_KEY = ("brand", "story_id")


def story_table(spark: SparkSession, location: str) -> KeyedTable:
    """Return the keyed table with one row per brand and story."""
    return KeyedTable(spark, location, STORY_KEY)


def monthly_scrapes(raw_posts: DataFrame) -> list[DataFrame]:
    """Split raw posts into batches by calendar month of ``scraped_at``, oldest first. Returns at least one batch."""
    scraped_at = col("scraped_at")
    batches = []
    for (month,) in sorted(
        collect_settings(
            raw_posts.select(trunc_to_month(scraped_at)).distinct(), "month"
        )
    ):
        start, end = (
            add_months(lit(month), offset).cast("timestamp_ntz") for offset in (0, 1)
        )
        batches.append(raw_posts.filter((scraped_at >= start) & (scraped_at < end)))
    return batches or [raw_posts]


def merge_scrape(
    table: KeyedTable, batch: DataFrame, preprocessor: Preprocessor
) -> None:
    """Upsert a batch of scraped stories. Rows with a null ``story_id`` are dropped.

    The latest version is chosen by ``scraped_at``, with ties broken by the highest ``post_id``; ``first_seen`` and
    ``last_seen`` span all versions. The merge is therefore idempotent and order-independent. Only stories in the
    batch are analysed and written, each in its latest version.
    """
    updates = with_utc_date(with_brand(batch), preprocessor.date_formats).filter(
        col("story_id").isNotNull()
    )
    versions = updates.withColumns(
        {"first_seen": col("scraped_at"), "last_seen": col("scraped_at")}
    )
    if table.newest() >= 0:
        versions = union_tables(versions, table.read(versions.columns, keys_of=updates))
    table.upsert(preprocessor.apply(repartition_by_post(_latest_versions(versions))))


def _latest_versions(versions: DataFrame) -> DataFrame:
    # Unlike a window, partial aggregation deduplicates frequently scraped stories in each task before the shuffle.
    content = struct(*versions.drop(*STORY_KEY, "first_seen", "last_seen").columns)
    latest = versions.groupBy(*STORY_KEY).agg(
        max_by(content, struct("scraped_at", "post_id")).alias("content"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return latest.select(*STORY_KEY, "content.*", "first_seen", "last_seen")
