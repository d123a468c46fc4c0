"""Data quality metrics for the scraped input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, make_dt_interval

from postlens.functions.dates import parse_utc
from postlens.functions.text import or_empty


def scrape_health(records: DataFrame, late_after_hours: int = 48) -> DataFrame:
    """Report per-brand counts of duplicates, cross-brand stories, missing or invalid fields and late records.

    ``records`` must have a ``brand`` and the raw, unparsed date. A record may fail several checks.
    """
    raw_date = col("date")
    posted_at = col("posted_at")
    checks = {
        "no_date": raw_date.isNull(),
        "bad_date": raw_date.isNotNull() & posted_at.isNull(),
        "no_text": (or_empty(col("title")) == "") & (or_empty(col("post_text")) == ""),
        "no_source": col("source").isNull(),
        "late": col("scraped_at")
        > posted_at + make_dt_interval(hours=lit(late_after_hours)),
    }
    stories = (
        records.withColumn("posted_at", parse_utc(raw_date))
        .groupBy("brand", "story_id")
        .agg(
            count("*").alias("posts"),
            *(count_if(failed).alias(name) for name, failed in checks.items()),
        )
    )
    # After aggregation, a story has at most one row per brand regardless of how often it was scraped.
    brands_per_story = count("story_id").over(Window.partitionBy("story_id"))
    return (
        stories.withColumn("shared", brands_per_story > 1)
        .groupBy("brand")
        .agg(
            F.sum("posts").alias("posts"),
            count("story_id").alias("stories"),
            count_if("shared").alias("shared_stories"),
            *(F.sum(name).alias(name) for name in checks),
        )
    )
