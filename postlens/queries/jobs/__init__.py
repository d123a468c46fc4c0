"""End-to-end batch jobs. Each returns its output as a DataFrame."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, size

from postlens.functions.sentiment import LABELS, count_sentiment
from postlens.functions.topics import topic_columns
from postlens.insights import overview, scrapes
from postlens.insights.engagement import engagement
from postlens.operators.normalize import normalize
from postlens.operators.partitioning import repartition_by_post
from postlens.operators.scoring import score
from postlens.operators.selection import Selection
from postlens.plans.enrich import ResumableRun
from postlens.plans.preprocess import refresh_brands, run_preprocess
from postlens.plans.report import run_report
from postlens.plans.score import combine_tables, run_score
from postlens.plans.stories import merge_scrape, monthly_scrapes, story_table
from postlens.plans.workflow import run_workflow
from postlens.queries import inputs
from postlens.queries.inputs import ANALYSIS_COLUMNS, LABEL_COLUMNS, output_folder
from postlens.sources.exports import ExportFormat
from postlens.sources.store import compact, replace_table
from postlens.sources.tables import store_table, table_path
from postlens.sources.versions import VersionedTable

PRICES_AND_DELIVERY_IN_SPRING = Selection(
    date_from=dt.date(2024, 2, 1),
    date_to=dt.date(2024, 5, 31),
    topics=["TOPIC_PRICING", "TOPIC_DELIVERY_TIME"],
)
MARCH = Selection(
    date_from=dt.date(2024, 3, 1), date_to=dt.date(2024, 3, 31), whole_end_day=True
)


def read_csv_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Read the valid records of all exports into one table of string columns, regardless of header differences."""
    posts = inputs.restore_drop_folder(spark, tables).read().posts()
    return posts.select(
        "file_path",
        "brand",
        "story_id",
        "date",
        "title",
        "post_text",
        "source",
        "rating",
        "comments",
    )


def validate_csv_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Return the status and record counts of each file in the drop folder, quarantining unreadable input."""
    with inputs.restore_drop_folder(spark, tables).read_all().parsed_once() as exports:
        exports.quarantine(output_folder(spark, "quarantine"))
        return store_table(
            exports.file_report(), output_folder(spark, "file-report")
        ).drop("brand")


def normalize_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each raw post's brand, UTC posting time and combined text."""
    return normalize(inputs.raw_posts(spark, tables)).select(
        "post_id", "brand", "date", "combined_text"
    )


def scrape_health(spark: SparkSession, tables: str) -> DataFrame:
    """Return data quality metrics per brand: duplicate, undated, empty and late records."""
    return scrapes.scrape_health(inputs.raw_posts(spark, tables))


def preprocess_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Run the preprocessing job: clean, tag and topic-flag all exported posts, and write them partitioned by brand."""
    drop_folder = inputs.restore_drop_folder(spark, tables)
    preprocessor = inputs.preprocessor(spark, tables)
    posts = inputs.with_standard_flags(
        run_preprocess(drop_folder, output_folder(spark, "preprocessed"), preprocessor)
    )
    flags = topic_columns(posts).values()
    return posts.select(
        "file_path",
        "brand",
        "story_id",
        "source",
        "date",
        "combined_text",
        *ANALYSIS_COLUMNS,
        *flags,
    )


def score_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the scoring job: assign a sentiment to every preprocessed post and write all brands to one table."""
    prepared_path = table_path(tables, "prepared_posts")
    model = inputs.linear_model(spark, tables)
    scored = run_score(spark, prepared_path, output_folder(spark, "scored"), model)
    return scored.select(
        "post_id", "brand", "date", "source", "processed_text", *LABEL_COLUMNS
    )


def brand_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run the reporting job: return all metrics for posts about pricing or delivery from February to May 2024.

    Also writes the report tables, including the facets, ranked topics and preview.
    """
    report = run_report(
        spark, table_path(tables, "scored_posts"), PRICES_AND_DELIVERY_IN_SPRING
    )
    report.save(output_folder(spark, "report"))
    return report.figures()


def compacted_month_report(spark: SparkSession, tables: str) -> DataFrame:
    """Write the full history, compact it by date range, and return the daily sentiment counts for March 2024."""
    output_path = VersionedTable.create(
        spark, output_folder(spark, "history"), keep=1
    ).location
    replace_table(inputs.history(spark, tables), output_path)
    compact(spark, output_path)
    return run_report(spark, output_path, MARCH).daily_sentiment()


def exports_to_report(spark: SparkSession, tables: str) -> DataFrame:
    """Run all three jobs on the drop folder and return metrics per brand and sentiment."""
    drop_folder = inputs.restore_drop_folder(spark, tables)
    preprocessor = inputs.preprocessor(spark, tables)
    report = run_workflow(
        drop_folder,
        output_folder(spark, "workflow"),
        preprocessor,
        inputs.linear_model(spark, tables),
    )
    return overview.brand_summary(inputs.with_standard_flags(report.posts))


def engagement_report(spark: SparkSession, tables: str) -> DataFrame:
    """Return vote and comment metrics by brand and sentiment, keeping both columns as integers through all jobs."""
    export_format = ExportFormat(typed_columns={"rating": "int", "comments": "int"})
    drop_folder = inputs.restore_drop_folder(spark, tables, export_format)
    preprocessor = inputs.preprocessor(spark, tables)
    report = run_workflow(
        drop_folder,
        output_folder(spark, "workflow"),
        preprocessor,
        inputs.linear_model(spark, tables),
    )
    return engagement(report.posts)


def enrich_raw_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Analyse, score and write all raw posts in a single run."""
    enriched = inputs.enrichment(spark, tables).run(
        inputs.raw_posts(spark, tables), output_folder(spark, "enriched")
    )
    return enriched.select(
        "post_id",
        "brand",
        "date",
        "source",
        *ANALYSIS_COLUMNS,
        "text_length",
        *LABEL_COLUMNS,
    )


def refresh_brand_outputs(spark: SparkSession, tables: str) -> DataFrame:
    """Load scrapes through September 2024, then overwrite brands before "k" with scrapes from September onwards."""
    raw_posts = inputs.raw_posts(spark, tables)
    preprocessor = inputs.preprocessor(spark, tables)
    output_path = output_folder(spark, "preprocessed")
    first_batch = raw_posts.filter(col("scraped_at") < "2024-10-01")
    second_batch = raw_posts.filter(
        (col("scraped_at") >= "2024-09-01") & (col("brand") < "k")
    )
    refresh_brands(first_batch.withColumn("run_no", lit(1)), output_path, preprocessor)
    refreshed = refresh_brands(
        second_batch.withColumn("run_no", lit(2)), output_path, preprocessor
    )
    return refreshed.select(
        "post_id", "brand", "run_no", "processed_text", "topics_str"
    )


def resume_interrupted_run(spark: SparkSession, tables: str) -> DataFrame:
    """Interrupt an enrichment run after half of the brands, resume it, and return control totals per brand."""
    raw_posts = inputs.raw_posts(spark, tables)
    output_path = output_folder(spark, "enriched")
    run = ResumableRun(
        inputs.enrichment(spark, tables), raw_posts, output_path, steps=2
    )
    next(run.progress(), None)
    enriched = run.finish()
    return enriched.groupBy("brand").agg(
        count("*").alias("posts"),
        count_distinct("post_id").alias("distinct_posts"),
        F.sum("text_length").alias("total_length"),
        count_if(size("topics") > 0).alias("topic_posts"),
        *(count_sentiment(label) for label in LABELS),
    )


def upsert_rescraped_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the scrapes in monthly batches and return the latest version of each story per brand."""
    raw_posts = inputs.raw_posts(spark, tables)
    preprocessor = inputs.preprocessor(spark, tables)
    stories = story_table(spark, output_folder(spark, "stories"))
    for batch in monthly_scrapes(raw_posts):
        merge_scrape(stories, batch, preprocessor)
    columns = [
        "brand",
        "story_id",
        "post_id",
        "rating",
        "processed_text",
        "first_seen",
        "last_seen",
    ]
    return stories.read(columns).select(*columns)


def combine_scored_tables(spark: SparkSession, tables: str) -> DataFrame:
    """Union the scored history and newly scored posts, whose schemas differ, into one stored table."""
    new_posts = score(
        repartition_by_post(inputs.prepared_posts(spark, tables)),
        inputs.linear_model(spark, tables),
    )
    combined = combine_tables(
        {"history": inputs.history(spark, tables), "new": new_posts},
        output_folder(spark, "combined"),
    )
    return combined.select(
        "origin",
        "post_id",
        "brand",
        "date",
        "rating",
        "topic_suggestions",
        *LABEL_COLUMNS,
    )
