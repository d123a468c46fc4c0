"""Queries that backfill the streaming jobs from the stored tables.

Each table is replayed in several batches, and the job stops and resumes from its checkpoint between them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from postlens.functions.files import base_name
from postlens.functions.topics import topic_columns
from postlens.plans.preprocess import run_preprocess
from postlens.plans.score import store_scores
from postlens.queries import inputs
from postlens.queries.inputs import ANALYSIS_COLUMNS, LABEL_COLUMNS
from postlens.sources.archive import unpack_files
from postlens.sources.drop_folder import DropFolder
from postlens.sources.store import read_posts
from postlens.sources.tables import read_table
from postlens.streaming import monitors
from postlens.streaming.ingest import (
    RAW_POST_SCHEMA,
    ExportWatcher,
    start_scoring_stream,
)
from postlens.streaming.runner import ParquetInbox, StreamRun, split_into_batches

WATCH_START = "2024-10-01"

_ANALYSIS_SCHEMA = (
    "date timestamp_ntz, processed_text string, tags_str string, topics_str string"
)
_SENTIMENT_SCHEMA = "sentiment string, sentiment_confidence double"


def stream_preprocess_exports(spark: SparkSession, tables: str) -> DataFrame:
    """Preprocess each export file once as it arrives in the drop folder, and return all resulting posts."""
    watcher = _create_export_watcher(spark, tables)
    _replay_file_arrivals(watcher, read_table(spark, tables, "export_files"))
    return watcher.stored_posts().select(
        "file_path", "brand", "story_id", "date", *ANALYSIS_COLUMNS
    )


def backfill_then_watch(spark: SparkSession, tables: str) -> DataFrame:
    """Backfill exports that arrived before October 2024 in batch, stream the rest, and score both into one table."""
    watcher = _create_export_watcher(spark, tables)
    files = read_table(spark, tables, "export_files")
    is_backfill = col("arrived_at") < WATCH_START
    unpack_files(files.filter(is_backfill), watcher.drop.location)
    if not files.filter(
        is_backfill & watcher.drop.format.naming.matches(base_name(col("file_path")))
    ).isEmpty():
        run_preprocess(watcher.drop, watcher.output, watcher.preprocessor)
    _replay_file_arrivals(watcher, files.filter(~is_backfill))
    scored = store_scores(
        watcher.stored_posts(),
        inputs.output_folder(spark, "scored"),
        inputs.linear_model(spark, tables),
    )
    phase = when(col("batch_id").isNull(), "backfill").otherwise("watch").alias("phase")
    return scored.select(
        "file_path",
        phase,
        "brand",
        "story_id",
        "date",
        "processed_text",
        "topics_str",
        *LABEL_COLUMNS,
    )


def stream_score_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Analyze, score and write each raw post exactly once as it arrives."""
    folder = inputs.output_folder(spark, "post-stream")
    enrichment = inputs.enrichment(spark, tables)
    inbox = ParquetInbox(spark, f"{folder}/inbox", RAW_POST_SCHEMA)
    output = f"{folder}/output"
    for batch in split_into_batches(read_table(spark, tables, "raw_posts")):
        inbox.deliver(batch)
        start_scoring_stream(
            inbox.watch(), output, enrichment, StreamRun(f"{folder}/progress")
        ).awaitTermination()
    return _read_output(
        spark,
        output,
        f"post_id bigint, brand string, {_ANALYSIS_SCHEMA}, {_SENTIMENT_SCHEMA}",
    )


def stream_daily_sentiment(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain daily sentiment counts per brand, accepting arbitrarily late posts."""
    return _backfill(monitors.daily_sentiment(), spark, tables)


def stream_brand_kpis(spark: SparkSession, tables: str) -> DataFrame:
    """Maintain running KPIs per brand from a stream that contains duplicate posts."""
    return _backfill(monitors.brand_kpis(), spark, tables, "processed_text")


def stream_topic_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Aggregate post volume and negative posts per topic over a 24-hour sliding window."""
    return _backfill(monitors.topic_windows(), spark, tables)


def stream_negative_alerts(spark: SparkSession, tables: str) -> DataFrame:
    """Return the six-hour windows in which a brand's posts are mostly negative."""
    return _backfill(monitors.negative_alerts(), spark, tables)


def stream_complaint_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionize negative posts by brand and topic using a one-hour inactivity gap."""
    return _backfill(monitors.complaint_bursts(), spark, tables)


def _create_export_watcher(spark: SparkSession, tables: str) -> ExportWatcher:
    folder = inputs.output_folder(spark, "export-stream")
    preprocessor = inputs.preprocessor(spark, tables)
    return ExportWatcher(
        DropFolder(spark, f"{folder}/inbox"),
        f"{folder}/output",
        preprocessor,
        f"{folder}/progress",
    )


def _replay_file_arrivals(watcher: ExportWatcher, files: DataFrame) -> None:
    for batch in split_into_batches(files):
        if unpack_files(batch, watcher.drop.location):
            watcher.catch_up()


def _read_output(spark: SparkSession, output: str, columns: str) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return read_posts(spark, output, schema).select(*schema.names)


def _backfill(
    monitor: monitors.Monitor, spark: SparkSession, tables: str, *texts: str
) -> DataFrame:
    history = inputs.history(spark, tables)
    posts = history.select(
        "post_id",
        "brand",
        "date",
        "sentiment",
        *topic_columns(history).values(),
        *texts,
    )
    folder = inputs.output_folder(spark, "monitor")
    inbox = ParquetInbox(spark, f"{folder}/inbox", posts.schema)
    output = f"{folder}/output"
    for batch in split_into_batches(posts):
        inbox.deliver(batch)
        monitor.start(
            inbox.watch(), output, StreamRun(f"{folder}/progress")
        ).awaitTermination()
    return monitor.read(spark, output)
