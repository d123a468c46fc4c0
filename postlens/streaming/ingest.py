"""Streaming preprocessing and scoring of posts.

Each micro-batch uses the same transformations as the batch jobs, so both paths produce the same results. Posts are
processed independently, so these streams are stateless and never drop late data.
"""

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from postlens.insights.summary import Summary
from postlens.operators.partitioning import repartition_by_brand
from postlens.plans.enrich import Enrichment
from postlens.plans.preprocess import FILES_READ_PATH, REJECTS_PATH, Preprocessor
from postlens.sources.drop_folder import FILE_SCHEMA, DropFolder
from postlens.sources.folders import exists, require_no_path_overlap, touch
from postlens.sources.publishing import batch_log_path
from postlens.sources.store import append_batch, read_sidecar_table, read_posts
from postlens.sources.tables import literal_table
from postlens.sources.workspace import Workspace
from postlens.streaming.runner import ParquetInbox, StreamRun

RAW_POST_SCHEMA = (
    "post_id bigint, file_name string, date string, title string, post_text string, source string, "
    "story_id bigint, author_id bigint, rating bigint, scraped_at timestamp_ntz"
)


@dataclass(frozen=True)
class ExportWatcher:
    """Preprocesses each new export once, appending posts to their brand partition and quarantining rejected records.

    ``output`` may be a table that the batch job populated from the same drop folder; files it already ingested are
    skipped. New files are queued in manifests under ``checkpoint``, which a streaming query consumes.
    """

    drop: DropFolder
    output: str
    preprocessor: Preprocessor
    checkpoint: str
    max_files_per_batch: int = 10_000

    def catch_up(self) -> None:
        """Process all available files, starting with any left unfinished by an interrupted run."""
        for location in (self.output, self.checkpoint):
            require_no_path_overlap(self.drop.spark, location, self.drop.location)
        file_queue = ParquetInbox(
            self.drop.spark, f"{self.checkpoint}/arrivals", FILE_SCHEMA
        )
        self._announce_new_files(file_queue.location)
        if exists(self.drop.spark, file_queue.location):
            file_stream = file_queue.watch(max_files_per_batch=1)
            StreamRun(self.checkpoint).start(
                file_stream, batch_log_path(self.output), self._store_batch
            ).awaitTermination()

    def keep_watching(self, poll_interval_seconds: float) -> None:
        """Poll for and ingest new files until the process is stopped."""
        while True:
            self.catch_up()
            time.sleep(poll_interval_seconds)

    def stored_posts(self) -> DataFrame:
        """Read the output table, which is empty before the first write. ``batch_id`` is null for batch job rows."""
        spark = self.drop.spark
        empty_records = self.drop.exports_of(
            literal_table(spark, FILE_SCHEMA, [])
        ).posts()
        empty_posts = self.preprocessor.apply(empty_records).withColumn(
            "batch_id", lit(None).cast("long")
        )
        return (
            read_posts(spark, self.output, empty_posts.schema)
            if exists(spark, self.output)
            else empty_posts
        )

    def _announce_new_files(self, queue_path: str) -> None:
        spark = self.drop.spark
        files = self.drop.export_files()
        if exists(spark, queue_path):
            files = files.join(
                spark.read.schema(FILE_SCHEMA).parquet(queue_path),
                "file_path",
                "left_anti",
            )
        with Workspace(spark, "arrivals") as workspace:
            new_files = workspace.store(files)
            if not new_files.isEmpty():
                writer = new_files.hint("rebalance").write.option(
                    "maxRecordsPerFile", self.max_files_per_batch
                )
                writer.parquet(queue_path, "append")

    def _store_batch(self, files: DataFrame, batch_id: int) -> None:
        schema = StructType.fromDDL("folder string, file_path string")
        if (
            ingested_files := read_sidecar_table(
                files.sparkSession, self.output, FILES_READ_PATH, schema
            )
        ) is not None:
            files = files.join(
                ingested_files.filter(col("folder") == self.drop.root),
                "file_path",
                "left_anti",
            )
        with self.drop.exports_of(files).parsed_once() as exports:
            posts = self.preprocessor.apply(repartition_by_brand(exports.posts()))
            append_batch(
                posts,
                self.output,
                batch_id,
                {REJECTS_PATH: exports.rejects().hint("rebalance")},
            )


def start_scoring_stream(
    raw_posts: DataFrame, output: str, enrichment: Enrichment, run: StreamRun
) -> StreamingQuery:
    """Enrich and score a stream of raw posts, appending each to the output table exactly once."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(enrichment.apply(batch_df), output, batch_id)

    return run.start(raw_posts, batch_log_path(output), write_batch)


def start_summary_stream(
    scored_posts: DataFrame, summary: Summary, run: StreamRun
) -> StreamingQuery:
    """Update a summary from a stream of scored posts. The stream assigns batch IDs, so only it may add batches."""
    marker_path = batch_log_path(summary.table.location)
    if summary.table.current().batches:
        touch(scored_posts.sparkSession, marker_path)
    return run.start(scored_posts, marker_path, summary.add)
