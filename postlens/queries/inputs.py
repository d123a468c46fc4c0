"""Shared query helpers for reading inputs from a directory of tables and allocating output paths."""

import logging

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.topics import topic_columns, topic_flags
from postlens.models.linear import LinearModel
from postlens.operators.analysis import analyze
from postlens.operators.normalize import with_brand, with_combined_text
from postlens.operators.partitioning import repartition_by_post, repartition_if_small
from postlens.plans.enrich import Enrichment
from postlens.plans.preprocess import Preprocessor
from postlens.sources.archive import unpack_files
from postlens.sources.drop_folder import DropFolder
from postlens.sources.exports import DEFAULT_FORMAT, ExportFormat
from postlens.sources.folders import new_work_folder
from postlens.sources.store import read_prepared_posts
from postlens.sources.tables import read_table, table_path
from postlens.sources.wordlists import WordLists

_log = logging.getLogger(__name__)

ANALYSIS_COLUMNS = ("processed_text", "tags_str", "topics_str")
LABEL_COLUMNS = ("sentiment", "sentiment_confidence")
STANDARD_TOPICS = (
    "TOPIC_CHATBOT",
    "TOPIC_PERSONALIZATION",
    "TOPIC_PRICING",
    "TOPIC_SUGGESTIONS",
    "TOPIC_DELIVERY_TIME",
)


def raw_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw scraped posts and add their ``brand``."""
    return with_brand(read_table(spark, tables, "raw_posts"))


def raw_texts(spark: SparkSession, tables: str, *columns: str) -> DataFrame:
    """Read ``post_id``, ``combined_text`` and the given columns of the raw posts, partitioned to use all cores."""
    return repartition_if_small(
        with_combined_text(raw_posts(spark, tables)).select(
            "post_id", "combined_text", *columns
        )
    )


def analysed_texts(
    spark: SparkSession, tables: str, parses: DataFrame | None = None
) -> DataFrame:
    """Analyse the text of each raw post."""
    texts = with_combined_text(raw_posts(spark, tables)).select(
        "post_id", "combined_text"
    )
    return analyze(repartition_by_post(texts), WordLists.read(spark, tables), parses)


def prepared_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Read the preprocessed, unscored posts with their ``brand``."""
    return read_prepared_posts(spark, table_path(tables, "prepared_posts"))


def history(spark: SparkSession, tables: str) -> DataFrame:
    """Read the scored posts used by reports."""
    return read_table(spark, tables, "scored_posts")


def human_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Read the human-annotated sentiment labels for preprocessed posts."""
    return read_table(spark, tables, "sentiment_labels")


def linear_model(spark: SparkSession, tables: str) -> LinearModel:
    """Load the pretrained sentiment model. It truncates each post to its first 512 terms, as in training."""
    return LinearModel(read_table(spark, tables, "token_weights"))


def preprocessor(spark: SparkSession, tables: str) -> Preprocessor:
    """Build a preprocessor from the word lists in ``tables``."""
    return Preprocessor(WordLists.read(spark, tables))


def enrichment(spark: SparkSession, tables: str) -> Enrichment:
    """Build an analysis and scoring pipeline from the word lists and model in ``tables``."""
    return Enrichment(preprocessor(spark, tables), linear_model(spark, tables))


def with_standard_flags(posts: DataFrame) -> DataFrame:
    """Replace the topic flags with those of ``STANDARD_TOPICS``, in order, regardless of the keyword table."""
    return posts.drop(*topic_columns(posts).values()).withColumns(
        topic_flags(posts["topics"], STANDARD_TOPICS)
    )


def output_folder(spark: SparkSession, purpose: str) -> str:
    """Return a new query output path under the shared directory, logging it so the output can be found."""
    path = new_work_folder(spark, purpose)
    _log.info("Storing %s at %s", purpose, path)
    return path


def restore_drop_folder(
    spark: SparkSession, tables: str, export_format: ExportFormat = DEFAULT_FORMAT
) -> DropFolder:
    """Unpack all archived export files into a new drop folder."""
    path = new_work_folder(spark, "drop")
    unpack_files(read_table(spark, tables, "export_files"), path)
    return DropFolder(spark, path, export_format)
