"""Scoring job (stage 2): assign a sentiment to preprocessed posts and write them to a single table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.files import PREPARED_NAMING, FileNaming
from postlens.functions.sentiment import DEFAULT_BLEND, Blend
from postlens.operators.history import union_with_origin
from postlens.operators.partitioning import repartition_by_brand
from postlens.operators.scoring import SentimentModel, score
from postlens.sources.folders import (
    require_no_path_overlap,
    require_output_not_in_inputs,
)
from postlens.sources.store import read_prepared_posts, replace_table


def store_scores(
    posts: DataFrame,
    output_path: str,
    model: SentimentModel,
    blend: Blend = DEFAULT_BLEND,
) -> DataFrame:
    """Score preprocessed posts, overwrite ``output_path``, and return the stored table."""
    return replace_table(score(repartition_by_brand(posts), model, blend), output_path)


def run_score(
    spark: SparkSession,
    prepared_path: str,
    output_path: str,
    model: SentimentModel,
    blend: Blend = DEFAULT_BLEND,
    naming: FileNaming = PREPARED_NAMING,
) -> DataFrame:
    """Score the stored preprocessed posts of all brands into one table. Fails if there are none.

    ``naming`` extracts the brand from a preprocessed file's name. A failed run leaves ``output_path`` unchanged.
    """
    require_no_path_overlap(spark, output_path, prepared_path)
    return store_scores(
        read_prepared_posts(spark, prepared_path, naming), output_path, model, blend
    )


def combine_tables(tables: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Write the union of scored tables with different schemas, adding an ``origin`` column. Does not deduplicate."""
    combined = union_with_origin(tables)
    require_output_not_in_inputs(combined, output_path)
    # IDs may not be unique here, so split large brands by size rather than by ID.
    return replace_table(combined.hint("rebalance", "brand"), output_path)
