"""Views of the scored post history shared across reports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from postlens.operators.partitioning import repartition_if_small


def filter_dated_posts(posts: DataFrame) -> DataFrame:
    """Return posts with a non-null ``date``."""
    return posts.filter(col("date").isNotNull())


def deduplicate_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``post_id`` and the given columns, dropping duplicates caused by redelivery.

    Assumes rows with the same id are identical. Partial aggregation deduplicates within each task before the shuffle.
    """
    return repartition_if_small(posts.select("post_id", *columns)).distinct()


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_origin(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union tables with :func:`union_tables`, recording each row's source table name in ``origin``."""
    return union_tables(
        *(table.withColumn("origin", lit(name)) for name, table in tables.items())
    )
