"""Helpers for adding result columns to document DataFrames, regardless of their other columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    floor,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from postlens.llm.id_filter import split_by_ids
from postlens.operators.partitioning import estimated_bytes

DOC_KEY_COLUMNS = ["doc_id", "version"]
MAX_ID = 2**63 - 1


def identity() -> list[Column]:
    """Return a non-null composite key that only duplicate rows share. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MAX_ID))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("version")]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any existing column of the same name."""
    name = unique_column_name(df, "fields")
    df = df.withColumn(name, struct)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)


def split_affected_docs(
    docs: DataFrame, ids_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into those whose id may be in the materialized ``ids_df``, and the rest."""
    return split_by_ids(docs, identity()[0], ids_df, unique_column_name(docs, "bitmap"))


def with_lookup_fields(
    docs: DataFrame, lookup_df: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``lookup_df`` on the document key and add the struct fields returned by ``derive_fields``.

    ``derive_fields`` receives the matched row as a struct, or null if there is no match.
    """
    lookup_col = unique_column_name(docs, "facts")
    lookup_row = col(lookup_col)
    join_condition = [
        lookup_row[key] == value for key, value in zip(DOC_KEY_COLUMNS, identity())
    ]
    struct_df = lookup_df.select(F.struct("*").alias(lookup_col))
    if (
        estimated_bytes(lookup_df)
        <= docs.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        joined = docs.join(broadcast(struct_df), join_condition, "left")
    else:
        affected, unaffected = split_affected_docs(docs, lookup_df)
        joined = affected.join(struct_df, join_condition, "left").union(
            unaffected.withColumn(lookup_col, lit(None))
        )
    return with_struct_fields(joined, derive_fields(lookup_row)).drop(lookup_col)


def presample(df: DataFrame, sample_size: int, total_rows: Column) -> DataFrame:
    """Sample about ``2 * sample_size`` of ``total_rows`` rows, adding a deterministic random ``draw`` to sort by.

    Downsampling before the sort keeps the shuffle size of a bounded sample independent of the number of tasks.
    """
    stride = greatest(floor(total_rows / (2 * sample_size)), lit(1))
    return df.withColumn("draw", xxhash64(*df.columns)).filter(
        pmod("draw", stride) == 0
    )


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows by content hash, so the result does not depend on partitioning."""
    return (
        presample(df, limit, lit(df.count())).orderBy("draw").limit(limit).drop("draw")
    )
