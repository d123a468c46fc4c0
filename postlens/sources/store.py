"""Read and write post tables, stored as Parquet and partitioned by brand.

A location is a plain directory that any Parquet reader can open, unless it was created as a
:class:`~postlens.sources.versions.VersionedTable`. In both cases, every write in this module is atomic.
Each task writes one file per brand it holds, so writers expect input that is already partitioned by brand.
"""

import math
from collections.abc import Collection, Mapping
from types import MappingProxyType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StringType, StructField, StructType

from postlens.functions.files import (
    PREPARED_NAMING,
    FileNaming,
    base_name,
    input_file_path,
)
from postlens.functions.text import or_empty
from postlens.operators.items import record_id
from postlens.operators.partitioning import BRAND_SALT, estimated_bytes
from postlens.session import batched_listing
from postlens.sources import folders
from postlens.sources.layout import (
    DAY_COLUMN,
    brand_to_partition_name,
    create_brand_writer,
    restore_empty_brand,
)
from postlens.sources.publishing import (
    append_batch_idempotently,
    batch_log_path,
    list_committed_paths,
    read_committed,
    overwrite_table,
    overwrite_partitions,
)
from postlens.sources.versions import VersionedTable

# Each brand is a partition directory, so the practical limit is far lower.
MAX_BRANDS = 1_000_000
# Name of the posts table in a version manifest.
POSTS = "posts"

_NO_DATA_ERROR_CLASSES = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
_NO_SIDECAR_TABLES = MappingProxyType({})


def replace_table(posts: DataFrame, location: str) -> DataFrame:
    """Atomically overwrite the table with ``posts`` and return the stored table."""
    spark = posts.sparkSession
    if versioned_table := VersionedTable.at(spark, location):
        with versioned_table.draft() as draft:
            draft.replace(POSTS, posts, by_brand=True)
    else:
        overwrite_table(spark, create_brand_writer(posts), location)
    return read_posts(spark, location, posts.drop(BRAND_SALT).schema)


def replace_brands(
    posts: DataFrame,
    location: str,
    emptied: Collection[str] = (),
    beside: Mapping[str, DataFrame] = _NO_SIDECAR_TABLES,
) -> DataFrame:
    """Overwrite only the brand partitions in ``posts``, drop those in ``emptied``, and return the stored table.

    The sidecar tables in ``beside`` are overwritten in the same commit. Their names start with an underscore.
    """
    spark = posts.sparkSession
    if versioned_table := VersionedTable.at(spark, location):
        with versioned_table.draft() as draft:
            draft.replace_brands(POSTS, posts, emptied)
            for name, sidecar_df in beside.items():
                draft.replace(name, sidecar_df)
    else:
        dropped_partitions = [
            brand_to_partition_name(spark, brand) for brand in emptied
        ]
        writers = {name: sidecar_df.write for name, sidecar_df in beside.items()}
        overwrite_partitions(
            spark, create_brand_writer(posts), location, dropped_partitions, writers
        )
    return read_posts(spark, location, posts.drop(BRAND_SALT).schema)


def append_batch(
    posts: DataFrame,
    location: str,
    batch_id: int,
    beside: Mapping[str, DataFrame] = _NO_SIDECAR_TABLES,
) -> None:
    """Idempotently append posts tagged with ``batch_id``, along with the sidecar rows in ``beside``."""
    spark = posts.sparkSession
    batch_df = posts.withColumn("batch_id", lit(batch_id).cast("long"))
    if not (versioned_table := VersionedTable.at(spark, location)):
        writers = {name: sidecar_df.write for name, sidecar_df in beside.items()}
        append_batch_idempotently(
            spark, create_brand_writer(batch_df), location, batch_id, writers
        )
    elif not versioned_table.current().has_batch(batch_id):
        # The marker tells a stream with a different checkpoint that batch IDs are already in use.
        folders.touch(spark, batch_log_path(location))
        with versioned_table.draft() as draft:
            draft.note_batch(batch_id)
            draft.append(POSTS, batch_df, by_brand=True)
            for name, sidecar_df in beside.items():
                draft.append(name, sidecar_df)


def compact(
    spark: SparkSession, location: str, file_bytes: int = 128 * 2**20
) -> DataFrame:
    """Compact a table into files of about ``file_bytes``, each covering one brand and date range, and return it.

    This merges small streaming files and enables file skipping for date filters. Ties on date are broken by post ID.
    A plain directory must have no concurrent writers; a versioned table rejects whichever commit comes second.
    """

    def repartition_by_date_range(posts: DataFrame) -> DataFrame:
        num_files = max(math.ceil(estimated_bytes(posts) / file_bytes), 1)
        return posts.repartitionByRange(num_files, "brand", "date", "post_id")

    if not (versioned_table := VersionedTable.at(spark, location)):
        return replace_brands(
            repartition_by_date_range(read_posts(spark, location)), location
        )
    with versioned_table.draft() as draft:
        draft.replace_brands(
            POSTS,
            repartition_by_date_range(versioned_table.read(POSTS, draft.base)),
            digests=draft.base.digests(POSTS),
        )
    return read_posts(spark, location)


def read_posts(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read stored posts. Without a schema, file schemas are merged by column name and missing columns are null."""
    return restore_empty_brand(_scan_committed(spark, location, schema)).drop(
        DAY_COLUMN
    )


def read_for_selection(
    spark: SparkSession, location: str, version: int | None = None
) -> DataFrame:
    """Read posts with the day column used for data skipping, optionally as of a versioned table's ``version``."""
    if version is None:
        return restore_empty_brand(_scan_committed(spark, location))
    versioned_table = VersionedTable(spark, location)
    return versioned_table.read(POSTS, versioned_table.version(version))


def read_sidecar_table(
    spark: SparkSession, location: str, name: str, schema: StructType | None = None
) -> DataFrame | None:
    """Read the named sidecar table, or return None if it does not exist."""
    if versioned_table := VersionedTable.at(spark, location):
        current = versioned_table.current()
        return (
            versioned_table.read(name, current, schema)
            if current.parts_of(name)
            else None
        )
    reader = spark.read.schema(schema) if schema else spark.read
    return (
        reader.parquet(*paths)
        if (paths := list_committed_paths(spark, location, name))
        else None
    )


def read_prepared_posts(
    spark: SparkSession, location: str, naming: FileNaming = PREPARED_NAMING
) -> DataFrame:
    """Read preprocessed posts from any supported layout, populating ``brand`` and ``post_id``.

    The location may be a table partitioned by brand, a table with each post's source file in ``file_name``, or a
    directory with one Parquet file per brand. Missing post IDs are derived from the file path and row number.
    """
    posts = _scan_committed(spark, location).drop(DAY_COLUMN)
    input_name = base_name(input_file_path())
    if "brand" in posts.columns:
        brand = when(naming.matches(input_name), naming.brand(input_name)).otherwise(
            or_empty(col("brand"))
        )
    else:
        brand = naming.brand(
            coalesce("file_name", input_name)
            if "file_name" in posts.columns
            else input_name
        )
    lineage_cols = {
        "file_path": input_file_path(),
        "record_no": col("_metadata.row_index") + 1,
    }
    if "post_id" in posts.columns:
        return posts.withColumns(
            {
                "brand": brand,
                "post_id": coalesce("post_id", record_id(*lineage_cols.values())),
            }
        )
    return posts.withColumns(
        {"brand": brand, **lineage_cols, "post_id": record_id(*lineage_cols.values())}
    )


def _scan_committed(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    if versioned_table := VersionedTable.at(spark, location):
        return versioned_table.read(POSTS, schema=schema)
    try:
        reader = (
            spark.read.schema(schema)
            if schema
            else spark.read.option("mergeSchema", True)
        )
        with batched_listing(spark):
            posts = read_committed(spark, reader, location)
    except AnalysisException as error:
        if error.getCondition() in _NO_DATA_ERROR_CLASSES:
            raise FileNotFoundError(f"No stored posts at {location}") from None
        raise
    if "brand" not in posts.columns or posts.schema["brand"].dataType == StringType():
        return posts
    # Spark infers partition column types from directory names, which would turn the brand 042 into 42.
    fields = [
        StructField("brand", StringType()) if field.name == "brand" else field
        for field in posts.schema
    ]
    return read_committed(spark, spark.read.schema(StructType(fields)), location)
