"""Storage layout for posts: partitioned by brand and sorted by date within each file.

This enables partition pruning for brand filters and Parquet page skipping for date filters. Spark cannot skip pages on
``timestamp_ntz`` columns, so each post's day is also stored in an internal column that readers do not expose.
"""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col

from postlens.functions.dates import to_day
from postlens.functions.text import or_empty
from postlens.operators.partitioning import BRAND_SALT

DAY_COLUMN = "_day"

# Granularity of page skipping for date filters. Parquet's default is ten times larger.
_PAGE_ROWS = 2000


def to_storage_layout(posts_df: DataFrame) -> DataFrame:
    """Return the posts with the columns and sort order used for storage."""
    posts_df = posts_df.drop(BRAND_SALT, DAY_COLUMN)
    if ("date", "timestamp_ntz") not in posts_df.dtypes:
        return posts_df
    return posts_df.withColumn(DAY_COLUMN, to_day(col("date"))).sortWithinPartitions(
        "brand", DAY_COLUMN
    )


def create_brand_writer(posts_df: DataFrame) -> DataFrameWriter:
    """Return a writer that outputs one file per task and brand. Repartition the posts by brand first."""
    return (
        to_storage_layout(posts_df)
        .write.partitionBy("brand")
        .option("parquet.page.row.count.limit", _PAGE_ROWS)
    )


def restore_empty_brand(posts_df: DataFrame) -> DataFrame:
    """Convert null brands back to empty strings, since Spark reads empty partition values as null."""
    return posts_df.withColumn("brand", or_empty(col("brand")))


def brand_to_partition_name(spark: SparkSession, brand: str) -> str:
    """Return Spark's partition directory name for a brand."""
    return _get_catalog_utils(spark).getPartitionPathString("brand", brand)


def partition_name_to_brand(spark: SparkSession, partition_name: str) -> str:
    """Parse the brand from a partition directory name."""
    escaped = partition_name.removeprefix("brand=")
    return (
        ""
        if escaped == "__HIVE_DEFAULT_PARTITION__"
        else _get_catalog_utils(spark).unescapePathName(escaped)
    )


def _get_catalog_utils(spark: SparkSession):
    return getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
