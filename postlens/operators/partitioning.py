"""Size-based partitioning and broadcasting for posts and lookup tables.

Text processing is expensive per byte, so Spark's byte-based task sizing would leave most cores idle on a small table.
Small tables therefore get one partition per core. Grouping tokens needs dozens of times the posts' on-disk size in
memory, so default-sized tasks would spill on a large table. Before such steps, the partition count is scaled to the
table size. Duplicate text compresses to almost nothing on disk, so the uncompressed text size is considered as well.
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from postlens.sources.tables import literal_table

MAX_BROADCAST_BYTES_CONF = "spark.postlens.maxBroadcastBytes"
SMALL_TABLE_BYTES_CONF = "spark.postlens.smallTableBytesPerCore"
STORED_BYTES_PER_TASK_CONF = "spark.postlens.storedBytesPerTask"
TEXT_BYTES_PER_TASK_CONF = "spark.postlens.textBytesPerTask"
BRAND_SALT = "_brand_part"

# Fits a dictionary of a few million words as compressed Parquet.
_DEFAULT_BROADCAST_BYTES = 16 * 2**20
_SMALL_BYTES_PER_CORE = 8 * 2**20
# About half a million tokens as compressed Parquet, which a task can sort in 100 to 200 MB of memory.
_STORED_BYTES_PER_TASK = 2 * 2**20
# About the same number of tokens as uncompressed text.
_TEXT_BYTES_PER_TASK = 8 * 2**20
# Size estimates for derived tables can be far off, so only spark.sql.shuffle.partitions can raise this cap.
_MAX_TASKS = 2**15
# Salt buckets are hash-partitioned, so each task needs several of them to balance the load.
_SALT_BUCKETS_PER_TASK = 4
# Each salt bucket becomes a file, so this avoids many small files when only a few brands of a large table are selected.
_POSTS_PER_EXTRA_SALT_BUCKET = 5_000


def repartition_if_small(posts: DataFrame, key: str = "post_id") -> DataFrame:
    """Repartition a small table to one partition per core. Large tables have enough splits and are not shuffled."""
    num_cores = _cores_if_small(posts)
    return posts.repartition(num_cores, key) if num_cores else posts


def repartition_by_post(posts: DataFrame) -> DataFrame:
    """Repartition posts by id before steps that group their tokens, which are several times larger than the text."""
    return repartition_by_text_size(posts, "post_id")


def repartition_by_text_size(posts: DataFrame, *key_columns: str) -> DataFrame:
    """Repartition posts by key so that all cores are used and each task's text can be grouped in memory."""
    return repartition_by_key(
        posts, num_partitions_if_large(posts) or _cores_if_small(posts), *key_columns
    )


def repartition_by_key(
    df: DataFrame, num_partitions: int | None, *key_columns: str
) -> DataFrame:
    """Repartition by key. Adaptive query execution may coalesce partitions only if ``num_partitions`` is not set."""
    return (
        df.repartition(num_partitions, *key_columns)
        if num_partitions
        else df.repartition(*key_columns)
    )


def num_partitions_if_large(df: DataFrame) -> int | None:
    """Return a partition count, rounded up to a multiple of the core count, that bounds the source data per task.

    Both on-disk size and :func:`text_bytes` are bounded. Returns None if one partition per core is enough or the size
    of the source table is unknown.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    stored_bytes_per_task = int(
        spark.conf.get(STORED_BYTES_PER_TASK_CONF, str(_STORED_BYTES_PER_TASK))
    )
    text_bytes_per_task = int(
        spark.conf.get(TEXT_BYTES_PER_TASK_CONF, str(_TEXT_BYTES_PER_TASK))
    )
    tasks_per_core = math.ceil(
        max(
            scanned_bytes(df) / stored_bytes_per_task,
            text_bytes(df) / text_bytes_per_task,
        )
        / num_cores
    )
    max_partitions = max(
        _MAX_TASKS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return (
        min(tasks_per_core * num_cores, max_partitions) if tasks_per_core > 1 else None
    )


def infer_num_partitions(df: DataFrame) -> int | None:
    """Return the last explicit repartition count if it exceeds the core count, else :func:`num_partitions_if_large`."""
    for node in _steps(df):
        if (
            node.nodeName() == "RepartitionByExpression"
            and node.optNumPartitions().isDefined()
        ):
            if node.numPartitions() > df.sparkSession.sparkContext.defaultParallelism:
                return node.numPartitions()
            break
    return num_partitions_if_large(df)


def repartition_by_brand(
    posts: DataFrame, brand_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Repartition posts by brand, salting large brands in proportion to their row counts. ``post_id`` must be unique.

    A small brand is written as one file, while a skewed brand is spread over many tasks. Text analysis and scoring
    group by the same columns, so a job that starts here needs no further shuffle. If ``brand_counts`` is not given,
    it is computed by scanning only the brand column. The ``BRAND_SALT`` column remains on the posts until they are
    written.
    """
    size_based_partitions = num_partitions_if_large(posts)
    num_partitions = size_based_partitions or _cores_if_small(posts)
    num_buckets = _SALT_BUCKETS_PER_TASK * (
        num_partitions
        or int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    if brand_counts is None:
        # Only the top num_buckets brands can need more than one salt bucket.
        brand_counts = dict(
            posts.groupBy("brand")
            .count()
            .orderBy(desc("count"), "brand")
            .take(num_buckets)
        )
    total_posts = sum(brand_counts.values())
    if size_based_partitions:
        min_buckets = (
            _SALT_BUCKETS_PER_TASK * posts.sparkSession.sparkContext.defaultParallelism
        )
        num_buckets = min(
            num_buckets, max(min_buckets, total_posts // _POSTS_PER_EXTRA_SALT_BUCKET)
        )
    bucket_size = math.ceil(total_posts / num_buckets)
    # Each of these brands fills more than one bucket, so the list has fewer than num_buckets entries.
    large_brands = [
        (brand, math.ceil(count / bucket_size))
        for brand, count in brand_counts.items()
        if count > bucket_size
    ]
    buckets_per_brand = broadcast(
        literal_table(posts.sparkSession, "brand string, _parts int", large_brands)
    )
    salt = pmod(xxhash64("post_id"), coalesce("_parts", lit(1)))
    salted = (
        posts.join(buckets_per_brand, "brand", "left")
        .withColumn(BRAND_SALT, salt)
        .drop("_parts")
    )
    return repartition_by_key(salted, num_partitions, "brand", BRAND_SALT)


def repartition_by_cost(
    df: DataFrame, key: str, cost: Column, num_partitions: int
) -> DataFrame:
    """Balance partitions by a positive ``cost``, so that none exceeds its share by more than one row.

    Rows are assigned to equal-width ranges of cumulative cost, and ``key`` must be unique. The running total is
    computed in one group per core, so only the group totals are collected to the driver.
    """
    num_groups = df.sparkSession.sparkContext.defaultParallelism
    cost_df = df.withColumns(
        {"_group": pmod(xxhash64(key), lit(num_groups)), "_cost": cost.cast("double")}
    )
    group_costs = dict(cost_df.groupBy("_group").sum("_cost").collect())
    *offsets, total_cost = accumulate(
        (group_costs.get(group, 0.0) for group in range(num_groups)), initial=0.0
    )
    cumulative_window = (
        Window.partitionBy("_group")
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    midpoint = (
        lit(offsets)[col("_group")]
        + F.sum("_cost").over(cumulative_window)
        - col("_cost") / 2
    )
    assigned = cost_df.withColumn(
        "_task", (midpoint * num_partitions / (total_cost or 1)).cast("int")
    )
    return assigned.repartitionById(num_partitions, "_task").drop(
        "_group", "_cost", "_task"
    )


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Broadcast a lookup table if it fits within the size limit, to avoid shuffling tokens for the join.

    Larger tables and tables of unknown size use a shuffle join, where adaptive query execution handles skewed keys.
    """
    return (
        broadcast(lookup)
        if estimated_bytes(lookup) <= broadcast_limit(lookup.sparkSession)
        else lookup
    )


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a broadcast lookup table."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def _cores_if_small(df: DataFrame) -> int | None:
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    max_bytes_per_core = int(
        df.sparkSession.conf.get(SMALL_TABLE_BYTES_CONF, str(_SMALL_BYTES_PER_CORE))
    )
    return num_cores if estimated_bytes(df) <= num_cores * max_bytes_per_core else None


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (the total file size for a stored table) without triggering a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the size of the largest source table in the query plan, or 0 if no size is known."""
    spark = df.sparkSession
    leaves = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        df._jdf.queryExecution().optimizedPlan().collectLeaves()
    )
    sizes = (int(str(leaf.stats().sizeInBytes())) for leaf in leaves)
    return max(
        (size for size in sizes if size < spark._jconf.defaultSizeInBytes()), default=0
    )


def text_bytes(df: DataFrame) -> int:
    """Scan the string columns of a DataFrame read directly from storage and return their total size in bytes.

    Returns 0 without running the query if it needs more than a scan, such as a join, a shuffle or Python execution.
    """
    *operators, source = (node.nodeName() for node in _steps(df))
    if source != "LogicalRelation" or not set(operators) <= {"Project", "Filter"}:
        return 0
    renamed = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    lengths = [
        F.sum(octet_length(name)) for name, dtype in renamed.dtypes if dtype == "string"
    ]
    return (
        sum(length or 0 for length in renamed.agg(*lengths).first()) if lengths else 0
    )


def _steps(df: DataFrame) -> list[JavaObject]:
    """Return the optimized logical plan's nodes from root to leaf, following the left side of each join."""
    nodes = [df._jdf.queryExecution().optimizedPlan()]
    while nodes[-1].children().nonEmpty():
        nodes.append(nodes[-1].children().head())
    return nodes
