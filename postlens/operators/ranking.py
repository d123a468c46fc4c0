"""Rank rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from postlens.functions.numbers import or_zero
from postlens.sources.folders import checkpoint

_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a one-based rank in ``place``. ``order_by`` should break all ties.

    Up to the window group limit threshold, Spark keeps only each task's top rows per group before the shuffle. Larger
    limits get the same effect from a first pass over salted groups. Both approaches are exact.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        salted = df.withColumn("salt", pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS)))
        df = _top_n_per_group(salted, [*group_by, "salt"], order_by, limit).drop(
            "salt", "place"
        )
    return _top_n_per_group(df, group_by, order_by, limit)


def row_number_per_group(df: DataFrame, group_by: str, order_by: str) -> DataFrame:
    """Add ``place``, the one-based row number within each group, sorted by ``order_by`` ascending.

    Rows are numbered within range partitions, then offset by the group's row count in preceding partitions.
    """
    # Range boundaries are sampled, so checkpoint to keep them consistent across the two reads below.
    partitioned = checkpoint(
        df.repartitionByRange(group_by, order_by).withColumn(
            "range_no", spark_partition_id()
        )
    )
    preceding_window = (
        Window.partitionBy(group_by)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = partitioned.groupBy(group_by, "range_no").count()
    offsets = counts.select(
        group_by,
        "range_no",
        or_zero(F.sum("count").over(preceding_window)).alias("offset"),
    )
    row_number = col("offset") + F.row_number().over(
        Window.partitionBy(group_by, "range_no").orderBy(order_by)
    )
    return partitioned.join(offsets, [group_by, "range_no"]).select(
        *df.columns, row_number.cast("int").alias("place")
    )


def _top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)
