"""Salted joins for skewed keys, such as the fingerprint of a heavily duplicated page."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from postlens.operators.partitioning import estimated_bytes
from postlens.sources.workspace import Workspace

# A key with one task's worth of rows is sampled this many times, which estimates its size to within about 10%.
_SAMPLES_PER_TASK = 100


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    workspace: Workspace,
    how: str = "inner",
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Compute ``df.join(lookup_df, key, how)``, salting hot keys to avoid skew.

    ``lookup_df`` must be materialized and unique on ``key``. Supports inner, left and semi joins.

    A lookup table within the session's broadcast threshold is broadcast. Otherwise, rows with a hot key are salted by
    content hash, and the matching lookup row is replicated for each salt. The result is the same either way. If ``df``
    is expensive to compute, pass a cheaper DataFrame with the same key frequencies as ``keys_df``.
    """
    if (
        estimated_bytes(lookup_df)
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    ):
        return df.join(lookup_df, key, how)
    hot_keys = broadcast(
        workspace.store(_find_hot_keys(df if keys_df is None else keys_df, key))
    )
    is_hot = xxhash64(key) == col("_hot_key")
    num_salts = coalesce("_parts", lit(1))
    salt = pmod(F.hash(*df.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = df.join(hot_keys, is_hot, "left").select(*df.columns, salt.alias("_part"))
    replicated = lookup_df.join(hot_keys, is_hot, "left").select(
        *lookup_df.columns, all_salts.alias("_part")
    )
    return salted.join(replicated, [key, "_part"], how).drop("_part")


def _find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the hash and salt count of each key with more than half a shuffle partition's share of the rows.

    Frequencies are estimated, since they only affect partitioning. Returns at most two keys per shuffle partition.
    """
    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_rows = max(df.count(), 1)
    samples = min(total_rows, _SAMPLES_PER_TASK * num_tasks)
    sampled = df.select(xxhash64(key).alias("_hot_key")).sample(
        samples / total_rows, seed=0
    )
    counts = sampled.groupBy("_hot_key").agg(
        ceil(count("*") * 2 * num_tasks / samples).cast("int").alias("_parts")
    )
    return counts.filter(col("_parts") > 1).orderBy(desc("_parts")).limit(2 * num_tasks)
