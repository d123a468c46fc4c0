"""Skew-aware joins between tokens and lookup tables of any size, such as dictionaries or model weights.

Small tables are broadcast. A shuffle join with a large table would shuffle every token and send all occurrences of a
common word to one task. Since a few words make up most of any text, the entries for these hot keys are broadcast
instead. Only tokens with rare keys are shuffled, and none of those keys is frequent enough to cause skew.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from postlens.operators.partitioning import (
    BRAND_SALT,
    broadcast_limit,
    estimated_bytes,
    repartition_by_key,
    scanned_bytes,
    infer_num_partitions,
)
from postlens.sources.workspace import Workspace, materialize

# A sample of this size contains dozens of occurrences of every word worth broadcasting.
_SAMPLE_BYTES = 64 * 2**20


def join_lookup(tokens: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Left join tokens or words to a lookup table on ``key``, which must be unique in ``lookup``."""
    if estimated_bytes(lookup) <= broadcast_limit(lookup.sparkSession):
        return tokens.join(broadcast(lookup), key, "left")
    hot_entries = broadcast(frequent_entries(tokens, key, lookup)).withColumn(
        "_frequent", lit(True)
    )
    broadcast_joined = tokens.join(hot_entries, key, "left")
    is_resolved = col(key).isNull() | col("_frequent").isNotNull()
    shuffle_joined = (
        broadcast_joined.filter(~is_resolved)
        .drop(*hot_entries.drop(key).columns)
        .join(lookup, key, "left")
    )
    return (
        broadcast_joined.filter(is_resolved)
        .drop("_frequent")
        .unionByName(
            _copartition_with_posts(shuffle_joined, infer_num_partitions(tokens))
        )
    )


def frequent_entries(tokens: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
    """Materialize the lookup entries for hot keys. Hot keys missing from ``lookup`` get an entry with null values.

    An entry qualifies if its share of the tokens is at least its share of the broadcast limit. The shares sum to at
    most 1, so the entries cannot exceed the limit. For large post tables, the shares are estimated from a sample.
    Sampling affects only the join strategy used for a token, never the join result.
    """
    max_bytes = broadcast_limit(tokens.sparkSession)
    keyed_tokens = tokens.filter(col(key).isNotNull())
    if "post_id" in tokens.columns:
        # Spark pushes this hash filter down ahead of tokenisation, which it would not do with a random sample.
        stride = max(math.ceil(scanned_bytes(tokens) / _SAMPLE_BYTES), 1)
        keyed_tokens = keyed_tokens.filter(
            pmod(xxhash64(lit("sample"), "post_id"), lit(stride)) == 0
        )
    with Workspace(tokens.sparkSession, "key-counts") as workspace:
        key_counts = workspace.store(
            keyed_tokens.groupBy(key).agg(count("*").alias("_uses"))
        )
        share = col("_uses") / (key_counts.agg(F.sum("_uses")).first()[0] or 1)
        entry_bytes = octet_length(to_json(struct(*lookup.columns)))
        entries = (
            key_counts.filter(share * max_bytes >= 1)
            .join(lookup, key, "left")
            .filter(share * max_bytes >= entry_bytes)
        )
        return materialize(entries.drop("_uses"), "frequent-entries")


def _copartition_with_posts(tokens: DataFrame, num_partitions: int | None) -> DataFrame:
    """Match the partitioning of a large post table, so broadcast-joined tokens can be grouped without a shuffle."""
    if BRAND_SALT in tokens.columns:
        return repartition_by_key(tokens, num_partitions, "brand", BRAND_SALT)
    return (
        repartition_by_key(tokens, num_partitions, "post_id")
        if "post_id" in tokens.columns
        else tokens
    )
