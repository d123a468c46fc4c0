"""A Bloom-style id filter that lets documents unaffected by a step bypass its shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    struct,
    xxhash64,
)

from postlens.sources.workspace import materialize

# Gives a false positive rate of about 1 in 16.
_BITS_PER_ID = 16
# Maximum number of 64-bit words to broadcast. A filter with fewer than two bits per id is not worth building.
_MAX_WORDS = 2**20


def split_by_ids(
    df: DataFrame, row_id: Column, ids_df: DataFrame, name: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose id may be a ``doc_id`` in the materialized ``ids_df``, and definite non-matches.

    The ids are broadcast as a bitmap of bounded size. If there are too many to fit, every row is treated as a possible
    match. ``name`` is a temporary column name that must not exist in ``df``.
    """
    num_ids = ids_df.count()
    if 2 * num_ids > 64 * _MAX_WORDS:
        return df, df.limit(0)
    num_words = min(max(math.ceil(num_ids * _BITS_PER_ID / 64), 1), _MAX_WORDS)

    def word_index(value: Column) -> Column:
        return pmod(xxhash64(value), lit(num_words))

    def bit_mask(value: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(F.hash(value), lit(64))
        )

    doc_id = col("doc_id")
    bitmap = ids_df.groupBy(word_index(doc_id).alias("word")).agg(
        bit_or(bit_mask(doc_id)).alias("bits")
    )
    broadcast_bitmap = broadcast(
        materialize(bitmap, "id-filter").select(struct("*").alias(name))
    )
    joined = df.join(broadcast_bitmap, col(name)["word"] == word_index(row_id), "left")
    might_match = coalesce(
        col(name)["bits"].bitwiseAND(bit_mask(row_id)) != 0, lit(False)
    )
    return joined.filter(might_match).drop(name), joined.filter(~might_match).drop(name)
