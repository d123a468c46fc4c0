"""Bin packing of document pieces into as few training sequences as possible, without splitting them further.

Only the length histogram is collected to the driver. The resulting plan assigns a position to the n-th piece of each
length, so the corpus is packed globally and the assignments are applied with a join.
"""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from postlens.functions.numbers import or_zero
from postlens.llm.frames import unique_column_name, with_struct_fields
from postlens.llm.packing_plan import Placement, plan_packing
from postlens.operators.partitioning import broadcast_if_small
from postlens.sources.tables import literal_table
from postlens.sources.workspace import materialize


def pack(pieces_df: DataFrame, capacity: int, groups: int = 256) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and an ``offset``, with no gaps between pieces in a sequence.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other lengths raise ``ValueError``. Ids may
    be null, and duplicate rows are placed separately. Pieces of equal length are ordered deterministically from their
    ids, regardless of partitioning. Empty input returns no rows. See :func:`plan_packing` for ``groups``.
    """
    if groups < 1:
        raise ValueError("groups must be positive")
    staged_df = materialize(
        pieces_df.select(struct("*").alias("row"), col("length").cast("long")), "pieces"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(staged_df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces have no length from 1 to {capacity}"
        )
    placements = plan_packing(histogram, capacity, groups)
    plan_df = literal_table(
        pieces_df.sparkSession,
        ", ".join(f"{name} long" for name in Placement._fields),
        placements,
    )

    relative_rank = col("rank") - col("first_rank")
    position = struct(
        (
            col("first_sequence")
            + call_function("div", relative_rank, col("per_sequence"))
        ).alias("sequence_id"),
        (
            col("first_offset") + relative_rank % col("per_sequence") * col("length")
        ).alias("offset"),
    )
    temp_col = unique_column_name(pieces_df, "place")
    assigned_df = (
        _rank_within_length(staged_df, histogram, capacity)
        .join(broadcast_if_small(plan_df), "length")
        .filter((col("first_rank") <= col("rank")) & (col("rank") < col("stop_rank")))
        .select("row.*", position.alias(temp_col))
    )
    return with_struct_fields(assigned_df, col(temp_col)).drop(temp_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence: ``ids`` concatenated by offset, total ``length`` and ``documents`` metadata."""
    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("length")
    )
    return sequences_df.select(
        "sequence_id",
        "length",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        transform("parts", lambda part: part.dropFields("ids")).alias("documents"),
    )


def _rank_within_length(
    pieces_df: DataFrame, histogram: dict[int, int], capacity: int
) -> DataFrame:
    """Add a zero-based ``rank`` per length, salting its n pieces into sqrt(n) buckets to avoid a skewed sort."""
    num_salts = lit(
        np.array(
            [math.isqrt(histogram.get(length, 1)) for length in range(capacity + 1)]
        )
    )
    salted_df = pieces_df.withColumn(
        "salt", pmod(xxhash64("row.doc_id", "row.piece"), num_salts[col("length")])
    )
    preceding_window = (
        Window.partitionBy("length")
        .orderBy("salt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = salted_df.groupBy("length", "salt").count()
    offsets_df = counts_df.select(
        "length", "salt", or_zero(F.sum("count").over(preceding_window)).alias("before")
    )
    bucket_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = col("before") + row_number().over(bucket_window) - 1
    return salted_df.join(offsets_df, ["length", "salt"]).withColumn("rank", rank)
