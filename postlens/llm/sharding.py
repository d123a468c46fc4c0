"""Partition a corpus into shards of equal byte size by histogram sort, using only built-in Spark functions.

Documents are ordered by a sort key. Each round computes, across all partitions, the exact byte count between
**probes** (candidate key boundaries), and adds finer probes wherever no boundary is close enough to its target (Kale
and Krishnan, 1993). Rounds read only keys and sizes. The texts are shuffled once, after all **splitters** are known.

A shard is far too large for one task, so the same rounds also split it into **ranges**. Rows are counted along with
bytes, which gives each range its starting slot (row index within the shard).
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    get,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from postlens.functions.arrays import array_literal
from postlens.llm.frames import unique_column_name
from postlens.sources.workspace import Workspace

# At this limit, ranges grow in size rather than number. This bounds the histogram collected in each round.
MAX_RANGES = 2**16

_MANIFEST = "_manifest"
_PROBES_PER_ROUND = 2**10
_MIN_PROBES_PER_SPLITTER = 4
# A sort position is a 64-bit key followed by a tie-breaker less than this value.
_TIEBREAKER_RANGE = 2**32


class Splitter(NamedTuple):
    """The ``position`` at which a range begins, and the exact ``rows`` and ``bytes`` before it."""

    position: int
    rows: int
    bytes: int


class _Bucket(NamedTuple):
    """A histogram bucket between two adjacent probes, with its min and max position and size statistics."""

    lowest: int
    highest: int
    rows: int
    bytes: int
    largest_row: int

    @property
    def has_one_key(self) -> bool:
        """Whether all rows share a sort key and differ only in the tie-breaker."""
        return self.lowest // _TIEBREAKER_RANGE == self.highest // _TIEBREAKER_RANGE

    def probes(self, count: int) -> list[int]:
        """Return evenly spaced boundaries that split the bucket by key, or by tie-breaker if it has a single key."""
        unit = 1 if self.has_one_key else _TIEBREAKER_RANGE
        first = self.lowest // unit + 1
        last = self.highest // unit
        return [
            (first + (last - first) * step // count) * unit for step in range(count + 1)
        ]


@dataclass(frozen=True)
class HistogramSort:
    """Range-partitions documents by a sort key into ``shards`` shards of nearly equal byte size.

    A shard's size differs from the mean by at most ``tolerance`` times the mean or the size of the largest document,
    whichever is greater. Documents with equal keys stay in one shard unless that would violate this bound, so a hot
    key covering a third of the corpus is split like any other key range. Each task sorts about ``range_bytes``.
    """

    shards: int
    tolerance: float = 0.001
    range_bytes: int = 128 * 2**20

    def __post_init__(self) -> None:
        if (
            not 1 <= self.shards <= MAX_RANGES
            or self.tolerance < 0
            or self.range_bytes < 1
        ):
            raise ValueError(
                f"Need 1 to {MAX_RANGES:,} shards, a tolerance of 0 or more and positive range_bytes"
            )

    def apply(self, docs: DataFrame, key: Column | None = None) -> DataFrame:
        """Add each row's ``size``, ``shard`` and ``slot`` within the shard. Both indices are 0-based and contiguous.

        ``key`` must be a deterministic integer expression; nulls sort first. The default, a hash of the id, orders the
        corpus pseudo-randomly; a hash of the text co-locates duplicates. A hash of both breaks ties, so rows with
        duplicate or null ids are distributed like any others.

        The size is the text's UTF-8 byte length plus one, so null or empty text has size 1. Texts are never split, so
        one larger than a shard leaves other shards small or empty. Each duplicate row gets its own slot. Rows with the
        same key, id and text (including nulls) are indistinguishable: they share a shard and count as one document
        for the shard size bound. Empty input returns no rows.
        """
        position = _sort_position(xxhash64("doc_id") if key is None else key)
        size = _row_bytes()
        with Workspace(docs.sparkSession, "shard-keys") as workspace:
            splitters = self.splitters(
                workspace.store(
                    docs.select(position.alias("position"), size.alias("size"))
                )
            )

        ranges_per_shard = len(splitters) // self.shards
        slot_offsets = [
            splitter.rows - splitters[i - i % ranges_per_shard].rows
            for i, splitter in enumerate(splitters)
        ]
        range_col = unique_column_name(docs, "range_no")
        position_col = unique_column_name(docs, "position")
        row_number = F.row_number().over(
            Window.partitionBy(range_col).orderBy(position_col, "doc_id", "text")
        )
        shard_columns = {
            "size": size,
            "shard": floor(col(range_col) / ranges_per_shard).cast("int"),
            "slot": get(array_literal(slot_offsets, "array<long>"), col(range_col))
            + row_number
            - 1,
        }
        return (
            docs.withColumn(position_col, position)
            .withColumn(
                range_col,
                _bucket_index(
                    col(position_col), [splitter.position for splitter in splitters[1:]]
                ),
            )
            .repartitionById(len(splitters), range_col)
            .withColumns(shard_columns)
            .drop(range_col, position_col)
        )

    def write(
        self, docs: DataFrame, location: str, key: Column | None = None
    ) -> DataFrame:
        """Write the shards to new ``shard=<n>`` directories, in which file name order matches slot order.

        A ``_manifest`` table is written alongside them last, with each shard's row count, byte size and checksum.
        """
        sharded = self.apply(docs, key)
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(location)
        stored = docs.sparkSession.read.schema(sharded.schema).parquet(location)
        _summarize_shards(stored).repartition(1).write.parquet(
            f"{location}/{_MANIFEST}"
        )
        return stored

    def splitters(self, sizes: DataFrame) -> list[Splitter]:
        """Find the start of each range from a materialized table of ``position`` and ``size``.

        Every shard has the same number of ranges.
        """
        buckets = _histogram(sizes, [])
        if not buckets:
            return [Splitter(0, 0, 0)] * self.shards
        pending = self._targets(buckets[0].bytes)
        half_largest_row = buckets[0].largest_row / 2
        resolved = []
        while True:
            edges, unresolved = _edges(buckets), defaultdict(list)
            for target, tolerance in pending:
                i = bisect_right(edges, target, key=lambda edge: edge.bytes) - 1
                nearest = min(
                    edges[i : i + 2], key=lambda edge: abs(edge.bytes - target)
                )
                max_error = (
                    max(tolerance, half_largest_row)
                    if buckets[i].has_one_key
                    else tolerance
                )
                if (
                    abs(nearest.bytes - target) <= max_error
                    or buckets[i].lowest == buckets[i].highest
                ):
                    resolved.append(nearest)
                else:
                    unresolved[i].append((target, tolerance))
            if not unresolved:
                return sorted(resolved)
            pending = [target for targets in unresolved.values() for target in targets]
            probes_per_target = max(
                _MIN_PROBES_PER_SPLITTER, _PROBES_PER_ROUND // len(pending)
            )
            probes = {edge.position for i in unresolved for edge in edges[i : i + 2]}
            probes.update(
                *(
                    buckets[i].probes(probes_per_target * len(targets))
                    for i, targets in unresolved.items()
                )
            )
            buckets = _histogram(sizes, sorted(probes))

    def _targets(self, total: int) -> list[tuple[int, float]]:
        """Return each range's target byte offset and tolerance. Only shard boundaries need to be precise."""
        ranges_per_shard = min(
            math.ceil(total / self.shards / self.range_bytes), MAX_RANGES // self.shards
        )
        num_ranges = ranges_per_shard * self.shards
        range_tol = total / num_ranges / 4
        shard_tol = min(range_tol, self.tolerance * total / self.shards / 2)
        return [
            (total * i // num_ranges, range_tol if i % ranges_per_shard else shard_tol)
            for i in range(num_ranges)
        ]


def find_corrupt_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each ``shard`` whose slots, ids or texts do not match the manifest.

    ``listed`` is the expected summary (null for an unexpected shard) and ``found`` is the actual one (null for a
    missing shard). A missing manifest raises an error.
    """
    actual = _summarize_shards(
        spark.read.schema("doc_id long, text string, slot long, shard int").parquet(
            location
        )
    )
    expected = spark.read.schema(actual.schema).parquet(f"{location}/{_MANIFEST}")
    joined = expected.toDF("shard", "listed").join(
        actual.toDF("shard", "found"), "shard", "full"
    )
    return joined.filter(~col("listed").eqNullSafe(col("found")))


def _summarize_shards(sharded: DataFrame) -> DataFrame:
    checksum = F.sum(
        xxhash64("slot", col("doc_id").cast("long"), "text").cast("decimal(28)")
    )
    totals = struct(
        F.count("*").alias("rows"),
        F.sum(_row_bytes()).alias("bytes"),
        checksum.alias("checksum"),
    )
    return sharded.groupBy("shard").agg(totals.alias("content"))


def _row_bytes() -> Column:
    return coalesce(octet_length("text"), lit(0)).cast("long") + 1


def _sort_position(key: Column) -> Column:
    tiebreaker = pmod(xxhash64(lit("tie"), "doc_id", "text"), lit(_TIEBREAKER_RANGE))
    return struct(
        coalesce(key.cast("long"), lit(-(2**63))).alias("key"), tiebreaker.alias("tie")
    )


def _histogram(sizes: DataFrame, probes: Sequence[int]) -> list[_Bucket]:
    """Return the non-empty buckets between the sorted probes, in order."""
    bucket_stats = sizes.groupBy(
        _bucket_index(col("position"), probes).alias("bucket")
    ).agg(
        F.min("position"), F.max("position"), F.count("*"), F.sum("size"), F.max("size")
    )
    return sorted(
        _Bucket(
            lowest.key * _TIEBREAKER_RANGE + lowest.tie,
            highest.key * _TIEBREAKER_RANGE + highest.tie,
            *totals,
        )
        for _, lowest, highest, *totals in bucket_stats.collect()
    )


def _edges(buckets: Sequence[_Bucket]) -> list[Splitter]:
    """Return the boundaries before each bucket and after the last."""
    positions = [bucket.lowest for bucket in buckets] + [buckets[-1].highest + 1]
    row_offsets = accumulate((bucket.rows for bucket in buckets), initial=0)
    byte_offsets = accumulate((bucket.bytes for bucket in buckets), initial=0)
    return list(map(Splitter, positions, row_offsets, byte_offsets))


def _bucket_index(position: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries at or below ``position`` using binary search."""
    # Use the position just before each boundary, because the boundary after the highest key would overflow 64 bits.
    upper_bounds = [
        dict(zip(("key", "tie"), divmod(boundary - 1, _TIEBREAKER_RANGE)))
        for boundary in boundaries
    ]
    bounds_array = array_literal(upper_bounds, "array<struct<key: long, tie: long>>")
    steps = array_literal(
        [2**bit for bit in reversed(range(len(boundaries).bit_length()))], "array<int>"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(bounds_array, index + step - 1) < position, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)
