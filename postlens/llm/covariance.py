"""Covariance of integer vectors from exact sums of squares, using the polarisation identity.

Tasks sum the squares of each centred dimension and of each pairwise sum of dimensions. Since ``var(a + b) = var(a) +
var(b) + 2 cov(a, b)``, subtracting these variances gives all covariances. To avoid floating-point cancellation, all
totals are arbitrary-precision integers, which also makes the result independent of row order and partitioning.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from postlens.llm.batches import iter_chunks
from postlens.llm.vectors import matrix

# Bounded because the totals for all dimension pairs are collected to the driver.
MAX_DIMENSIONS = 4096

_ROWS_PER_CHUNK = 1024
_TOTALS_PER_STRIPE = 2**14
_MERGE_TASKS = 256
_STRIPE_SCHEMA = "stripe long, width long, totals binary"


@dataclass(frozen=True)
class Centre:
    """The vector count and exact per-dimension sums, as Python integers."""

    count: int
    sums: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> "Centre":
        """Count and sum the ``vector`` column (integer arrays without nulls). Shorter vectors are zero-padded."""
        totals = _exact_totals(vectors, _count_and_sums, 1 + MAX_DIMENSIONS)
        return cls(sum(totals[:1]), totals[1:])

    @property
    def floor(self) -> np.ndarray:
        """The mean, rounded down."""
        return self.sums // max(self.count, 1)

    @property
    def remainders(self) -> np.ndarray:
        """The mean minus :attr:`floor`, in units of ``1 / count``."""
        return self.sums - self.count * self.floor

    def offsets(self, vectors: pa.ListArray) -> np.ndarray:
        """Subtract :attr:`floor` from the vectors exactly, using 64-bit integers when they cannot overflow."""
        rows = matrix(vectors, len(self.sums), np.int64)
        floor = self.floor
        return (
            rows - floor.astype(np.int64)
            if max_abs(rows) + max_abs(floor) < 2**63
            else rows.astype(object) - floor
        )


def covariance(vectors: DataFrame, centre: Centre) -> np.ndarray:
    """Compute the population covariance matrix (divisor n). Each entry is rounded once, from its exact value."""
    num_dims = len(centre.sums)
    i, j = np.triu_indices(num_dims)
    sum_squares = _exact_totals(
        vectors, partial(_squared_pair_sums, centre=centre), len(i)
    )
    # Squares are centred on the floored mean. Correcting to the true mean gives n^2 times each pair sum's variance.
    pair_variances = (
        centre.count * sum_squares - (centre.remainders[i] + centre.remainders[j]) ** 2
    )
    variances = pair_variances[i == j] // 4
    cov_matrix = np.zeros((num_dims, num_dims))
    entries = (pair_variances - variances[i] - variances[j]) / (2 * centre.count**2)
    cov_matrix[i, j] = cov_matrix[j, i] = entries
    return cov_matrix


def max_abs(values: np.ndarray) -> int:
    """Return the maximum absolute value, or 0 for an empty array."""
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def _count_and_sums(vectors: pa.ListArray) -> np.ndarray:
    if max_abs(vectors.value_lengths().to_numpy()) > MAX_DIMENSIONS:
        raise ValueError(f"A vector has more than {MAX_DIMENSIONS:,} dimensions")
    rows = matrix(vectors, dtype=np.int64)
    sums = rows.sum(
        axis=0, dtype=np.int64 if max_abs(rows) * len(rows) < 2**63 else object
    )
    return np.array([len(rows), *sums.tolist()], object)


def _squared_pair_sums(vectors: pa.ListArray, centre: Centre) -> np.ndarray:
    """Sum ``(a + b)^2`` for each upper-triangle pair of centred dimensions. Diagonal entries sum ``4 a^2``."""
    centred = centre.offsets(vectors)
    # The squares of this many rows can be summed without int64 overflow. Larger sums use Python integers.
    safe_rows = min(2**63 // (4 * max_abs(centred) ** 2 + 1), len(centred))
    dimensions = np.ascontiguousarray(centred.T, np.int64 if safe_rows else object)
    squares = (
        np.square(dimensions[i:] + dimension) for i, dimension in enumerate(dimensions)
    )
    subtotals = (
        np.add.reduceat(rows, np.arange(0, len(centred), safe_rows or 1), axis=1)
        for rows in squares
    )
    return np.concatenate(
        [
            np.zeros(0, object),
            *(partials.sum(axis=1, dtype=object) for partials in subtotals),
        ]
    )


def _exact_totals(
    vectors: DataFrame,
    aggregate_chunk: Callable[[pa.ListArray], np.ndarray],
    max_totals: int,
) -> np.ndarray:
    """Compute the element-wise sum of per-chunk aggregates, each an array of at most ``max_totals`` Python integers.

    Each task serialises its totals into a few rows, called **stripes**. A second stage merges stripes across tasks, so
    the data collected to the driver does not grow with the number of tasks.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = _sum_partials(
            aggregate_chunk(chunk["vector"])
            for chunk in iter_chunks(batches, _ROWS_PER_CHUNK)
        )
        for stripe, start in enumerate(range(0, len(totals), _TOTALS_PER_STRIPE)):
            yield _serialize_stripe(stripe, totals[start : start + _TOTALS_PER_STRIPE])

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _serialize_stripe(stripe, totals)
            for stripe, totals in _sum_by_stripe(batches)
        )

    salt = spark_partition_id() % max(
        _MERGE_TASKS // (max_totals // _TOTALS_PER_STRIPE + 1), 1
    )
    stripes = (
        vectors.select("vector")
        .mapInArrow(aggregate_partition, _STRIPE_SCHEMA)
        .withColumn("share", salt)
    )
    merged = (
        stripes.repartition("stripe", "share")
        .sortWithinPartitions("stripe")
        .mapInArrow(merge_stripes, _STRIPE_SCHEMA)
    )
    collected = merged.toArrow().sort_by("stripe").to_batches()
    return np.concatenate(
        [_sum_partials([]), *(totals for _, totals in _sum_by_stripe(collected))]
    )


def _sum_partials(partials: Iterable[np.ndarray]) -> np.ndarray:
    totals = np.zeros(0, object)
    for partial_sums in partials:
        shorter, totals = sorted((totals, partial_sums), key=len)
        totals[: len(shorter)] += shorter
    return totals


def _sum_by_stripe(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    rows = (row for batch in batches for row in batch.to_pylist())
    return (
        (stripe, _sum_partials(map(_deserialize_stripe, group)))
        for stripe, group in groupby(rows, key=itemgetter("stripe"))
    )


def _serialize_stripe(stripe: int, totals: np.ndarray) -> pa.RecordBatch:
    byte_width = max_abs(totals).bit_length() // 8 + 1
    packed = b"".join(total.to_bytes(byte_width, signed=True) for total in totals)
    return pa.record_batch(
        {"stripe": [stripe], "width": [byte_width], "totals": [packed]}
    )


def _deserialize_stripe(row: dict) -> np.ndarray:
    totals = np.frombuffer(row["totals"], f"V{row['width']}").tolist()
    return np.array([int.from_bytes(total, signed=True) for total in totals], object)
