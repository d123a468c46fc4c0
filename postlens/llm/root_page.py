"""Root node of an M-tree whose subtrees are distributed across shards: pivots, covering radii and shard assignments.

Each vector is assigned to the ball of its nearest pivot. Balls are ordered by proximity, and their vectors are split
into equal-sized shards in that order. Small balls therefore share a shard, while a large ball spans several.

For a vector x within radius r of a pivot p, dot(q, x) <= dot(q, p) + r |q|. Once a query has k scores, it can prune
every ball whose upper bound is below the lowest of them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from postlens.llm.batches import (
    key_change_mask,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
)

_MAX_BOUNDS_PER_BATCH = 2**21
# Pad the bounds by this fraction of the largest possible inner product to absorb rounding errors.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class RootPage:
    """The pivot, covering radius and vector count of each ball, with ``shard_rows`` vectors per shard."""

    pivots: np.ndarray
    radii: np.ndarray
    sizes: np.ndarray
    shard_rows: int

    @property
    def shards(self) -> int:
        """The number of shards."""
        return -(-int(self.sizes.sum()) // self.shard_rows)

    def most_promising(self, queries: np.ndarray) -> np.ndarray:
        """Return the non-empty ball with the highest-scoring pivot for each query."""
        return np.where(
            self.sizes > 0, _inner_products(queries, self.pivots), -np.inf
        ).argmax(axis=1)

    def shards_within_reach(
        self, queries: np.ndarray, min_scores: np.ndarray
    ) -> pa.ListArray:
        """Return, for each query, the shards that may contain a vector at or above its minimum score."""
        radii = self.radii + _BOUND_TOLERANCE * (_l2_norms(self.pivots) + self.radii)
        bounds = _inner_products(queries, self.pivots) + np.outer(
            _l2_norms(queries), radii
        )
        is_pruned = np.isfinite(bounds) & (bounds < min_scores[:, None])
        query_ids, ball_ids = np.nonzero(~is_pruned & (self.sizes > 0))
        offsets = sizes_to_offsets(self.sizes)
        first = offsets[ball_ids] // self.shard_rows
        last = (offsets[ball_ids + 1] - 1) // self.shard_rows
        query_ids = np.repeat(query_ids, last - first + 1)
        shard_ids = concat_ranges(first, last - first + 1)
        is_distinct = key_change_mask(query_ids, shard_ids)
        return to_list_array(
            shard_ids[is_distinct],
            sizes_to_offsets(
                np.bincount(query_ids[is_distinct], minlength=len(queries))
            ),
        )


def order_pivots_by_proximity(sample: np.ndarray) -> np.ndarray:
    """Return the sample's distinct vectors in greedy nearest-neighbour order, or the origin if it is empty."""
    if not sample.size:
        return np.zeros((1, 1))
    pivots = np.unique(sample, axis=0)
    squared_norms = np.einsum("ij,ij->i", pivots, pivots)
    order = [0]
    remaining = np.arange(1, len(pivots))
    while len(remaining):
        nearest = (squared_norms - 2 * (pivots @ pivots[order[-1]]))[remaining].argmin()
        order.append(remaining[nearest])
        remaining = np.delete(remaining, nearest)
    return pivots[order]


def nearest_pivots(
    vectors: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each vector's nearest pivot and the distance to it."""
    ball_ids = (
        np.einsum("ij,ij->i", pivots, pivots) - 2 * _inner_products(vectors, pivots)
    ).argmin(axis=1)
    differences = np.pad(
        vectors, ((0, 0), (0, max(pivots.shape[1] - vectors.shape[1], 0)))
    )
    differences[:, : pivots.shape[1]] -= pivots[ball_ids]
    return ball_ids, _l2_norms(differences)


def max_batch_rows(num_entries: int) -> int:
    """Return how many vectors can be compared against ``num_entries`` pivots or shards in bounded memory."""
    return max(_MAX_BOUNDS_PER_BATCH // num_entries, 1)


def _inner_products(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    num_dims = min(vectors.shape[1], pivots.shape[1])
    return vectors[:, :num_dims] @ pivots[:, :num_dims].T


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    # Use hypot because squaring very small components would underflow to zero and invalidate the bound.
    return np.hypot.reduce(vectors, axis=1, initial=0)
