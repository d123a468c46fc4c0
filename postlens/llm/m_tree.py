"""M-tree index over one shard of vectors, with batched best-first search (Ciaccia, Patella, Zezula, 1997).

The inner product is not a metric, so stored vectors are augmented with one coordinate that equalises their norms. The
maximum inner product then corresponds to the minimum Euclidean distance. Distances are used only for pruning; results
are ranked by inner product, which is exact for integer vectors of any magnitude.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_ID = np.iinfo(np.int64).max

# Safety margin for pruning, since distances have rounding errors of about 1e-8 relative to the vector norms.
_BOUND_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Page:
    """Tree node. Each entry has a vector's row index, its distance to the parent router, and its covering radius."""

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list["Page"]


class MTree:
    """Index of vectors with distinct ids, bulk-loaded into pages of at most ``page_size`` entries."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, page_size: int = 128
    ) -> None:
        if page_size < 2:
            raise ValueError("A page needs room for two entries")
        self._ids = ids
        self._given = vectors
        self._page_size = page_size
        self._vectors = vectors = vectors.astype(float, copy=False)
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        self._square_length = squared_norms.max()
        self._points = np.column_stack(
            [vectors, np.sqrt(self._square_length - squared_norms)]
        )
        self.root = self._load(np.arange(len(ids)), 0, np.random.default_rng(0))
        self.products_computed = 0

    def _load(self, rows: np.ndarray, parent: int, rng: np.random.Generator) -> Page:
        if len(rows) <= self._page_size:
            return Page(rows, self._distances(rows, parent), np.zeros(len(rows)), [])
        fanout = min(self._page_size, -(-2 * len(rows) // self._page_size))
        routers = rng.choice(rows, fanout, replace=False)
        nearest = (self._points[rows] @ self._points[routers].T).argmax(axis=1)
        groups = [rows[nearest == router] for router in np.unique(nearest)]
        if max(map(len, groups)) > 0.9 * len(rows):
            # Duplicate vectors are all assigned to the same router, so fall back to an even split.
            groups = np.array_split(
                rows[np.argsort(self._distances(rows, parent), kind="stable")], fanout
            )
        routers = np.array([self._most_central(group) for group in groups])
        radii = np.array(
            [
                self._distances(group, router).max()
                for group, router in zip(groups, routers)
            ]
        )
        children = [
            self._load(group, router, rng) for group, router in zip(groups, routers)
        ]
        return Page(routers, self._distances(routers, parent), radii, children)

    def _most_central(self, rows: np.ndarray) -> int:
        return rows[(self._points[rows] @ self._points[rows].mean(axis=0)).argmax()]

    def _distances(self, rows: np.ndarray, row: int) -> np.ndarray:
        return np.linalg.norm(self._points[rows] - self._points[row], axis=1)

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None = None,
        min_scores: np.ndarray | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` inner products per query, breaking ties by smallest id.

        ``excluded_ids`` holds one id to exclude per query. Unfilled result slots have a score of negative infinity.
        Pages that cannot reach a query's ``min_scores`` entry are pruned, so results below it may not be the best.
        """
        min_scores = (
            np.full(len(queries), -np.inf) if min_scores is None else min_scores
        )
        raw_queries = queries
        queries = queries.astype(float, copy=False)
        sq_norm_sums = np.einsum("ij,ij->i", queries, queries) + self._square_length
        # Partial sums of an inner product never exceed half of this. Up to 2^53, doubles are exact and much faster.
        needs_integers = (
            raw_queries.dtype.kind == self._given.dtype.kind == "i"
            and sq_norm_sums.max(initial=0) > 2**53
        )
        top_k = _TopKCollector(len(queries), k, object if needs_integers else float)

        def scores_to_distances(
            query_idx: np.ndarray, scores: np.ndarray
        ) -> np.ndarray:
            return np.sqrt(
                np.maximum(
                    sq_norm_sums[query_idx, None]
                    - 2 * scores.astype(float, copy=False),
                    0,
                )
            )

        # Pages are queued with their active queries and prioritised by minimum lower bound. Each query's nearest
        # child takes precedence over that order, so that every query's search radius tightens early.
        all_query_idx = np.arange(len(queries))
        tie_breaker = count()
        root_distances = scores_to_distances(
            all_query_idx, queries @ self._vectors[:1].T
        )
        queue = [
            (False, 0.0, next(tie_breaker), self.root, all_query_idx, root_distances)
        ]
        while queue:
            *_, page, query_idx, router_distances = heapq.heappop(queue)
            thresholds = np.maximum(
                top_k.scores[query_idx, -1:].astype(float), min_scores[query_idx, None]
            )
            search_radii = scores_to_distances(
                query_idx, thresholds
            ) + _BOUND_TOLERANCE * np.sqrt(sq_norm_sums[query_idx, None])
            is_candidate = (
                np.abs(router_distances - page.parent_distances) - page.radii
                <= search_radii
            )
            is_active = is_candidate.any(axis=1)
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(entries):
                continue
            query_idx, search_radii = query_idx[is_active], search_radii[is_active]
            scores = queries[query_idx] @ self._vectors[page.rows[entries]].T
            self.products_computed += scores.size
            if not page.children:
                ids = self._ids[page.rows[entries]]
                if needs_integers:
                    scores = (
                        raw_queries[query_idx].astype(object)
                        @ self._given[page.rows[entries]].astype(object).T
                    )
                if excluded_ids is not None:
                    scores[excluded_ids[query_idx, None] == ids] = -np.inf
                top_k.offer(query_idx, ids, scores)
                continue
            distances = scores_to_distances(query_idx, scores)
            lower_bounds = distances - page.radii[entries]
            nearest = distances.argmin(axis=1)
            for i, entry in enumerate(entries):
                for deferred in (False, True):
                    selected = np.flatnonzero(
                        (lower_bounds[:, i] <= search_radii[:, 0])
                        & ((nearest != i) == deferred)
                    )
                    if len(selected):
                        visit = (
                            page.children[entry],
                            query_idx[selected],
                            distances[selected, i, None],
                        )
                        heapq.heappush(
                            queue,
                            (
                                deferred,
                                lower_bounds[selected, i].min(),
                                next(tie_breaker),
                                *visit,
                            ),
                        )
        return top_k.ids, top_k.scores


class _TopKCollector:
    def __init__(self, num_queries: int, k: int, score_type: type) -> None:
        self.ids = np.full((num_queries, k), NO_ID)
        self.scores = np.full((num_queries, k), -np.inf, score_type)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        can_improve = scores.max(axis=1) >= self.scores[query_idx, -1]
        query_idx, scores = query_idx[can_improve], scores[can_improve]
        ids = np.hstack([self.ids[query_idx], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_idx], scores])
        order = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx], self.scores[query_idx] = (
            np.take_along_axis(arr, order, axis=1) for arr in (ids, scores)
        )
