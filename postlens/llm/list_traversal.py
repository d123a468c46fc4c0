"""Top-k retrieval over a query's posting lists using hybrid evaluation (Fontoura et al., 2011).

Short lists are scored term-at-a-time into accumulators. The accumulators become one more iterator alongside the long
lists, with their maximum as its upper bound. All iterators are then traversed document-at-a-time with MaxScore pruning
(Turtle and Flood, 1995): lists whose combined upper bounds cannot reach the current top-k threshold are non-essential,
and are only probed for candidates generated by the essential lists.
"""

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from itertools import accumulate

import numpy as np

_END_OF_POSTINGS = 2**62


@dataclass
class PostingList:
    """Segment-local document numbers in ascending order, each with its impact (score contribution)."""

    documents: np.ndarray
    impacts: np.ndarray

    @cached_property
    def bound(self) -> int:
        """The list's score upper bound, i.e. its maximum impact."""
        return int(self.impacts.max(initial=0))

    @cached_property
    def entries(self) -> tuple[list[int], list[int]]:
        """Both arrays as Python lists, which are faster to iterate. The document list ends with a sentinel."""
        return [*self.documents.tolist(), _END_OF_POSTINGS], self.impacts.tolist()


# A term's posting list and its frequency in the query.
QueryTerm = tuple[PostingList, int]


@dataclass
class TopKCollector:
    """Min-heap of a query's top ``k`` ``(score, -doc_id)`` pairs. Reusing it across segments improves pruning."""

    k: int
    heap: list[tuple[int, int]] = field(default_factory=list)

    @property
    def floor(self) -> int:
        """The minimum score that can still enter the top k."""
        return self.heap[0][0] if len(self.heap) == self.k else 1

    def offer(self, score: int, doc_id: int) -> None:
        """Add the document if it ranks in the top k."""
        (heapq.heappushpop if len(self.heap) == self.k else heapq.heappush)(
            self.heap, (score, -doc_id)
        )


class _PostingCursor:
    __slots__ = ("_at", "_documents", "_impacts", "_repeats", "bound")

    def __init__(self, postings: PostingList, query_freq: int) -> None:
        (self._documents, self._impacts), self._repeats = postings.entries, query_freq
        self._at = 0
        self.bound = postings.bound * query_freq

    def first_from(self, document: int) -> int:
        """Advance to the first posting at or after ``document`` and return its document number."""
        self._at = bisect_left(self._documents, document, self._at)
        return self._documents[self._at]

    def impact_on(self, document: int) -> int:
        """Advance to ``document`` and return this list's contribution to its score, or 0 if it is absent."""
        return (
            self._impacts[self._at] * self._repeats
            if self.first_from(document) == document
            else 0
        )


def search_segment(
    terms: Sequence[QueryTerm],
    doc_ids: Sequence[int],
    short_length: int,
    top_k: TopKCollector,
) -> None:
    """Collect a segment's competitive documents in ``top_k``. Lists up to ``short_length`` are scored term-at-a-time."""
    long_lists = [
        (postings, query_freq)
        for postings, query_freq in terms
        if len(postings.documents) > short_length
    ]
    long_lists.sort(key=lambda term: term[0].bound * term[1])
    accumulators = np.zeros(len(doc_ids), np.int64)
    for postings, query_freq in terms:
        if len(postings.documents) <= short_length:
            accumulators[postings.documents] += postings.impacts * query_freq

    threshold = (
        top_k.floor
        if len(top_k.heap) == top_k.k
        else _initial_threshold(accumulators, long_lists, top_k.k)
    )
    cursors = [_PostingCursor(*term) for term in long_lists]
    # Prune documents that cannot reach the threshold even with the maximum impact from every long list.
    candidates = np.flatnonzero(
        accumulators >= max(threshold - sum(cursor.bound for cursor in cursors), 1)
    )
    _traverse_max_score(
        [
            *cursors,
            _PostingCursor(PostingList(candidates, accumulators[candidates]), 1),
        ],
        threshold,
        doc_ids,
        top_k,
    )


def _initial_threshold(
    accumulators: np.ndarray, long_lists: Sequence[QueryTerm], k: int
) -> int:
    """Seed the threshold with the lowest full score among the ``k`` documents with the highest accumulators."""
    if len(accumulators) < k:
        return 1
    cursors = [_PostingCursor(*term) for term in long_lists]
    top_docs = sorted(np.argpartition(accumulators, -k)[-k:].tolist())
    return max(
        1,
        min(
            int(accumulators[doc]) + sum(cursor.impact_on(doc) for cursor in cursors)
            for doc in top_docs
        ),
    )


def _traverse_max_score(
    cursors: list[_PostingCursor],
    threshold: int,
    doc_ids: Sequence[int],
    top_k: TopKCollector,
) -> None:
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    scoring_order = list(zip(cursors, cumulative_bounds))[::-1]
    document = 0
    while essential_cursors := cursors[bisect_left(cumulative_bounds, threshold) :]:
        document = min([cursor.first_from(document) for cursor in essential_cursors])
        if document == _END_OF_POSTINGS:
            return
        score = 0
        for cursor, remaining_bound in scoring_order:
            if score + remaining_bound < threshold:
                break
            score += cursor.impact_on(document)
        else:
            if score >= threshold:
                top_k.offer(score, doc_ids[document])
                threshold = max(threshold, top_k.floor)
        document += 1
