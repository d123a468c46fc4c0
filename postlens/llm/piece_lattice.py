"""N-best path search over per-word piece lattices (Soong and Huang, 1991; Nagata, 1994).

A forward Viterbi pass computes the best score at each position. A piece's **loss** is that score minus the score of
the best path ending in the piece, so a path scores the overall best minus the sum of its losses. Ordering partial
paths by cumulative loss is therefore a backward A* search, with the forward score as an exact heuristic.
"""

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np

from postlens.llm.batches import segment_ids

# The forward pass is vectorised across words, one byte per step. The rare longer words are faster to solve separately.
_LONG_WORD_BYTES = 128


class Lattices:
    """Batched Viterbi decoder for word lattices. See :meth:`PieceVocabulary.matches` for ``pieces``.

    ``best_ids[best_offsets[w]:best_offsets[w + 1]]`` is the best path of word ``w``. ``best_scores[w]`` is its score,
    and ``gaps[w]`` is its margin over the second-best path, or infinity if there is none.
    """

    def __init__(
        self, pieces: np.ndarray, offsets: np.ndarray, scores: np.ndarray
    ) -> None:
        self._pieces = pieces
        self._offsets = offsets
        self._scores = scores
        self._choices_at: dict[int, list[tuple[float, int, int]]] = {}
        word_lengths = np.diff(offsets)
        piece_lengths = np.arange(1, pieces.shape[1] + 1)

        # A word of n bytes has n + 1 lattice nodes, so the node after byte i of word w has index i + w + 1.
        self._forward = np.zeros(len(pieces) + len(word_lengths) + len(piece_lengths))
        best_lengths = np.zeros(len(pieces), np.int64)
        second_best = np.zeros(len(pieces))
        for word in np.flatnonzero(word_lengths > _LONG_WORD_BYTES):
            pos = np.arange(offsets[word], offsets[word + 1])
            self._forward[pos + word + 1], best_lengths[pos], second_best[pos] = (
                _forward_pass(pieces[pos], scores)
            )
        words = np.flatnonzero(word_lengths <= _LONG_WORD_BYTES)
        for depth in range(word_lengths[words].max(initial=0)):
            words = words[word_lengths[words] > depth]
            pos = offsets[words] + depth
            rows = np.arange(len(words))
            candidates = (
                self._forward[(pos + words + 1)[:, None] - piece_lengths]
                + scores[pieces[pos]]
            )
            best_idx = candidates.argmax(axis=1)
            self._forward[pos + words + 1] = candidates[rows, best_idx]
            candidates[rows, best_idx] = -np.inf
            best_lengths[pos], second_best[pos] = best_idx + 1, candidates.max(axis=1)

        on_path = np.zeros(len(pieces), bool)
        pos, starts = offsets[1:] - 1, offsets[:-1]
        while len(pos):
            on_path[pos] = True
            pos = pos - best_lengths[pos]
            pos, starts = pos[pos >= starts], starts[pos >= starts]
        ends = np.flatnonzero(on_path)
        self.best_ids = pieces[ends, best_lengths[ends] - 1]
        self.best_offsets = np.searchsorted(ends, offsets)
        self.best_scores = self._forward[offsets[1:] + np.arange(len(word_lengths))]
        margins = (
            self._forward[ends + segment_ids(self.best_offsets) + 1] - second_best[ends]
        )
        self.gaps = np.minimum.reduceat(margins, self.best_offsets[:-1])

    def best_path(self, word: int) -> list[int]:
        """Return the piece ids on a word's best path."""
        return self.best_ids[
            self.best_offsets[word] : self.best_offsets[word + 1]
        ].tolist()

    def paths(self, words: list[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield ``(loss, piece ids per word)`` for every path through a sequence of one or more words, best first."""
        first_bytes = self._offsets[words].tolist()
        last_bytes = (self._offsets[1:][words] - 1).tolist()
        # Break ties in LIFO order, so paths with equal loss are completed depth first, one at a time.
        tie_breaker = count(0, -1)
        queue = [(0.0, next(tie_breaker), len(words) - 1, last_bytes[-1], None)]
        while queue:
            loss, _, i, pos, tail = heapq.heappop(queue)
            if pos < first_bytes[i]:
                if i == 0:
                    path = [[] for _ in words]
                    while tail:
                        i, piece, tail = tail
                        path[i].append(piece)
                    yield loss, path
                    continue
                i, pos = i - 1, last_bytes[i - 1]
            for piece_loss, length, piece in self._choices(words[i], pos):
                heapq.heappush(
                    queue,
                    (
                        loss + piece_loss,
                        next(tie_breaker),
                        i,
                        pos - length,
                        (i, piece, tail),
                    ),
                )

    def _choices(self, word: int, pos: int) -> list[tuple[float, int, int]]:
        """Return the pieces ending at byte ``pos``, longest first to match the forward pass's tie-breaking."""
        if pos not in self._choices_at:
            forward, node = self._forward, pos + word + 1
            self._choices_at[pos] = [
                (
                    float(
                        forward[node] - (forward[node - length] + self._scores[piece])
                    ),
                    length,
                    piece,
                )
                for length, piece in reversed(
                    list(enumerate(self._pieces[pos].tolist(), 1))
                )
                if piece >= 0
            ]
        return self._choices_at[pos]


def _forward_pass(
    pieces: np.ndarray, scores: np.ndarray
) -> tuple[list[float], list[int], list[float]]:
    """Return the best score, the best path's last piece length and the second-best score after each byte of a word."""
    best = [0.0] + [-np.inf] * len(pieces)
    lengths = [0] * len(pieces)
    second_best = [-np.inf] * len(pieces)
    ends, lookbacks = np.nonzero(pieces >= 0)
    for end, lookback, score in zip(
        ends.tolist(), lookbacks.tolist(), scores[pieces[ends, lookbacks]].tolist()
    ):
        candidate = best[end - lookback] + score
        if candidate > best[end + 1]:
            second_best[end], best[end + 1], lengths[end] = (
                best[end + 1],
                candidate,
                lookback + 1,
            )
        elif candidate > second_best[end]:
            second_best[end] = candidate
    return best[1:], lengths, second_best
