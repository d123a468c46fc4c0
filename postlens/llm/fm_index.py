"""A compressed FM-index over one shard's passages, with vectorized search for thousands of query passages at once.

The index does not store the text. It stores the Burrows-Wheeler transform and each suffix's owner as wavelet trees,
plus the longest common prefix (LCP) array, which is used to shorten a match that cannot be extended (Ohlebusch, Gog
and Kügel, 2010).
"""

import numpy as np

from postlens.llm.batches import key_change_mask, sizes_to_offsets

_LOW_BIT_MASKS = np.array([2**num_bits - 1 for num_bits in range(64)], np.uint64)


class WaveletTree:
    """A sequence of small integers stored as a wavelet matrix, with one packed bit vector per level.

    At each level, all left children precede all right children (Claude and Navarro, 2012), so descending a level
    requires only that level's zero count and no node table.
    """

    def __init__(self, values: np.ndarray, alphabet: int) -> None:
        values = values.astype(np.min_scalar_type(alphabet))
        self._levels = []
        for shift in reversed(range(max((alphabet - 1).bit_length(), 1))):
            bits = (values >> shift & 1).astype(bool)
            words = np.packbits(
                np.pad(bits, (0, 64 - len(values) % 64)), bitorder="little"
            ).view("<u8")
            word_ranks = sizes_to_offsets(np.bitwise_count(words)).astype(np.int32)
            self._levels.append(
                (shift, words, word_ranks, len(values) - int(word_ranks[-1]))
            )
            values = np.concatenate([values[~bits], values[bits]])
        # Leaves are not in symbol order, so store the offset from each leaf to its sorted position.
        starts = self._in_leaves(np.arange(alphabet), np.zeros(alphabet, np.int64))
        self._to_sorted = (
            sizes_to_offsets(np.bincount(values, minlength=alphabet))[:-1] - starts
        ).astype(np.int32)

    @property
    def nbytes(self) -> int:
        """Memory usage of the tree in bytes."""
        return self._to_sorted.nbytes + sum(
            words.nbytes + ranks.nbytes for _, words, ranks, _ in self._levels
        )

    def sorted_range(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Map each symbol's occurrences in ``[bounds[0], bounds[1])`` to their range in the sorted sequence."""
        return self._in_leaves(symbols, bounds) + self._to_sorted[symbols]

    def smallest(self, bounds: np.ndarray) -> np.ndarray:
        """Return the minimum value in each range ``[bounds[0], bounds[1])``. Ranges must be non-empty."""
        nodes = np.zeros(bounds.shape[1], np.int64)
        for _, words, word_ranks, num_zeros in self._levels:
            ones = _rank(words, word_ranks, bounds)
            zeros = bounds - ones
            only_ones = zeros[0] == zeros[1]
            nodes = 2 * nodes + only_ones
            bounds = np.where(only_ones, num_zeros + ones, zeros)
        return nodes

    def _in_leaves(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        for shift, words, word_ranks, num_zeros in self._levels:
            ones = _rank(words, word_ranks, bounds)
            bounds = np.where(symbols >> shift & 1, num_zeros + ones, bounds - ones)
        return bounds


def _rank(
    words: np.ndarray, word_ranks: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    word_idx = positions >> 6
    return word_ranks[word_idx] + np.bitwise_count(
        words[word_idx] & _LOW_BIT_MASKS[positions & 63]
    )


class FMIndex:
    """An FM-index over a collection of passages.

    Passage ``i`` is ``symbols[offsets[i]:offsets[i + 1]]`` and belongs to ``owners[i]``. Symbols must be less than
    ``alphabet``.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        offsets: np.ndarray,
        owners: np.ndarray,
        alphabet: int,
    ) -> None:
        text = np.insert(symbols.astype(np.int64) + 1, offsets[1:], 0)
        suffix_array, lcp = _build_suffix_and_lcp_arrays(text)
        self._common = lcp.astype(np.min_scalar_type(-int(lcp.max()) - 2))
        self._to_left = _previous_smaller_distances(lcp)
        self._to_right = _previous_smaller_distances(lcp[::-1])[::-1]
        self._transform = WaveletTree(text[suffix_array - 1], alphabet + 1)
        self._owner_ids, owner_ranks = np.unique(owners, return_inverse=True)
        self._owners = WaveletTree(
            np.repeat(owner_ranks, np.diff(offsets) + 1)[suffix_array],
            len(self._owner_ids),
        )

    @property
    def nbytes(self) -> int:
        """Memory usage of the index in bytes."""
        return sum(part.nbytes for part in vars(self).values())

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, query_owners: np.ndarray
    ) -> np.ndarray:
        """Return, for each query position, the length of the longest match that starts there and has an earlier owner.

        Runs a backward search over each passage, tracking the suffix array interval of the current match. If the next
        symbol leaves no suffix with an owner id below the query's, the match is shortened to the parent LCP interval
        and the symbol is retried, so a passage takes at most two steps per symbol.
        """
        statistics = np.zeros(len(symbols), np.int32)
        starts, pos = offsets[:-1], offsets[1:] - 1
        owner_limits = np.searchsorted(self._owner_ids, query_owners)
        bounds = np.tile([[0], [len(self._common) - 1]], len(query_owners))
        lengths = np.zeros(len(query_owners), np.int32)
        while (active := pos >= starts).any():
            if not active.all():
                starts, pos, owner_limits, lengths = (
                    array[active] for array in (starts, pos, owner_limits, lengths)
                )
                bounds = bounds[:, active]
            extended = self._transform.sorted_range(
                symbols[pos].astype(np.int64) + 1, bounds
            )
            matched = extended[0] < extended[1]
            matched[matched] = (
                self._owners.smallest(extended[:, matched]) < owner_limits[matched]
            )
            statistics[pos[matched]] = lengths[matched] + 1
            pos = pos - (matched | (lengths == 0))

            lcp_idx = np.where(
                self._common[bounds[0]] >= self._common[bounds[1]], bounds[0], bounds[1]
            )
            lengths = np.where(
                matched, lengths + 1, np.maximum(self._common[lcp_idx], 0)
            )
            bounds = np.where(
                matched,
                extended,
                [lcp_idx - self._to_left[lcp_idx], lcp_idx + self._to_right[lcp_idx]],
            )
            bounds[:, lengths == 0] = [[0], [len(self._common) - 1]]
        return statistics


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and the LCP array, padded with -1 at both ends.

    Each zero is treated as a unique separator, so matches never cross passage boundaries and the longest passage
    bounds the number of doubling rounds.
    """
    size = len(text)
    keys = np.where(text == 0, np.arange(size) - size, text)
    rank_tables = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = np.cumsum(key_change_mask(keys[suffix_array])) - 1
        if ranks[suffix_array[-1]] == size - 1:
            break
        keys = ranks.astype(np.int64) * size + np.roll(ranks, -(1 << len(rank_tables)))
        rank_tables.append(ranks)
    lcp = np.zeros(size - 1, np.int32)
    for level, ranks in reversed(list(enumerate(rank_tables))):
        lcp[ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]] += (
            1 << level
        )
    return suffix_array, np.pad(lcp, 1, constant_values=-1)


def _previous_smaller_distances(values: np.ndarray) -> np.ndarray:
    """Return each positive value's distance to the previous smaller value. The first value must be the minimum."""
    previous = np.maximum(np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.arange(1, len(values) - 1)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    distances = (np.arange(len(values)) - previous) * (values > 0)
    return distances.astype(np.min_scalar_type(distances.max()))
