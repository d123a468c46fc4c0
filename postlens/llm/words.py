"""Vectorized word splitting and hashing over flat arrays. A word is a run of bytes other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from postlens.llm.batches import sizes_to_offsets

# The multiplier must be odd to be invertible modulo 2^64.
_HASH_BASE = 0x9E3779B97F4A7C15


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and each text's offset into them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(low)) & (data <= ord(high))


def ascii_lower(data: np.ndarray) -> np.ndarray:
    """Lowercase ASCII letters, leaving other bytes unchanged."""
    return data | (between(data, "A", "Z").view(np.uint8) << 5)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as flat arrays.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``offsets[t]:offsets[t + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on whitespace."""
        data, text_offsets = text_bytes(texts)
        return cls.marked(
            data, text_offsets, (data != ord(" ")) & ~between(data, "\t", "\r")
        )

    @classmethod
    def marked(
        cls, data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
    ) -> "Words":
        """Build words from runs of bytes selected by ``word_mask``, splitting runs at ``text_offsets``."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(
            data,
            text_offsets,
            word_mask,
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return all words in order as an Arrow binary array."""
        return byte_strings(
            self.data[self.inside], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, hashing each distinct word only once."""
        encoded = self.strings().dictionary_encode()
        unique = encoded.dictionary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique), np.uint64, len(unique)
        )[encoded.indices.to_numpy()]


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. Running time is independent of the window width."""
    count = max(len(hashes) - width + 1, 0)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    return (prefix_sums[width : width + count] - prefix_sums[:count]) * _powers(
        pow(_HASH_BASE, -1, 2**64), count
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
