"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time."""

from collections.abc import Iterator

import numpy as np

from postlens.llm.batches import concat_ranges

BITS = 64

# Fingerprint-to-block comparisons per batch, small enough to fit in the CPU cache.
_COMPARISONS_PER_BATCH = 16_384
_PRUNE_INTERVAL_PLANES = 8
_LOW_LANE_MASKS = np.array([2**count - 1 for count in range(BITS + 1)], np.uint64)


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each 64-bit integer into a row of bits, least significant first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack rows of bits, least significant first, into rows of 64-bit integers."""
    return np.ascontiguousarray(np.packbits(bits, axis=1, bitorder="little")).view(
        "<u8"
    )


def bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose into bit planes, where lane ``l`` of ``planes[b, k]`` is bit ``b`` of fingerprint ``64 k + l``."""
    return pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    )


def find_hamming_pairs(
    fingerprints: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all index pairs ``i < j < stops[i]`` whose fingerprints differ in at most ``radius`` bits."""
    planes = bit_planes(fingerprints)
    probes = np.flatnonzero(stops > np.arange(len(fingerprints)) + 1)
    first_blocks = (probes + 1) // BITS
    block_counts = (stops[probes] - 1) // BITS - first_blocks + 1
    probes = np.repeat(probes, block_counts)
    blocks = concat_ranges(first_blocks, block_counts)
    for start in range(0, len(probes), _COMPARISONS_PER_BATCH):
        probe, block = (
            probes[start : start + _COMPARISONS_PER_BATCH],
            blocks[start : start + _COMPARISONS_PER_BATCH],
        )
        low, high = (
            np.clip(bound - block * BITS, 0, BITS)
            for bound in (probe + 1, stops[probe])
        )
        indices, lanes = _lanes_within_radius(
            planes,
            fingerprints[probe],
            block,
            _LOW_LANE_MASKS[high] & ~_LOW_LANE_MASKS[low],
            radius,
        )
        matches, lane = np.nonzero(unpack_bits(lanes))
        yield probe[indices[matches]], block[indices[matches]] * BITS + lane


def _lanes_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of comparisons with at least one lane within the radius, and their lane masks.

    Each lane counts differing bits in a bit-sliced binary counter. The counter is initialised to overflow as soon as
    the distance exceeds the radius, which clears the lane from the mask.
    """
    width = max(radius.bit_length(), 1)
    initial_count = 2**width - 1 - radius
    counter = [
        np.full(len(lanes), _LOW_LANE_MASKS[BITS * (initial_count >> pos & 1)])
        for pos in range(width)
    ]
    indices = np.arange(len(lanes))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[plane][blocks] ^ -(probes >> plane & 1) for plane in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest counter bit, and half adders propagate the carry.
        parity = diff_a ^ diff_b
        counter[0], carry = counter[0] ^ parity, (diff_a & diff_b) | (
            counter[0] & parity
        )
        for pos in range(1, width):
            counter[pos], carry = counter[pos] ^ carry, counter[pos] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _PRUNE_INTERVAL_PLANES == 0:
            active = np.flatnonzero(lanes)
            indices, probes, blocks, lanes, *counter = (
                array[active] for array in (indices, probes, blocks, lanes, *counter)
            )
            if not len(active):
                break
    return indices, lanes
