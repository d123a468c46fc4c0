"""Bin-packing planner that applies linear grouping to a length histogram (Fernandez de la Vega and Lueker, 1981).

Sequences with the same layout are run-length encoded, so runtime and plan size depend on capacity, not corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Relative optimality gap at which the LP relaxation is considered solved.
_TOLERANCE = 1e-4
_MAX_PRICING_ROUNDS = 200
# Thresholds to try, as fractions of the capacity. Pieces at or below the threshold are classified as small.
_SMALL_PIECE_FRACTIONS = (1 / 3, 1 / 4, 1 / 8)


class Placement(NamedTuple):
    """Maps pieces of one length, ranked in ``[first_rank, stop_rank)``, to adjacent slots in consecutive sequences."""

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _Run(NamedTuple):
    room: int
    first: int
    count: int


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int
) -> list[Placement]:
    """Compute placements for all pieces from a histogram of their lengths.

    Large pieces are sorted by descending length, split into ``groups`` equal-count groups, and rounded up to their
    group's maximum. A linear program selects configurations of these rounded sizes. The slots are then filled with
    actual pieces, and small and leftover pieces are packed into the remaining space by best fit. If more than 0.1% of
    the space is wasted, packing is retried with a lower small-piece threshold, and the best attempt is returned.
    The LP is limited to 200 pricing rounds. Hitting the limit may use extra sequences, but every piece is still placed.
    """
    total_length = sum(length * count for length, count in histogram.items())
    attempts = []
    for small_fraction in _SMALL_PIECE_FRACTIONS:
        attempts.append(
            _pack_with_linear_grouping(histogram, capacity, small_fraction, groups)
        )
        if (attempts[-1].sequences - 1) * capacity < 1.001 * total_length:
            break
    return min(attempts, key=lambda packing: packing.sequences).placements


def _pack_with_linear_grouping(
    histogram: Mapping[int, int], capacity: int, small_fraction: float, groups: int
) -> "_Packing":
    packing = _Packing(capacity)
    large_counts = {
        length: count
        for length, count in histogram.items()
        if small_fraction * capacity < length < capacity
    }
    size_classes = build_size_classes(large_counts, groups)
    if size_classes:
        sizes = np.array(list(size_classes))
        remaining = np.array(
            [sum(count for _, count in members) for members in size_classes.values()]
        )
        for config, amount in zip(*solve_configuration_lp(sizes, remaining, capacity)):
            count = min(
                int(amount + 1e-6),
                int((remaining[config > 0] // config[config > 0]).min()),
            )
            remaining -= count * config
            runs = [packing.open(count)] if count else []
            for size in np.repeat(sizes, config):
                runs = [
                    subrun
                    for run in runs
                    for subrun in packing.substitute(run, size_classes[size])
                ]
            packing.keep(*runs)
    for length in sorted(histogram, reverse=True):
        packing.best_fit(length, histogram[length] - packing.placed[length])
    return packing


def build_size_classes(histogram: Mapping[int, int], groups: int) -> dict[int, deque]:
    """Map each rounded size to its original ``(length, count)`` pairs, in descending order of length."""
    group_size = -(-sum(histogram.values()) // groups)
    size_classes, free_slots = {}, 0
    for length, count in sorted(histogram.items(), reverse=True):
        num_merged = min(count, free_slots)
        if num_merged:
            next(reversed(size_classes.values())).append((length, num_merged))
        if count > num_merged:
            size_classes[length] = deque([(length, count - num_merged)])
        free_slots = (free_slots - count) % group_size
    return size_classes


def solve_configuration_lp(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return configurations (rows of counts per size) and the amount of each that minimises the sequence count.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961). Every iterate satisfies the demand.
    """
    basis = np.diag(capacity // sizes)
    basis_inv = np.diag(1 / np.diag(basis))
    amounts = basis_inv @ demand
    duals = basis_inv.sum(axis=0)
    for _ in range(_MAX_PRICING_ROUNDS):
        configs = _solve_pricing_knapsack(sizes, duals, capacity)
        if (configs @ duals).max() <= 1 + _TOLERANCE or amounts.sum() <= (
            1 + _TOLERANCE
        ) * (sizes @ demand) / capacity:
            break
        for _ in sizes:
            gains = configs @ duals - 1
            if gains.max() <= _TOLERANCE:
                break
            entering = configs[gains.argmax()]
            direction = basis_inv[:, entering > 0] @ entering[entering > 0]
            leaving = np.where(
                direction > 1e-7, amounts / np.maximum(direction, 1e-7), np.inf
            ).argmin()
            pivot_row = basis_inv[leaving] / direction[leaving]
            step = amounts[leaving] / direction[leaving]
            basis_inv -= np.outer(direction, pivot_row)
            amounts = np.maximum(amounts - step * direction, 0)
            duals = duals - gains.max() * pivot_row
            basis[leaving], basis_inv[leaving], amounts[leaving] = (
                entering,
                pivot_row,
                step,
            )
    return basis, amounts


def _solve_pricing_knapsack(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using one shared unbounded knapsack table."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    step = sizes.min()
    for start in range(step, capacity + 1, step):
        capacities = np.arange(start, min(start + step, capacity + 1))
        remainders = capacities[:, None] - sizes
        candidates = np.where(
            remainders >= 0, best_value[np.maximum(remainders, 0)] + duals, 0
        )
        best_value[capacities] = candidates.max(axis=1, initial=0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidates.argmax(axis=1), -1
        )
    configs = np.eye(len(sizes))
    capacities = capacity - sizes
    while (can_extend := last_item[capacities] >= 0).any():
        items = last_item[capacities[can_extend]]
        configs[can_extend, items] += 1
        capacities[can_extend] -= sizes[items]
    return configs


class _Packing:
    def __init__(self, capacity: int) -> None:
        self.placements: list[Placement] = []
        self.placed = Counter()
        self._capacity = capacity
        self.sequences = 0
        self._by_room: list[_Run] = []

    def open(self, count: int) -> _Run:
        self.sequences += count
        return _Run(self._capacity, self.sequences - count, count)

    def keep(self, *runs: _Run) -> None:
        for run in runs:
            if run.room and run.count:
                insort(self._by_room, run)

    def substitute(self, run: _Run, members: deque) -> Iterator[_Run]:
        """Assign the next piece of a size class to each sequence in a run, splitting the run where lengths differ."""
        while run.count:
            length, available = members.popleft()
            if available > run.count:
                members.appendleft((length, available - run.count))
            filled, run = self._fill(run, min(available, run.count), length, 1)
            yield filled

    def best_fit(self, length: int, num_pieces: int) -> None:
        """Place each piece in the tightest-fitting sequence, which remains the best fit until no more pieces fit."""
        while num_pieces:
            run_idx = bisect_left(self._by_room, (length,))
            fits = run_idx < len(self._by_room)
            per_seq = min(
                (self._by_room[run_idx].room if fits else self._capacity) // length,
                num_pieces,
            )
            run = (
                self._by_room.pop(run_idx) if fits else self.open(num_pieces // per_seq)
            )
            count = min(run.count, num_pieces // per_seq)
            self.keep(*self._fill(run, count, length, per_seq))
            num_pieces -= count * per_seq

    def _fill(
        self, run: _Run, count: int, length: int, per_seq: int
    ) -> tuple[_Run, _Run]:
        rank = self.placed[length]
        self.placed[length] += count * per_seq
        self.placements.append(
            Placement(
                length,
                rank,
                rank + count * per_seq,
                run.first,
                per_seq,
                self._capacity - run.room,
            )
        )
        return _Run(run.room - per_seq * length, run.first, count), _Run(
            run.room, run.first + count, run.count - count
        )
