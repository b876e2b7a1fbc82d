"""Bin packing on a length histogram: exact fits first, then best-fit decreasing for the remainder.

A plan refers only to lengths and counts, not to individual pieces, so its size and cost depend on the
capacity rather than the corpus size.
"""

import bisect
from collections import Counter
from typing import NamedTuple

import numpy as np

# Maximum number of pieces combined to fill a gap exactly.
MAX_COMPLEMENT = 3


class Pattern(NamedTuple):
    """A sequence layout: ``pieces`` maps each length to its count, and ``sequences`` is how often it is used."""

    pieces: Counter
    sequences: int


class SubsetSumIndex:
    """A histogram of the lengths still to be packed, with an index of their reachable sums.

    ``_ways[k, s]`` is the number of ways to choose ``k`` available lengths that sum to ``s``. The table
    is indexed by the sum, so checking whether a gap can be filled takes one lookup.
    """

    def __init__(self, counts: np.ndarray):
        self.counts = counts.copy()
        self._ways = np.zeros((MAX_COMPLEMENT + 1, len(counts)), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(counts):
            for k in range(1, MAX_COMPLEMENT + 1):
                self._ways[k, length:] += self._ways[k - 1, :-length]

    def take(self, pieces: Counter) -> Pattern:
        """Remove ``pieces`` as many times as the counts allow and return the resulting pattern."""
        n_sequences = int(min(self.counts[length] // n for length, n in pieces.items()))
        for length, n in pieces.items():
            self.counts[length] -= n * n_sequences
            if self.counts[length] == 0:
                for k in range(MAX_COMPLEMENT, 0, -1):
                    self._ways[k, length:] -= self._ways[k - 1, :-length]
        return Pattern(pieces, n_sequences)

    def longest(self, limit: int, used: Counter) -> int | None:
        """Return the largest length up to ``limit`` still available after excluding ``used`` pieces, or None."""
        lengths = np.flatnonzero(self.counts[: max(limit, 0) + 1])[::-1]
        return next(
            (int(length) for length in lengths if self.counts[length] > used[length]),
            None,
        )

    def complement(self, gap: int, used: Counter) -> Counter | None:
        """Return ``used`` plus the fewest additional pieces that fill ``gap`` exactly, or None."""
        choices = (
            self._choose(k, gap, used, shortest=1) for k in range(MAX_COMPLEMENT + 1)
        )
        return next((choice for choice in choices if choice is not None), None)

    def _choose(
        self, k: int, total: int, used: Counter, shortest: int
    ) -> Counter | None:
        if self._ways[k, total] == 0:
            return None
        if k == 0:
            return used
        # Try similar lengths first, to save the short pieces for the last gaps.
        lengths = np.arange(total // k, shortest - 1, -1)
        for length in map(
            int,
            lengths[
                (self.counts[lengths] > 0) & (self._ways[k - 1, total - lengths] > 0)
            ],
        ):
            if self.counts[length] > used[length]:
                if choice := self._choose(
                    k - 1, total - length, used + Counter([length]), length
                ):
                    return choice
        return None


def plan_sequences(counts: np.ndarray) -> list[Pattern]:
    """Return patterns that pack all pieces. ``counts[n]`` pieces have length n; the last index is the capacity."""
    capacity = len(counts) - 1
    sum_index = SubsetSumIndex(counts)
    exact_patterns = []
    residual_counts = np.zeros_like(counts)
    while longest := sum_index.longest(capacity, Counter()):
        if pieces := _fill_exactly(sum_index, longest, capacity):
            exact_patterns.append(sum_index.take(pieces))
        else:
            residual_counts[longest] = sum_index.take(Counter([longest])).sequences
    # Exact fits can use up short pieces that would have fit beside long residual ones, so also try plain best fit.
    plans = (exact_patterns + best_fit(residual_counts), best_fit(counts))
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def best_fit(counts: np.ndarray) -> list[Pattern]:
    """Pack with best-fit decreasing, processing all sequences that share a pattern at once."""
    capacity = len(counts) - 1
    open_bins: list[tuple[int, Pattern]] = []

    def add_bins(gap: int, pieces: Counter, n_sequences: int) -> None:
        if n_sequences:
            bisect.insort(
                open_bins,
                (gap, Pattern(pieces, n_sequences)),
                key=lambda entry: entry[0],
            )

    for length in map(int, np.flatnonzero(counts)[::-1]):
        n_remaining = int(counts[length])
        while n_remaining:
            best_index = bisect.bisect_left(
                open_bins, length, key=lambda entry: entry[0]
            )
            gap, pattern = (
                open_bins.pop(best_index)
                if best_index < len(open_bins)
                else (capacity, Pattern(Counter(), n_remaining))
            )
            pieces_per_sequence = min(gap // length, n_remaining)
            n_filled = min(pattern.sequences, n_remaining // pieces_per_sequence)
            add_bins(
                gap - pieces_per_sequence * length,
                pattern.pieces + Counter({length: pieces_per_sequence}),
                n_filled,
            )
            if pattern.pieces:
                add_bins(gap, pattern.pieces, pattern.sequences - n_filled)
            n_remaining -= pieces_per_sequence * n_filled
    return [pattern for _, pattern in open_bins]


def _fill_exactly(
    sum_index: SubsetSumIndex, first_length: int, capacity: int
) -> Counter | None:
    """Start from ``first_length`` and add long pieces until the gap can be filled exactly. Return all pieces, or None."""
    pieces = Counter([first_length])
    gap = capacity - first_length
    shortest = int(np.flatnonzero(sum_index.counts)[0])
    while not (exact_fit := sum_index.complement(gap, pieces)):
        length = sum_index.longest(gap - shortest, pieces)
        if length is None:
            return None
        # A gap many times larger than the longest piece has no complement yet, so add several pieces at once.
        n = int(
            np.clip(
                gap // length - MAX_COMPLEMENT,
                1,
                sum_index.counts[length] - pieces[length],
            )
        )
        pieces[length] += n
        gap -= n * length
    return exact_fit
