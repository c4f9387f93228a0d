"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

A plan is a list of patterns, each with the number of sequences that use it. Its size and cost
depend on the sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMPLEMENT_PIECES = 3

# A gap can often be filled in many ways. Each heuristic ranks the candidate lengths to try first:
# by most remaining tokens, by longest, or by closest to the target (an even split of the gap).
PackingHeuristic = Callable[[np.ndarray, np.ndarray, float], np.ndarray]
PACKING_HEURISTICS: tuple[PackingHeuristic, ...] = (
    lambda lengths, counts, target_length: -counts * lengths,
    lambda lengths, counts, target_length: -lengths,
    lambda lengths, counts, target_length: np.abs(lengths - target_length),
)


class PackingPattern(NamedTuple):
    """A multiset of piece `lengths` and the number of `sequences` packed that way."""

    lengths: Counter[int]
    sequences: int


class _SumIndex:
    """Subset-sum index over the remaining pieces, for subsets of up to three pieces."""

    def __init__(
        self, counts: Mapping[int, int], capacity: int, heuristic: PackingHeuristic
    ):
        self._preference = heuristic
        self.counts = np.zeros(capacity + 1, np.int64)
        # `_ways[k, s]` counts the k-piece subsets with sum s, using up to three pieces per length.
        self._ways = np.zeros((MAX_COMPLEMENT_PIECES + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        """Add `count` pieces of this length, or remove them if `count` is negative."""
        before = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        self.counts[length] += count
        after = min(self.counts[length], MAX_COMPLEMENT_PIECES)
        for _ in range(after - before):
            for n_pieces in range(MAX_COMPLEMENT_PIECES, 0, -1):
                self._ways[n_pieces, length:] += self._ways[n_pieces - 1, :-length]
        for _ in range(before - after):
            for n_pieces in range(1, MAX_COMPLEMENT_PIECES + 1):
                self._ways[n_pieces, length:] -= self._ways[n_pieces - 1, :-length]

    def longest(self, gap: int) -> int:
        """Return the longest remaining length that fits in `gap`, or 0 if none fits."""
        return int(np.flatnonzero(self.counts[: gap + 1]).max(initial=0))

    def take_all(self, lengths: Counter[int]) -> PackingPattern:
        """Remove this combination as many times as possible and return the resulting pattern."""
        n_sequences = int(
            min(self.counts[length] // copies for length, copies in lengths.items())
        )
        for length, copies in lengths.items():
            self.add(length, -copies * n_sequences)
        return PackingPattern(lengths, n_sequences)

    def take_complement(self, gap: int) -> list[int] | None:
        """Remove and return the fewest pieces that fill `gap` exactly, or None if impossible."""
        feasible_sizes = np.flatnonzero(self._ways[:, gap])
        return self._take(gap, int(feasible_sizes[0])) if len(feasible_sizes) else None

    def _take(self, gap: int, n_pieces: int) -> list[int]:
        if not n_pieces:
            return []
        lengths = np.flatnonzero(self.counts[: gap + 1])
        lengths = lengths[self._ways[n_pieces - 1, gap - lengths] > 0]
        ranks = self._preference(lengths, self.counts[lengths], gap / n_pieces)
        for length in lengths[np.argsort(ranks, kind="stable")].tolist():
            self.add(length, -1)
            if self._ways[n_pieces - 1, gap - length]:
                return [length, *self._take(gap - length, n_pieces - 1)]
            self.add(length, 1)
        raise AssertionError("the index lists a sum that its pieces do not make")


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that pack `counts[length]` pieces of each length from 1 to `capacity`.

    Pairs that fill a sequence exactly are packed first, which never rules out an optimal plan.
    Then each sequence starts with the longest remaining piece and is completed by up to three
    others that fill the gap exactly. Each pattern is repeated until its pieces run out. Pieces with
    no exact complement are deferred, along with the longest pieces that fit with them, and packed
    by best-fit decreasing at the end.

    One plan is built per entry in `PACKING_HEURISTICS`, and the one with the fewest sequences is
    returned.
    """
    plans = [
        _plan_with_heuristic(counts, capacity, heuristic)
        for heuristic in PACKING_HEURISTICS
    ]
    return min(plans, key=lambda plan: sum(pattern.sequences for pattern in plan))


def _plan_with_heuristic(
    counts: Mapping[int, int], capacity: int, heuristic: PackingHeuristic
) -> list[PackingPattern]:
    index = _SumIndex(counts, capacity, heuristic)
    residuals = Counter()
    pairs = (
        Counter([length, capacity - length]) for length in range(1, capacity // 2 + 1)
    )
    patterns = [pattern for pattern in map(index.take_all, pairs) if pattern.sequences]
    while index.longest(capacity):
        lengths, is_exact_fit = _next_combination(index, capacity)
        pattern = index.take_all(lengths)
        if is_exact_fit:
            patterns.append(pattern)
        else:
            residuals.update(
                {length: n * pattern.sequences for length, n in lengths.items()}
            )
    return patterns + best_fit_decreasing(residuals, capacity)


def _next_combination(index: _SumIndex, capacity: int) -> tuple[Counter[int], bool]:
    """Greedily select the longest piece that fits until the gap has an exact complement.

    Returns the selected lengths and whether they fill the sequence exactly.
    """
    selected = Counter()
    gap = capacity
    complement = None
    while complement is None and (length := index.longest(gap)):
        copies = int(
            min(index.counts[length], max(1, gap // length - MAX_COMPLEMENT_PIECES))
        )
        index.add(length, -copies)
        selected[length] += copies
        gap -= length * copies
        complement = index.take_complement(gap)
    selected.update(complement or [])
    for length, copies in selected.items():
        index.add(length, copies)
    return selected, complement is not None


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack each piece, longest first, into the fullest sequence that has room for it.

    Sequences with identical contents are processed as a group.
    """

    def remaining_capacity(pattern: PackingPattern) -> int:
        return capacity - sum(
            length * copies for length, copies in pattern.lengths.items()
        )

    sorted_patterns = [PackingPattern(Counter(), sum(counts.values()))]
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            best_fit = sorted_patterns.pop(
                bisect_left(sorted_patterns, length, key=remaining_capacity)
            )
            copies = min(remaining_capacity(best_fit) // length, n_remaining)
            n_sequences = min(best_fit.sequences, n_remaining // copies)
            n_remaining -= copies * n_sequences
            insort(
                sorted_patterns,
                PackingPattern(
                    best_fit.lengths + Counter({length: copies}), n_sequences
                ),
                key=remaining_capacity,
            )
            if n_sequences < best_fit.sequences:
                insort(
                    sorted_patterns,
                    PackingPattern(best_fit.lengths, best_fit.sequences - n_sequences),
                    key=remaining_capacity,
                )
    return [pattern for pattern in sorted_patterns if pattern.lengths]
