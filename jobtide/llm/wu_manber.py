"""Wu-Manber (1994) multi-pattern string matching, vectorized across many cursors."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from jobtide.llm.words import MIX_MULTIPLIERS

MAX_BLOCK_BYTES = 8
MAX_HEAD_BYTES = 64
# Shift table slots per pattern block. Keeps the table sparse, so most slots allow a long shift.
SLOTS_PER_BLOCK = 8
MAX_SLOT_BITS = 26
# Number of consecutive byte positions scanned by each cursor.
LANE_BYTES = 256


class WuManber:
    """Finds all occurrences of a set of byte patterns. Fastest when the shortest pattern is long.

    The search hashes the last block of a window sized to the shortest pattern. The shift table
    gives how far the window can advance before that block could be part of any pattern's prefix. On
    a zero shift, the hashes of the last and first blocks select a bucket of candidates. Patterns of
    equal length are sorted for binary search, so even many with a shared prefix need few comparisons.
    """

    def __init__(self, patterns: Sequence[bytes]):
        patterns = sorted(patterns)
        self._head = min(MAX_HEAD_BYTES, *map(len, patterns))
        self._block = min(MAX_BLOCK_BYTES, (self._head + 1) // 2)
        self._last = self._head - self._block
        target_slots = SLOTS_PER_BLOCK * len(patterns) * (self._last + 1)
        self._slot_bits = min(MAX_SLOT_BITS, target_slots.bit_length())

        prefixes = _sliding_uint64_view(
            b"".join(pattern[: self._head] for pattern in patterns)
        )
        starts = np.arange(len(patterns)) * self._head
        self._shifts = np.full(2**self._slot_bits, self._last + 1, np.uint8)
        for offset in range(self._last + 1):
            self._shifts[self._hash(prefixes[starts + offset], self._slot_bits)] = (
                self._last - offset
            )

        keys = np.stack(
            [np.fromiter(map(len, patterns), np.uint64), self._bucket(prefixes, starts)]
        )
        order = np.lexsort(keys)
        # A run is a contiguous group of patterns with the same bucket and length.
        run_starts = np.flatnonzero(
            np.append(True, np.diff(keys[:, order]).any(axis=0))
        )
        self._buckets = keys[1, order[run_starts]]
        self._run_bounds = np.append(run_starts, len(patterns))
        self._patterns = [patterns[index] for index in order]

    def find(self, text: bytes) -> Iterator[tuple[int, bytes]]:
        """Yield (position, pattern) for every match, including overlaps, in no particular order."""
        blocks = _sliding_uint64_view(text)
        candidates = self._stops(blocks, len(text) - self._head + 1)
        buckets = self._bucket(blocks, candidates)
        left, right = (
            np.searchsorted(self._buckets, buckets, side) for side in ("left", "right")
        )
        for position, low, high in np.stack([candidates, left, right], axis=1)[
            left < right
        ].tolist():
            for start, stop in pairwise(self._run_bounds[low : high + 1].tolist()):
                substring = text[position : position + len(self._patterns[start])]
                if (
                    substring
                    == self._patterns[
                        bisect_left(self._patterns, substring, start, stop - 1)
                    ]
                ):
                    yield position, substring

    def _stops(self, blocks: np.ndarray, num_positions: int) -> np.ndarray:
        """Return the candidate match positions that the shift table does not rule out."""
        cursors = np.arange(0, num_positions, LANE_BYTES)
        ends = np.minimum(cursors + LANE_BYTES, num_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[
                self._hash(blocks[cursors + self._last], self._slot_bits)
            ]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, ends = cursors[cursors < ends], ends[cursors < ends]
        return np.concatenate(candidates)

    def _bucket(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._hash(blocks[starts + self._last], 32) << 32 | self._hash(
            blocks[starts], 32
        )

    def _hash(self, blocks: np.ndarray, bits: int) -> np.ndarray:
        return ((blocks & np.uint64(256**self._block - 1)) * MIX_MULTIPLIERS[0]) >> (
            64 - bits
        )


def _sliding_uint64_view(text: bytes) -> np.ndarray:
    """Return an overlapping strided view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(text), "<u8", text + bytes(8), strides=(1,))
