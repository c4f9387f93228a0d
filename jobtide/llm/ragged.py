"""Ragged arrays backed by a flat NumPy array, and binary compression of integer arrays."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def of_ranges(cls, starts: np.ndarray, sizes: np.ndarray) -> Self:
        """Build a ragged array whose row i is `range(starts[i], starts[i] + sizes[i])`."""
        shift = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return cls.of_sizes(np.arange(len(shift)) + shift, sizes)

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> Self:
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offsets of the non-empty rows."""
        return self.offsets[:-1][self.sizes > 0]

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `weights`, which has one entry per value."""
        totals = np.zeros(len(self), np.result_type(weights, np.int64))
        totals[self.sizes > 0] = np.add.reduceat(
            weights, self.starts, dtype=totals.dtype
        )
        return totals

    def changes(self) -> np.ndarray:
        """Return a mask of the values that start a row or differ from the previous value."""
        changed = self.values != np.roll(self.values, 1)
        changed[self.starts] = True
        return changed

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.holding(self.values.copy())
        for row in sorted_rows:
            row.sort()
        return sorted_rows.where(sorted_rows.changes())

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array. Spark has no unsigned types, so hashes become signed."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.astype(np.int64)
        )


def compress_integers(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress 64-bit integers, so that leading zeros take almost no space."""
    byte_planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), level=1)


def decompress_integers(compressed: bytes) -> np.ndarray:
    """Decode the output of `compress_integers` as unsigned 64-bit integers."""
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        8, -1
    )
    return np.stack(byte_planes, axis=1).view("<u8").ravel()
