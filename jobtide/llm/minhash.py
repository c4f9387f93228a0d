"""MinHash signatures of sets, and LSH banding to hash similar signatures into the same buckets."""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

from jobtide.llm.ragged import Ragged
from jobtide.llm.words import mix64

PROBES_PER_STEP = 2**16


@dataclass(frozen=True)
class LshBanding:
    """LSH parameters. Two signatures collide if they match on all `rows` values of any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, miss: float, hashes: int) -> Self:
        """Return the most selective banding within `hashes` values that meets the recall target.

        `miss` is the maximum false negative rate for two sets with Jaccard similarity
        `threshold`. The rate falls quickly above the threshold.
        """
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {threshold}"
            )
        for rows in range(hashes, 0, -1):
            for bands in range(1, hashes // rows + 1):
                if cls(bands, rows).miss(threshold) <= miss:
                    return cls(bands, rows)
        raise ValueError(f"{hashes} hashes are too few for a similarity of {threshold}")

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def miss(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity share no bucket."""
        return (1 - similarity**self.rows) ** self.bands

    def buckets(self, signatures: np.ndarray) -> Ragged:
        """Return one bucket key per band for each signature. Bands do not share buckets."""
        salted = mix64(
            signatures[:, : self.hashes] + _hash_constants(self.hashes, series=0)
        )
        bucket_keys = salted.reshape(-1, self.rows).sum(axis=1)
        return Ragged.of_sizes(bucket_keys, np.full(len(signatures), self.bands))


def permuted_signatures(sets: Ragged, hashes: int) -> np.ndarray:
    """Compute MinHash signatures from `hashes` permutations, keeping each minimum's upper 32 bits.

    The permutations are `a * x + b` modulo 2**64 with odd `a`, whose upper halves form the
    multiply-shift family of universal hash functions. An empty set's signature has all bits set.
    """
    min_hashes = np.full((hashes, len(sets)), np.iinfo(np.uint64).max)
    non_empty = sets.sizes > 0
    permuted = np.empty_like(sets.values)
    multipliers = _hash_constants(hashes, series=1) | 1
    increments = _hash_constants(hashes, series=2)
    for row, multiplier, increment in zip(
        min_hashes, multipliers, increments, strict=True
    ):
        np.multiply(sets.values, multiplier, out=permuted)
        permuted += increment
        row[non_empty] = np.minimum.reduceat(permuted, sets.starts)
    return (min_hashes.T >> 32).astype(np.uint32, order="C")


def one_permutation_signatures(sets: Ragged, hashes: int) -> np.ndarray:
    """Compute one-permutation MinHash signatures of sorted sets, using `hashes` equal-width bins.

    Each bin holds its minimum. Empty bins are filled by optimal densification (Shrivastava, 2017):
    each probes other bins in an order that depends only on its index, and copies the first that
    was originally non-empty. An empty set's signature is all zeros.
    """
    bins = sets.holding(_scaled(sets.values, hashes))
    is_bin_min = bins.changes()
    flat_indices = (sets.rows * hashes + bins.values)[is_bin_min]
    signatures = np.zeros(len(sets) * hashes, np.uint64)
    occupied = np.zeros(len(signatures), bool)
    signatures[flat_indices], occupied[flat_indices] = sets.values[is_bin_min], True

    empty_bins = np.flatnonzero(~occupied & np.repeat(sets.sizes > 0, hashes))
    probe_offset = 0
    seeds = _hash_constants(hashes, series=3)
    while len(empty_bins):
        # Very small sets need many probes per bin, so batch the probes when few bins remain.
        n_probes = min(hashes, math.ceil(PROBES_PER_STEP / len(empty_bins)))
        attempts = np.arange(probe_offset, probe_offset + n_probes, dtype=np.uint64)
        bin_deltas = (
            _scaled(mix64(seeds[:, None] + attempts), hashes)
            - np.arange(hashes)[:, None]
        )
        probed_bins = empty_bins[:, None] + bin_deltas[empty_bins % hashes]
        source_bins = probed_bins[
            np.arange(len(empty_bins)), occupied[probed_bins].argmax(axis=1)
        ]
        signatures[empty_bins] = signatures[source_bins]
        empty_bins = empty_bins[~occupied[source_bins]]
        probe_offset = probe_offset + n_probes
    return signatures.reshape(len(sets), hashes)


def _hash_constants(count: int, series: int) -> np.ndarray:
    """Return fixed pseudorandom constants so signatures are comparable across runs and machines."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) + np.uint64(series << 32))


def _scaled(hashes: np.ndarray, n_bins: int) -> np.ndarray:
    return (((hashes >> 32) * np.uint64(n_bins)) >> 32).astype(np.int64)
