"""Vectorized 64-bit hashing of words, n-grams and shingles over batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from jobtide.llm.ragged import Ragged

SHINGLE_WORDS = 5

# Multipliers from the SplitMix64 finalizer.
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Sentinel hashes. A real word is never empty and never contains a space.
EMPTY_WORD_HASH = np.uint64(xxh3_64_intdigest(b""))
TEXT_START_HASH = np.uint64(xxh3_64_intdigest(b"text start"))
TEXT_END_HASH = np.uint64(xxh3_64_intdigest(b"text end"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a fixed pseudorandom permutation of the 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes. Nulls are treated as empty."""
    return (
        texts.fill_null("")
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def hash_lists(lists: pa.ListArray) -> Ragged:
    """Return the hash of every string in the lists, hashing each distinct string only once."""
    strings = pc.dictionary_encode(lists.flatten())
    hashes = np.fromiter(
        map(xxh3_64_intdigest, as_bytes(strings.dictionary)), np.uint64
    )
    return Ragged.of_sizes(
        hashes[strings.indices.to_numpy()], lists.value_lengths().to_numpy()
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Split on ASCII whitespace and hash each ASCII-lowercased word. Nulls produce no words."""
    words = hash_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(""))))
    return words.where(words.values != EMPTY_WORD_HASH)


def lines_of(texts: pa.Array) -> pa.ListArray:
    """Split each text on line feeds. A null becomes a single empty line."""
    return pc.split_pattern(texts.fill_null(""), "\n")


def padded_ngrams(words: Ragged, n: int) -> Ragged:
    """Hash the n-gram ending at each word, left-padding each text with start markers."""
    if n == 1:
        return words
    # An even-length n-gram is built from two halves, so the recursion takes O(log n) steps.
    step = 1 if n % 2 else n // 2
    partial_hashes = padded_ngrams(words, n - step).values
    prefixes = np.roll(partial_hashes, step)
    prefixes[
        Ragged.of_ranges(words.offsets[:-1], np.minimum(words.sizes, step)).values
    ] = TEXT_START_HASH
    return words.holding(
        mix64(prefixes) + mix64(~(words.values if n % 2 else partial_hashes))
    )


def ngrams(words: Ragged, n: int) -> Ragged:
    """Return each text's n-gram hashes in order. Texts with fewer than `n` words produce none."""
    return padded_ngrams(words, n).where(words.positions >= n - 1)


def shingle_sets(words: Ragged, n: int = SHINGLE_WORDS) -> Ragged:
    """Return sorted, distinct `n`-word shingle hashes. A shorter, non-empty text is one shingle."""
    first_shingle_end = np.repeat(np.minimum(words.sizes, n) - 1, words.sizes)
    return (
        padded_ngrams(words, n).where(words.positions >= first_shingle_end).distinct()
    )


def sliding_argmin(hashes: Ragged, window_size: int) -> Ragged:
    """Return the index into `hashes.values` of the rightmost minimum in each sliding window."""
    minima = hashes.values
    indices = np.arange(len(hashes.values))
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        indices = np.where(
            minima[step:] <= minima[:-step], indices[step:], indices[:-step]
        )
        minima = np.minimum(minima[step:], minima[:-step])
        span = span + step
    windows = Ragged.of_ranges(
        hashes.offsets[:-1], np.maximum(hashes.sizes - window_size + 1, 0)
    )
    return windows.holding(indices[windows.values])
