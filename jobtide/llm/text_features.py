"""Text quality features that separate prose from junk in any space-delimited language."""

import string

import numpy as np
import pyarrow as pa

from jobtide.llm.ragged import Ragged
from jobtide.llm.words import as_bytes, hash_lists, lines_of, ngrams, hash_words

# Byte classes. Each yields one feature: the fraction of the text's bytes in that class.
BYTE_KINDS = {
    "upper_case": string.ascii_uppercase.encode(),
    "letters": string.ascii_letters.encode() + bytes(range(128, 256)),
    "digits": string.digits.encode(),
    "sentence_marks": b".?",
    "exclamation_marks": b"!",
    "pauses": b",;:",
    "dividers": b"|/\\_=-",
    "symbols": b"#$%&*+@^~`<>[]{}",
}
MEASURES = [
    "words",
    "word_length",
    "line_length",
    "stuttered_words",
    "repeated_words",
    "repeated_trigrams",
    "repeated_lines",
]
FEATURES = [*BYTE_KINDS, *MEASURES]

_BYTE_KIND_LOOKUP = np.array(
    [[code in kind for kind in BYTE_KINDS.values()] for code in range(256)]
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of finite `FEATURES` per untruncated text. Nulls are treated as empty."""
    encoded = as_bytes(texts)
    byte_counts = np.zeros((len(encoded), 256))
    for row, text in zip(byte_counts, encoded, strict=True):
        row[:] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    total_bytes = byte_counts.sum(axis=1)
    words = hash_words(texts)
    lines = hash_lists(lines_of(texts))
    measures = {
        "words": words.sizes,
        "word_length": _safe_divide(total_bytes, words.sizes),
        "line_length": _safe_divide(words.sizes, lines.sizes),
        "stuttered_words": _safe_divide(words.sums(~words.changes()), words.sizes),
        "repeated_words": _duplicate_ratio(words),
        "repeated_trigrams": _duplicate_ratio(ngrams(words, 3)),
        "repeated_lines": _duplicate_ratio(lines),
    }
    byte_ratios = _safe_divide(byte_counts @ _BYTE_KIND_LOOKUP, total_bytes[:, None])
    return np.column_stack([byte_ratios, *(measures[name] for name in MEASURES)])


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _duplicate_ratio(items: Ragged) -> np.ndarray:
    return _safe_divide(items.sizes - items.distinct().sizes, items.sizes)
