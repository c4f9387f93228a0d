"""Benchmark decontamination: find documents that overlap a benchmark to prevent test set leakage."""

import math
import string
from bisect import bisect_right
from collections import defaultdict
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    flatten,
    length,
    lit,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from jobtide.llm.batches import Columns, passthrough_columns, map_texts
from jobtide.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    row_key,
    settle,
    drop_rows_by_key,
)
from jobtide.llm.words import as_bytes
from jobtide.llm.wu_manber import WuManber

WINDOW_WORDS = 10
BLOCK_BYTES = 16 * 2**20

# Lowercase A-Z and replace every non-alphanumeric ASCII character with a space.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Match each document (`doc_id`, `text`) against the benchmark items (`item_id`, `text`).

    A word is a sequence of digits, letters and non-ASCII characters, with A-Z lowercased. Each item
    is split into sliding windows of `window_words` words, or a single window if it is shorter.
    Returns `doc_id`, `n_words`, `hit_words` (zero-based positions of the words in any matched
    window) and `item_ids` (as sorted strings).

    The windows are broadcast in blocks of about `block_bytes`, and the corpus is scanned once for
    each block. No text is shuffled.

    Null and blank texts have no words, and long texts are never truncated. Rows with the same id
    and text are deduplicated; a null `doc_id` is reported like any other. An item with a null id
    contributes to `hit_words` but not `item_ids`, and duplicate items are listed once. Other
    columns are ignored. An empty corpus produces no rows, and an empty benchmark no matches.
    """
    return _find_matches(docs, benchmark, window_words, block_bytes).drop(*ROW_KEY)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, keeping all columns."""
    matches = _find_matches(docs, benchmark, window_words, BLOCK_BYTES)
    return drop_rows_by_key(docs, matches.where(size("hit_words") > 0))


class _WindowBlock:
    """A search index over one block of benchmark windows."""

    def __init__(self, windows: pa.Table):
        self.items = defaultdict(list)
        by_length = defaultdict(list)
        for window, item_id in zip(*windows.to_pydict().values(), strict=True):
            self.items[window].append(item_id)
        # Use separate matchers for very short windows so they don't limit every Wu-Manber shift.
        for window in self.items:
            by_length[min(len(window), 16).bit_length()].append(window)
        self.searches = [WuManber(patterns) for patterns in by_length.values()]

    def search(self, texts: pa.Array) -> dict:
        normalized = [_join_padded(_tokenize(text)) for text in as_bytes(texts)]
        # Matches can't span texts: each boundary has two spaces in a row, which no window contains.
        joined = b"".join(normalized)
        offsets = [0, *accumulate(map(len, normalized))]
        spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
        spaces_before = np.searchsorted(spaces, offsets)
        hit_words = defaultdict(set)
        windows = defaultdict(set)
        for matcher in self.searches:
            for position, window in matcher.find(joined):
                row = bisect_right(offsets, position) - 1
                first_word = spaces.searchsorted(position) - spaces_before[row]
                hit_words[row].update(
                    range(first_word, first_word + window.count(b" ") - 1)
                )
                windows[row].add(window)
        return {
            "n_words": np.diff(spaces_before) - 1,
            "hit_words": [list(hit_words[row]) for row in range(len(texts))],
            "item_ids": [self._item_ids(windows[row]) for row in range(len(texts))],
        }

    def _item_ids(self, windows: set[bytes]) -> list[str]:
        return list(
            {item_id for window in windows for item_id in self.items[window]} - {None}
        )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, block_bytes: int
) -> DataFrame:
    windows = settle(_extract_windows(benchmark, window_words).distinct(), "windows")
    total_bytes = windows.agg(F.sum(length("window"))).first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    block_id = pmod(xxhash64("window", "item_id"), lit(n_blocks))
    keyed_docs = docs.select(*row_key(), col("doc_id").cast("long"), "text")
    broadcast = docs.sparkSession.sparkContext.broadcast
    scans = [
        _scan_for_matches(
            keyed_docs, broadcast(_WindowBlock(windows.where(block_id == i).toArrow()))
        )
        for i in range(n_blocks)
    ]

    def merge_arrays(name: str) -> Column:
        return sort_array(array_distinct(flatten(collect_set(name)))).alias(name)

    grouped = reduce(DataFrame.union, scans).groupBy(*ROW_KEY, "doc_id", "n_words")
    return grouped.agg(merge_arrays("hit_words"), merge_arrays("item_ids"))


def _scan_for_matches(keyed_docs: DataFrame, block: Broadcast) -> DataFrame:
    def search_texts(batch: pa.RecordBatch) -> Columns:
        return passthrough_columns(batch, [*ROW_KEY, "doc_id"]) | block.value.search(
            batch["text"]
        )

    match_schema = (
        "doc_id long, n_words long, hit_words array<int>, item_ids array<string>"
    )
    return map_texts(keyed_docs, search_texts, f"{ROW_KEY_SCHEMA}, {match_schema}")


def _extract_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(batch: pa.RecordBatch) -> Columns:
        windows, item_ids = [], []
        texts = as_bytes(batch["text"])
        for item_id, text in zip(batch["item_id"].to_pylist(), texts, strict=True):
            if words := _tokenize(text):
                starts = range(max(1, len(words) - window_words + 1))
                windows += [
                    _join_padded(words[start : start + window_words])
                    for start in starts
                ]
                item_ids += [item_id] * len(starts)
        return {"window": windows, "item_id": item_ids}

    items = benchmark.select(col("item_id").cast("string"), "text")
    return map_texts(items, build_windows, "window binary, item_id string")


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _join_padded(words: list[bytes]) -> bytes:
    """Join words with single spaces and pad both ends, so that only whole words match."""
    return b" ".join([b"", *words, b""])
