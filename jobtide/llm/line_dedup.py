"""Deduplicate runs of lines across a corpus by winnowing over line hashes.

A window is a run of `min_lines` lines, or a shorter run with at least `min_words` words. The line
with the minimum hash in each window is its fingerprint (Schleimer, Wilkerson and Aiken, 2003), so a
line with enough words is its own fingerprint. Identical windows select the same line, so every
duplicate run that contains a window is guaranteed to share a fingerprint with its first occurrence.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    explode,
    inline,
    lit,
    octet_length,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from jobtide.llm.batches import Columns, passthrough_columns, map_texts
from jobtide.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_rows,
    select_keyed_texts,
    settle,
    settled,
)
from jobtide.llm.ragged import Ragged
from jobtide.llm.words import EMPTY_WORD_HASH, hash_lists, lines_of, sliding_argmin
from jobtide.operators.screening import bloom_filtered_join

MIN_LINES = 3
# Shorter text, such as a heading or a greeting, often matches by chance.
MIN_WORDS = 5

LINE_KEY = [*ROW_KEY, "line"]
# `before` and `after` hold the hashes of the neighboring lines, nearest first. `lines` holds the
# line numbers of the line and its neighbors, in order. `windows` lists the windows that chose it.
FINGERPRINT_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, line int, fingerprint long,"
    " before array<long>, after array<long>, lines array<int>,"
    " windows array<struct<up: int, down: int>>"
)


def dedup_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS
) -> DataFrame:
    """Remove previously seen runs of lines with at least `min_lines` lines or `min_words` words.

    A single line also counts as a run. Words are split on ASCII whitespace.

    Occurrences are ordered by `doc_id`, then by line number. Lines are trimmed before comparison.
    Blank lines neither count toward nor break a run, and are removed with the enclosing run. For
    each row, returns `document` (a struct of all input columns, with the deduplicated `text`),
    `n_lines`, and `deleted_lines` (zero-based line numbers).

    A null text stays null and has no lines. A fully removed text becomes empty. Long texts are
    never truncated. Null ids sort last. Different texts with the same id are ordered by a hash.
    Rows with the same id and text count as one occurrence and get identical results. Empty input
    produces no rows.
    """
    duplicates = _repeated_lines(docs, min_lines, min_words)
    joined = bloom_filtered_join(select_keyed_rows(docs), duplicates, ROW_KEY, "left")
    text = col("document.text")
    deleted = col("deleted_lines")

    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), deleted)
        return array_join(transform(retained_indices, lambda i: lines[i]), "\n")

    # Pass the split text as a function argument so it is evaluated once, not once per line.
    deduplicated = transform(array(split(text, "\n")), join_retained_lines)[0]
    n_newlines = octet_length(text) - octet_length(replace(text, lit("\n")))
    new_text = when(deleted.isNull(), text).otherwise(deduplicated)
    updated_doc = col("document").withField("text", new_text)
    return joined.select(
        updated_doc.alias("document"),
        coalesce(n_newlines + 1, lit(0)).alias("n_lines"),
        coalesce(deleted, array()).alias("deleted_lines"),
    )


@settled
def _repeated_lines(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return `ROW_KEY` and `deleted_lines` for each document that has lines to remove."""
    back, ahead = col("back"), col("ahead")
    matches = _extended_matches(
        _compute_fingerprints(docs, min_lines, min_words), "fingerprint"
    )

    def is_covered(window: Column) -> Column:
        return (window["up"] <= back) & (window["down"] <= ahead)

    # A common line's first occurrence may lack the neighbors that later occurrences share, so each
    # window not covered by the fingerprint match is matched against its own first occurrence.
    uncovered = matches.select(
        "*", inline(F.filter("windows", lambda w: ~is_covered(w)))
    )
    context = F.slice("before", 1, col("up")), F.slice("after", 1, col("down"))
    keyed = uncovered.withColumn("window", xxhash64("fingerprint", "up", *context))
    fallback = _extended_matches(keyed.drop("windows", "up", "down"), "window").drop(
        "window"
    )

    lines, anchor = col("lines"), size("before")
    line_range = sequence(lines[anchor - back], lines[anchor + ahead])
    duplicates = (
        matches.where(exists("windows", is_covered))
        .drop("windows")
        .unionByName(fallback)
    )
    grouped = duplicates.select(*ROW_KEY, explode(line_range).alias("line")).groupBy(
        *ROW_KEY
    )
    return grouped.agg(sort_array(collect_set("line")).alias("deleted_lines"))


def _compute_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    def winnow_lines(batch: pa.RecordBatch) -> Columns:
        lines = lines_of(batch["text"])
        trimmed = pa.ListArray.from_arrays(
            lines.offsets, pc.ascii_trim_whitespace(lines.values)
        )
        all_hashes = hash_lists(trimmed)
        non_blank = all_hashes.values != EMPTY_WORD_HASH
        hashes = all_hashes.where(non_blank)
        line_numbers = all_hashes.positions[non_blank]
        n_words = (
            pc.ascii_split_whitespace(trimmed.values)
            .value_lengths()
            .to_numpy()[non_blank]
        )

        selected, windows = _winnow(hashes, n_words, min_lines, min_words)
        rows = hashes.rows[selected]
        n_prev = np.minimum(selected - hashes.offsets[rows], min_lines - 1)
        n_next = np.minimum(hashes.offsets[rows + 1] - 1 - selected, min_lines - 1)
        # An ascending range of negated indices traverses the lines in reverse.
        before = Ragged.of_ranges(1 - selected, n_prev)
        after = Ragged.of_ranges(selected + 1, n_next)
        context = Ragged.of_ranges(selected - n_prev, n_prev + 1 + n_next)
        return passthrough_columns(batch, ROW_KEY, rows) | {
            "line": line_numbers[selected],
            "fingerprint": hashes.values[selected].astype(np.int64),
            "before": before.holding(hashes.values[-before.values]).to_arrow(),
            "after": after.holding(hashes.values[after.values]).to_arrow(),
            "lines": context.holding(line_numbers[context.values]).to_arrow(),
            "windows": windows,
        }

    return map_texts(select_keyed_texts(docs), winnow_lines, FINGERPRINT_SCHEMA)


def _winnow(
    hashes: Ragged, n_words: np.ndarray, min_lines: int, min_words: int
) -> tuple[np.ndarray, pa.ListArray]:
    """Return the indices of the selected lines and the `up` and `down` extents of their windows."""
    word_offsets = np.concatenate([[0], np.cumsum(n_words)])
    by_width = []
    for width in range(1, min_lines + 1):
        minima = sliding_argmin(hashes, width)
        argmin = minima.values
        start = hashes.offsets[minima.rows] + minima.positions
        end = start + width
        is_window = (width == min_lines) | (
            word_offsets[end] - word_offsets[start] >= min_words
        )
        by_width.append(
            np.stack([argmin, argmin - start, end - 1 - argmin])[:, is_window]
        )
    windows = np.concatenate(by_width, axis=1)
    argmin, up, down = windows[:, np.argsort(windows[0], kind="stable")]
    selected, offsets = np.unique(argmin, return_index=True)
    extents = pa.StructArray.from_arrays([up, down], ["up", "down"])
    return selected, pa.ListArray.from_arrays(
        np.append(offsets, len(argmin)).astype(np.int32), extents
    )


@settled
def _extended_matches(places: DataFrame, key: str) -> DataFrame:
    """Return all but the first occurrence of each `key`, with match lengths.

    `back` and `ahead` count the consecutive lines before and after that match the first occurrence.
    """

    def count_matching_lines(side: str) -> Column:
        is_equal = zip_with(
            side, f"first.{side}", lambda a, b: coalesce(a == b, lit(False))
        )
        return (array_position(array_append(is_equal, False), False) - 1).cast("int")

    places = settle(places, "places")
    first_seen = places.groupBy(key).agg(
        F.min(struct(struct(*LINE_KEY).alias("place"), "before", "after")).alias(
            "first"
        ),
        count("*").alias("places"),
    )
    joined = places.join(
        settle(first_seen.where("places > 1").drop("places"), "firsts"), key
    )
    duplicates = joined.where(struct(*LINE_KEY) != col("first.place"))
    extents = {
        "back": count_matching_lines("before"),
        "ahead": count_matching_lines("after"),
    }
    return duplicates.withColumns(extents).drop("first")
