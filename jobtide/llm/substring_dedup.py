"""Remove passages that occur earlier in the corpus, using paragraph-level MinHash.

Each line is treated as a paragraph. Paragraphs that collide in an LSH band are verified by exact
Jaccard similarity and clustered into connected components. All but the first paragraph of a
component are duplicates.

Paragraph matching misses passages pasted into the middle of a line. To catch those, every sliding
window of `min_words` words also gets a signature of a single MinHash value. Adjacent windows
usually share that value and are merged into one span. Colliding spans are first compared as a
whole, and window by window only if they differ.
"""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lag,
    lit,
    sort_array,
    struct,
)

from jobtide.llm.batches import Columns, passthrough_columns, map_texts
from jobtide.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SCHEMA,
    select_keyed_texts,
    row_key,
    settle,
    settled,
)
from jobtide.llm.linking import (
    SIMILARITY,
    SKETCH_SCHEMA,
    sketch_columns,
    with_representatives,
)
from jobtide.llm.minhash import LshBanding, permuted_signatures
from jobtide.llm.ragged import Ragged
from jobtide.llm.words import (
    SHINGLE_WORDS,
    lines_of,
    mix64,
    ngrams,
    shingle_sets,
    sliding_argmin,
    hash_words,
)
from jobtide.operators.screening import bloom_filtered_join

MIN_WORDS = 50
PERMUTATIONS = 64
# Probability that two paragraphs exactly at the similarity threshold share no LSH bucket.
FALSE_NEGATIVE_RATE = 2e-3

WORD_PATTERN = re.compile(r"\S+", re.ASCII)
SPAN_KEY = [*ROW_KEY, "start"]
SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start int, end int, content long"
RESULT_SCHEMA = (
    "doc_id long, text string,"
    " removed_spans array<struct<start: int, end: int>>, removed_words long"
)


def dedup_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Remove duplicate passages from `docs` (`doc_id`, `text`), keeping the first occurrence.

    Occurrences are ordered by `doc_id`, then by position in the document. A duplicate passage has
    at least `min_words` words. It is either a run of paragraphs that each share a component with an
    earlier paragraph at the similarity `threshold`, or a run of words that also starts at an
    earlier position. Occurrences may overlap, so a phrase repeated back to back is kept once.
    Matching ignores whitespace differences and ASCII case.

    Returns `doc_id`, the remaining `text`, `removed_spans` (zero-based, end-exclusive code point
    offsets into the original text) and `removed_words`.

    Null and empty texts are unchanged, and long texts are never truncated. Null ids sort last.
    Different texts with the same id are ordered by a hash. Rows with the same id and text count as
    one occurrence and get identical results. Other columns are ignored, and empty input returns no
    rows.
    """
    duplicate_spans = _repeated_paragraphs(
        docs, min_words, threshold, shingle_words
    ).unionByName(_repeated_windows(docs, min_words))
    keyed_docs = docs.select(*row_key(), col("doc_id").cast("long"), "text")
    docs_with_spans = bloom_filtered_join(
        keyed_docs, _group_spans_by_document(duplicate_spans), ROW_KEY, "left"
    ).drop(*ROW_KEY)
    return map_texts(docs_with_spans, _cut_stretches, RESULT_SCHEMA)


@settled
def _repeated_paragraphs(
    docs: DataFrame, min_words: int, threshold: float, shingle_words: int
) -> DataFrame:
    """Find runs of duplicate paragraphs that are at least `min_words` words long.

    Returns `ROW_KEY` and the `start` and `end` word offsets of each run.
    """
    banding = LshBanding.tuned(threshold, FALSE_NEGATIVE_RATE, PERMUTATIONS)

    def sketch_paragraphs(batch: pa.RecordBatch) -> Columns:
        lines = lines_of(batch["text"])
        words = hash_words(lines.flatten())
        line_offsets = Ragged.of_sizes(
            words.offsets[:-1], lines.value_lengths().to_numpy()
        )
        start = line_offsets.values - np.repeat(
            line_offsets.values[line_offsets.starts], line_offsets.sizes
        )
        span_cols = {
            "part": line_offsets.positions,
            "start": start,
            "end": start + words.sizes,
        }
        minhash_cols = sketch_columns(
            shingle_sets(words, shingle_words), banding, permuted_signatures
        )
        return (
            passthrough_columns(batch, ROW_KEY, line_offsets.rows)
            | span_cols
            | minhash_cols
        )

    schema = f"{SKETCH_SCHEMA}, start int, end int"
    sketches = map_texts(select_keyed_texts(docs), sketch_paragraphs, schema).dropna(
        subset="set_key"
    )
    order_cols = [*ROW_KEY, "part"]
    paragraphs = with_representatives(
        sketches, docs, lines_of, threshold, shingle_words, order_cols
    )
    duplicate_spans = _merge_spans(
        paragraphs.where(col("leader") < struct(*order_cols))
    )
    return duplicate_spans.where(col("end") - col("start") >= min_words)


@settled
def _repeated_windows(docs: DataFrame, min_words: int) -> DataFrame:
    """Return `ROW_KEY` and the `start` and `end` word offsets of each span of duplicate windows."""
    texts = select_keyed_texts(docs)
    content_differs = (F.min("content") < F.max("content")).alias("varied")
    first_occurrence = F.min(struct(*SPAN_KEY)).alias("first")
    candidates = _recurring(
        _build_window_spans(texts, min_words), "signature", content_differs
    )
    spans = _recurring(candidates, "content", first_occurrence, how="left")
    is_duplicate = coalesce(col("first") < struct(*SPAN_KEY), lit(False))

    # Among identical spans, only the first needs to be compared window by window.
    unresolved_spans = _group_spans_by_document(
        spans.where(~is_duplicate & col("varied"))
    )
    windows = _expand_spans_to_windows(
        bloom_filtered_join(texts, unresolved_spans, ROW_KEY), min_words
    )
    windows = _recurring(windows, "content", first_occurrence)
    duplicates = spans.select(*windows.columns).union(windows).where(is_duplicate)
    return _merge_spans(duplicates.withColumn("end", col("end") + min_words - 1))


def _build_window_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Group consecutive windows with the same `signature` into spans with a `content` hash.

    `start` and `end` (exclusive) are window indices.
    """
    shingle_words = (min_words + 1) // 2
    last_shingle = min_words - shingle_words

    def sketch_windows(batch: pa.RecordBatch) -> Columns:
        shingles = ngrams(hash_words(batch["text"]), shingle_words)
        minimizers = sliding_argmin(shingles, last_shingle + 1)
        run_starts = np.flatnonzero(minimizers.changes())
        rows = minimizers.rows[run_starts]
        start = minimizers.positions[run_starts]
        end = start + np.diff(run_starts, append=len(minimizers.values))
        # The outermost shingles of the first and last windows cover every word in the span.
        content_hash = (end - start).astype(np.uint64)
        for position in (start, start + last_shingle, end - 1, end - 1 + last_shingle):
            content_hash = (
                mix64(content_hash) + shingles.values[shingles.offsets[rows] + position]
            )
        return passthrough_columns(batch, ROW_KEY, rows) | {
            "start": start,
            "end": end,
            "content": content_hash.astype(np.int64),
            "signature": shingles.values[minimizers.values[run_starts]].astype(
                np.int64
            ),
        }

    return map_texts(texts, sketch_windows, f"{SPAN_SCHEMA}, signature long")


def _expand_spans_to_windows(texts_with_spans: DataFrame, min_words: int) -> DataFrame:
    """Explode the spans in the `stretches` column into single-window spans."""

    def hash_windows(batch: pa.RecordBatch) -> Columns:
        windows = ngrams(hash_words(batch["text"]), min_words)
        spans = batch["stretches"]
        start, end = (
            spans.flatten().field(name).to_numpy() for name in ("start", "end")
        )
        window_starts = Ragged.of_ranges(start, end - start)
        rows = np.repeat(np.arange(len(batch)), spans.value_lengths())[
            window_starts.rows
        ]
        content_hash = windows.values[
            windows.offsets[rows] + window_starts.values
        ].astype(np.int64)
        span_cols = {
            "start": window_starts.values,
            "end": window_starts.values + 1,
            "content": content_hash,
        }
        return passthrough_columns(batch, ROW_KEY, rows) | span_cols

    return map_texts(texts_with_spans, hash_windows, SPAN_SCHEMA)


@settled
def _recurring(
    rows: DataFrame, key: str, summary: Column, how: str = "inner"
) -> DataFrame:
    """Compute the `summary` aggregate for each duplicated `key` and join it back to `rows`."""
    rows = settle(rows, "keys")
    duplicate_keys = (
        rows.groupBy(key).agg(summary, count("*").alias("n")).where("n > 1").drop("n")
    )
    return rows.join(settle(duplicate_keys, "shared"), key, how)


def _merge_spans(stretches: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans in each document. Assumes no span contains another."""
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    starts_new_run = col("start") > lag("end", default=-1).over(doc_window)
    # Deduplicate first so that a task holds at most one document's spans at a time.
    flagged = (
        stretches.select(*ROW_KEY, "start", "end")
        .distinct()
        .withColumn("apart", starts_new_run)
    )
    runs = flagged.withColumn("run", count_if("apart").over(doc_window)).groupBy(
        *ROW_KEY, "run"
    )
    return runs.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "run"
    )


def _group_spans_by_document(stretches: DataFrame) -> DataFrame:
    sorted_spans = sort_array(collect_set(struct("start", "end"))).alias("stretches")
    return settle(stretches.groupBy(*ROW_KEY).agg(sorted_spans), "stretches")


def _cut_stretches(batch: pa.RecordBatch) -> Columns:
    results = map(
        _remove_spans, batch["text"].to_pylist(), batch["stretches"].to_pylist()
    )
    texts, spans, word_counts = zip(*results, strict=True)
    removal_cols = {"removed_spans": spans, "removed_words": word_counts}
    return {"doc_id": batch["doc_id"], "text": texts} | removal_cols


def _remove_spans(
    text: str | None, stretches: list[dict] | None
) -> tuple[str | None, list[tuple], int]:
    """Remove sorted word spans, each with its trailing whitespace, from `text`.

    Returns the remaining text, the removed character spans and the number of removed words.
    """
    if not stretches:
        return text, [], 0
    merged_spans: list[list[int]] = []
    for word_span in stretches:
        if merged_spans and word_span["start"] <= merged_spans[-1][1]:
            merged_spans[-1][1] = max(merged_spans[-1][1], word_span["end"])
        else:
            merged_spans.append([word_span["start"], word_span["end"]])
    word_starts = [*(word.start() for word in WORD_PATTERN.finditer(text)), len(text)]
    char_spans = [(word_starts[start], word_starts[end]) for start, end in merged_spans]
    boundaries = [0, *(offset for span in char_spans for offset in span), len(text)]
    remaining = "".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
    return remaining, char_spans, sum(end - start for start, end in merged_spans)
