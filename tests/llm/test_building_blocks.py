"""Tests for the corpus operators' array helpers, hashes, signatures and connected components."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm import minhash, words
from jobtide.llm.batches import slice_by_bytes
from jobtide.llm.components import connected_components
from jobtide.llm.corpus import settle, settled
from jobtide.llm.ragged import Ragged, compress_integers, decompress_integers
from jobtide.workspace import get_shared_folder
from tests.llm import made_up

TEXTS = st.lists(st.none() | st.text("abAÉé \n\x0b\xa0", max_size=60), max_size=6)
SIGNATURE_FUNCTIONS = [minhash.permuted_signatures, minhash.one_permutation_signatures]


def hashed(texts):
    return words.hash_words(pa.array(texts, pa.string()))


def assert_one_to_one(hashes, items):
    pairs = set(zip(hashes.tolist(), items, strict=True))
    assert len(pairs) == len(set(items)) == len(set(hashes.tolist()))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 9))
def test_ngram_hashes_map_one_to_one_to_ngrams(texts, n):
    tokenized = [*map(made_up.words_of, texts)]
    ngrams = [[tuple(w[i : i + n]) for i in range(len(w) - n + 1)] for w in tokenized]
    actual = words.ngrams(hashed(texts), n)
    assert actual.sizes.tolist() == [*map(len, ngrams)]
    assert_one_to_one(actual.values, sum(ngrams, []))
    padded = [
        tuple(w[max(0, end - n) : end])
        for w in tokenized
        for end in range(1, len(w) + 1)
    ]
    assert_one_to_one(words.padded_ngrams(hashed(texts), n).values, padded)


@settings(deadline=None)
@given(TEXTS)
def test_hashed_shingle_sets_preserve_sizes_and_overlaps(texts):
    actual = [set(row.tolist()) for row in words.shingle_sets(hashed(texts))]
    raw = [*map(made_up.shingles_of, texts)]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in raw for b in raw
    ]


@given(
    st.lists(st.lists(st.integers(0, 4), max_size=12), max_size=4), st.integers(1, 7)
)
def test_sliding_argmin_returns_rightmost_minimum(lists, width):
    rows = Ragged.from_arrow(pa.array(lists, pa.list_(pa.int64())))
    expected = [
        min(range(start, start + width), key=lambda i: (rows.values[i], -i))
        for offset, size in zip(rows.offsets, rows.sizes)
        for start in range(offset, offset + size - width + 1)
    ]
    assert words.sliding_argmin(rows, width).values.tolist() == expected


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_integer_compression_round_trips(numbers):
    assert (
        decompress_integers(compress_integers(np.array(numbers, np.uint64))).tolist()
        == numbers
    )


def test_slice_by_bytes_covers_all_texts_without_splitting_any():
    texts = pa.array(["a" * 30, None, "b", "c" * 9, "d", ""])
    assert [(part.start, part.stop) for part in slice_by_bytes(texts, 10)] == [
        (0, 1),
        (1, 4),
        (4, 6),
    ]
    assert not list(slice_by_bytes(texts[:0]))


@pytest.mark.parametrize("sign", SIGNATURE_FUNCTIONS)
@pytest.mark.parametrize("length", [12, 80, 2000])
def test_signatures_estimate_jaccard_similarity(sign, length):
    texts = [made_up.generate_text(seed, length) for seed in range(40)]
    edited = [made_up.replace_words(text, text, 1 + length // 50) for text in texts]
    sigs, edited_sigs = (
        sign(words.shingle_sets(hashed(batch)), 256) for batch in (texts, edited)
    )
    pairs = zip(
        map(made_up.shingles_of, texts), map(made_up.shingles_of, edited), strict=True
    )
    similarity = np.mean([len(a & b) / len(a | b) for a, b in pairs])
    assert (sigs == edited_sigs).mean() == pytest.approx(similarity, abs=0.02)


@pytest.mark.parametrize("sign", SIGNATURE_FUNCTIONS)
def test_signature_is_independent_of_other_texts_in_batch(sign):
    texts = [
        None,
        "one",
        "",
        *(made_up.generate_text(length, length) for length in range(300)),
    ]
    batch_sigs = sign(words.shingle_sets(hashed(texts)), 300)
    for row in (0, 1, 2, 9, 200):
        assert (
            sign(words.shingle_sets(hashed([texts[row]])), 300) == batch_sigs[row]
        ).all()


def test_densification_fills_every_bin_from_input_set():
    sets = words.shingle_sets(hashed([made_up.generate_text(0, 9)]))
    assert set(minhash.one_permutation_signatures(sets, 300)[0]) == set(sets.values)


def test_lsh_tuning_maximizes_rows_per_band_within_target_miss_rate():
    assert minhash.LshBanding.tuned(0.85, miss=1e-5, hashes=384) == minhash.LshBanding(
        37, 8
    )
    with pytest.raises(ValueError, match="too few"):
        minhash.LshBanding.tuned(0.01, miss=1e-5, hashes=64)


def test_connected_components_of_long_paths_and_large_star(spark, no_broadcast):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    groups = [list(range(60)), shuffled]
    edges = [pair for path in groups for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(200, 500)] + [(7, 7), (8, 7), (700, 700)]
    groups.append([999, *range(200, 500)])
    expected = {
        node: min(group) for group in groups for node in group if node != min(group)
    }
    actual = connected_components(made_up.table(spark, edges, "node long, other long"))
    assert dict(actual.collect()) == expected


def test_settled_decorator_cleans_up_intermediate_tables(spark):
    @settled
    def double_ids(df):
        return settle(df, "on-the-way").selectExpr("2 * id AS id")

    assert sorted(double_ids(spark.range(2)).collect()) == [(0,), (2,)]
    assert not list(Path(get_shared_folder(spark)).glob("on-the-way-*"))
