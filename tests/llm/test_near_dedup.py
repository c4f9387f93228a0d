"""Tests for near-duplicate detection and fingerprints against an all-pairs comparison."""

import random

import pytest
from pyspark.sql.functions import lit

from jobtide.llm import fingerprints, linking
from jobtide.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.compare import rows
from tests.llm.made_up import (
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    shingles_of,
    table,
)

LONG_TEXT = generate_text("long", 100_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, " \n"),
    (4, "Two words"),
    (5, "two\tWORDS"),
    (6, LONG_TEXT),
    (7, f"{LONG_TEXT} and one more"),
    (8, "a repeated row"),
    (8, "a repeated row"),
    (9, "one id"),
    (9, "with two texts"),
    (None, "two words"),
    (None, "nameless and alone"),
]


def generate_near_duplicates() -> list[str]:
    """Generate chains of edited copies of a text, many similar to each other but not to the hub."""
    rng = random.Random(0)
    texts = [generate_text("ancestor", 150)]
    for i in range(250):
        texts.append(
            replace_words(rng.choice(texts[: 1 + i // 2]), i, rng.randrange(5))
        )
    boilerplate = generate_text("boilerplate", 100)
    texts += [f"{boilerplate} {generate_text(length, length)}" for length in range(60)]
    texts += [texts[5]] * 150
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("block_sets", [8, linking.BLOCK_SETS])
def test_finds_all_near_duplicates_in_large_lsh_buckets(
    spark, no_broadcast, monkeypatch, block_sets
):
    monkeypatch.setattr(linking, "BLOCK_SETS", block_sets)
    texts = generate_near_duplicates()
    roots = brute_force_components(texts, "0.85")
    expected = [
        (i, len(shingles_of(texts[i])), root, i == root) for i, root in enumerate(roots)
    ]
    assert rows(near_duplicates(documents(spark, enumerate(texts)), 0.85)) == expected


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(0, 24).split()
    docs = [(1, " ".join(words)), (2, " ".join(words[:21])), (3, " ".join(words[4:]))]
    assert [row[2] for row in rows(near_duplicates(documents(spark, docs), 0.85))] == [
        1,
        1,
        3,
    ]


def test_edge_case_rows(spark):
    assert rows(near_duplicates(documents(spark, EDGE_CASE_DOCS))) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 1, 4, True),
        (5, 1, 4, False),
        (6, 99_996, 6, True),
        (7, 99_999, 6, False),
        (8, 1, 8, True),
        (8, 1, 8, True),
        (9, 1, 9, True),
        (9, 1, 9, True),
    ]


def test_keeps_exactly_one_row_per_component(spark):
    expected = [EDGE_CASE_DOCS[i] for i in (0, 1, 2, 3, 5, 7, 9, 10, 12)]
    assert rows(drop_near_duplicates(documents(spark, EDGE_CASE_DOCS))) == rows(
        documents(spark, expected)
    )


@pytest.mark.parametrize("operator", [near_duplicates, fingerprints.matching_documents])
def test_empty_table(spark, operator):
    assert not rows(operator(documents(spark, [])))


def test_fingerprint_banding_matches_brute_force_components(spark):
    texts = [*generate_near_duplicates(), *(text for _, text in EDGE_CASE_DOCS)]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, texts[0])])
    expected = [(None, 0), (0, 0), *enumerate(brute_force_components(texts, "0.8"))]
    assert rows(fingerprints.matching_documents(docs)) == expected


def test_jaccard_estimate_reflects_full_text_overlap(spark):
    half_changed = (
        f"{LONG_TEXT[: len(LONG_TEXT) // 2]} {generate_text('other', 50_000)}"
    )
    pairs = [
        (LONG_TEXT, LONG_TEXT),
        (LONG_TEXT, half_changed),
        (LONG_TEXT, generate_text(1, 500)),
        (None, ""),
        ("", "word"),
    ]
    indexed_pairs = [(i, *pair) for i, pair in enumerate(pairs)]
    pairs_df = table(spark, indexed_pairs, "at int, a string, b string")
    similarity = fingerprints.estimate_jaccard(
        fingerprints.fingerprint("a"), fingerprints.fingerprint("b")
    )
    actual = [estimate for _, estimate in rows(pairs_df.select("at", similarity))]
    assert actual == [1, pytest.approx(1 / 3, abs=0.12), 0, 1, 0]


def test_signature_hex_encoding_and_null_similarity(spark):
    signature = lit([0, 255, -1, -(2**31)])
    null_signature = lit(None).cast("array<int>")
    actual = spark.range(1).select(
        fingerprints.signature_to_hex(signature),
        fingerprints.estimate_jaccard(signature, null_signature),
    )
    assert rows(actual) == [("00000000000000FFFFFFFFFF80000000", None)]
