"""Tests for benchmark decontamination against a brute-force sliding-window search."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtide.llm.decontamination import drop_contaminated, find_contamination
from jobtide.llm.wu_manber import WuManber
from tests.compare import rows
from tests.llm.made_up import ASCII_LOWER, documents, generate_text, table

QUESTION = generate_text("question", 25)
ITEMS = [
    (2, QUESTION),
    (10, " ".join(QUESTION.split()[10:]) + " and more"),
    (3, "Why É?"),
    (3, "Why É?"),
    (4, "x"),
    (5, "?!"),
    (6, None),
    (None, "nameless item"),
]
DOCS = [
    (1, f"{generate_text(1, 30)} {QUESTION.upper().replace(' ', ',  ')}"),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:19])),
    (4, "why é, WHY-É xx x_x"),
    (5, None),
    (6, ""),
    (7, f"{generate_text(7, 200_000)} {QUESTION}"),
    (8, "a nameless item"),
    (8, "the same id with another text"),
    (None, "x"),
    (9, "ends with why"),
    (10, "É begins the next text"),
]


def items_table(spark, items):
    return table(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def brute_force(doc_id, text):
    words = tokenize(text)
    hits = set()
    item_ids = set()
    for item_id, item_text in ITEMS:
        item_words = tokenize(item_text)
        width = min(10, len(item_words))
        windows = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for i in range(len(words) if width else 0):
            if tuple(words[i : i + width]) in windows:
                hits.update(range(i, i + width))
                item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        tuple(sorted(hits)),
        tuple(sorted(map(str, item_ids - {None}))),
    )


@settings(deadline=None)
@given(
    st.sets(st.text("ab", min_size=1, max_size=20), min_size=1),
    st.text("ab", max_size=90),
)
def test_wu_manber_finds_every_occurrence(patterns, prefix):
    text = (prefix + "".join(patterns)) * 9
    positions = range(len(text))
    expected = [
        (i, p.encode()) for p in patterns for i in positions if text.startswith(p, i)
    ]
    matches = WuManber([pattern.encode() for pattern in patterns]).find(text.encode())
    assert sorted(matches) == sorted(expected)


def test_wu_manber_avoids_linear_scan_of_patterns_with_shared_prefix():
    class CountingBytes(bytes):
        comparisons = 0

        def __lt__(self, other):
            CountingBytes.comparisons += 1
            return super().__lt__(other)

    prefix = b"which of the following is true of "
    matcher = WuManber(
        [b"one shorter item", *(CountingBytes(prefix + b"%d" % n) for n in range(9999))]
    )
    CountingBytes.comparisons = 0
    matches = matcher.find(b"so " + prefix + b"4711?")
    assert sorted(matches) == [
        (3, prefix + number) for number in (b"4", b"47", b"471", b"4711")
    ]
    assert 0 < CountingBytes.comparisons < 50


@pytest.mark.parametrize("block_bytes", [400, 2**20])
def test_contamination_matches_brute_force_for_any_block_size(spark, block_bytes):
    docs = documents(spark, [*DOCS, DOCS[0]])
    actual = rows(
        find_contamination(docs, items_table(spark, ITEMS), block_bytes=block_bytes)
    )
    assert sorted(actual, key=str) == sorted(
        (brute_force(*doc) for doc in DOCS), key=str
    )
    assert actual[1] == (1, 55, tuple(range(30, 55)), ("10", "2"))


def test_preserves_clean_rows_with_their_columns_and_duplicates(spark, no_broadcast):
    clean = [
        doc for doc in [*DOCS, DOCS[1], (None, "clean")] if not brute_force(*doc)[2]
    ]
    docs = documents(spark, [*DOCS, DOCS[1], (None, "clean")])
    assert rows(drop_contaminated(docs, items_table(spark, ITEMS))) == rows(
        documents(spark, clean)
    )


def test_empty_tables(spark):
    assert not rows(find_contamination(documents(spark, []), items_table(spark, ITEMS)))
    actual = find_contamination(documents(spark, [(1, "x y")]), items_table(spark, []))
    assert rows(actual) == [(1, 2, (), ())]
