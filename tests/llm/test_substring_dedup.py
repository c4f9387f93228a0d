"""Tests for passage deduplication against a brute-force comparison of paragraphs and windows."""

import random
from itertools import groupby

import pytest

from jobtide.llm.substring_dedup import dedup_passages
from tests.compare import rows
from tests.llm.made_up import (
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    words_of,
)

PASSAGE = generate_text("passage", 50)


def brute_force(texts: list[str], min_words: int) -> list[list[str]]:
    """Return the words remaining in each text after brute-force deduplication."""
    paragraphs = [
        (doc_id, line) for doc_id, text in enumerate(texts) for line in text.split("\n")
    ]
    component_ids = brute_force_components([line for _, line in paragraphs], "0.8")
    duplicate_flags = [[] for _ in texts]
    for i, ((doc_id, line), component_id) in enumerate(
        zip(paragraphs, component_ids, strict=True)
    ):
        duplicate_flags[doc_id] += [component_id < i] * len(words_of(line))

    remaining_words, seen = [], set()
    for text, flags in zip(texts, duplicate_flags, strict=True):
        runs = [list(run) for _, run in groupby(flags)]
        drop_mask = [flag and len(run) >= min_words for run in runs for flag in run]
        words = words_of(text)
        windows = [
            tuple(words[i : i + min_words]) for i in range(len(words) - min_words + 1)
        ]
        for i, window in enumerate(windows):
            if window in seen:
                drop_mask[i : i + min_words] = [True] * min_words
            seen.add(window)
        remaining_words.append(
            [word for word, flag in zip(words, drop_mask, strict=True) if not flag]
        )
    return remaining_words


@pytest.mark.parametrize("min_words", [19, 20])
def test_remaining_words_match_brute_force(spark, no_broadcast, min_words):
    rng = random.Random(1)
    shared_passages = [
        generate_text(length, length) for length in (2, 7, 12, 19, 20, 21, 35, 90, 120)
    ]

    def generate_segment(seed: int) -> str:
        unique_text = generate_text(seed, rng.randrange(30))
        choices = [
            unique_text,
            rng.choice(shared_passages),
            replace_words(shared_passages[-1], seed, 1),
        ]
        return rng.choice(choices) + rng.choice([" ", "\n", "\n\n"])

    texts = [
        "".join(generate_segment(1000 + 10 * doc_id + i) for i in range(5))
        for doc_id in range(80)
    ]
    actual = rows(dedup_passages(documents(spark, enumerate(texts)), min_words))
    assert [words_of(text) for _, text, _, _ in actual] == brute_force(texts, min_words)


def test_removes_exact_duplicate_span_and_keeps_shorter_match(spark):
    short_passage = PASSAGE.rsplit(" ", 1)[0]
    docs = [
        (1, f"{generate_text(1, 300)} {PASSAGE} {generate_text(2, 300)}"),
        (2, f"Né {PASSAGE.upper()} rest"),
        (3, f"{short_passage} {generate_text(3, 300)}"),
    ]
    actual = dedup_passages(documents(spark, docs)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [docs[0][1], "Né rest", docs[2][1]]
    assert actual[1][2:] == ([(3, 4 + len(PASSAGE))], 50)


def test_removes_near_duplicate_paragraph_without_long_exact_match(spark):
    words = generate_text("paragraph", 80).split()
    edited = " ".join([*words[:40], "changed", *words[41:]])
    docs = [(1, " ".join(words)), (2, f"Own start\n{edited}\nOwn end")]
    actual = rows(dedup_passages(documents(spark, docs)).select("doc_id", "text"))
    assert actual == [docs[0], (2, "Own start\nOwn end")]


def test_keeps_only_first_occurrence_within_document(spark):
    words = generate_text("paragraph", 80).split()
    phrase = generate_text("phrase", 7)
    short_text = generate_text("short", 49)
    paragraph = " ".join(words)
    edited = " ".join([*words[:40], "changed", *words[41:]])
    cases = [
        (1, f"start {PASSAGE} middle {PASSAGE} end", f"start {PASSAGE} middle end"),
        (
            2,
            f"{paragraph}\nBetween\n{edited}\nOwn end",
            f"{paragraph}\nBetween\nOwn end",
        ),
        (3, f"{phrase} " * 40, f"{phrase} "),
        (3, f"{phrase} " * 40, f"{phrase} "),
        (4, f"{short_text}\nand\n{short_text}", f"{short_text}\nand\n{short_text}"),
    ]
    actual_df = dedup_passages(documents(spark, [case[:2] for case in cases]))
    assert rows(actual_df.select("doc_id", "text")) == [case[::2] for case in cases]


def test_keeps_passage_once_among_texts_with_same_id(spark):
    docs = [
        (doc_id, f"{prefix} {generate_text(doc_id, 50)}")
        for doc_id in (1, None)
        for prefix in ("a", "b")
    ]
    actual_df = dedup_passages(documents(spark, docs))
    assert rows(actual_df.where("removed_words = 0").select("doc_id")) == [
        (None,),
        (1,),
    ]


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 100_000)
    docs = [
        (1, None),
        (2, ""),
        (3, PASSAGE),
        (3, PASSAGE),
        (None, PASSAGE),
        (4, long_text),
        (5, long_text),
    ]
    actual_df = dedup_passages(documents(spark, docs)).drop("removed_spans")
    assert rows(actual_df) == [
        (None, "", 50),
        (1, None, 0),
        (2, "", 0),
        (3, PASSAGE, 0),
        (3, PASSAGE, 0),
        (4, long_text, 0),
        (5, "", 100_000),
    ]


def test_handles_empty_input(spark):
    assert not rows(dedup_passages(documents(spark, [])))
