"""Tests for line deduplication against a brute-force reference that tracks every window."""

import random
from itertools import combinations

import pytest

from jobtide.llm.line_dedup import dedup_lines
from tests.compare import rows
from tests.llm.made_up import documents, generate_text


def brute_force(texts: list[str], min_lines: int, min_words: int) -> list[str]:
    seen, deduplicated = set(), []
    for text in texts:
        lines, deleted = text.split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for start, end in combinations(range(len(non_blank) + 1), 2):
            indices = non_blank[start:end]
            window = tuple(lines[i].strip() for i in indices)
            is_long_enough = (
                len(window) >= min_lines or len(" ".join(window).split()) >= min_words
            )
            if is_long_enough and window in seen:
                deleted.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in deleted)
        )
    return deduplicated


@pytest.mark.parametrize("min_words", [5, 1000])
@pytest.mark.parametrize(("min_lines", "variety"), [(1, 400), (3, 9), (5, 4)])
def test_dedup_lines_matches_brute_force(
    spark, no_broadcast, min_lines, variety, min_words
):
    rng = random.Random(min_lines)
    lines = ["", " line 0\r", *(f"line {number}" for number in range(variety))]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(80)]
    actual = dedup_lines(documents(spark, enumerate(texts)), min_lines, min_words)
    expected = list(enumerate(brute_force(texts, min_lines, min_words)))
    assert rows(actual.select("document.doc_id", "document.text")) == expected


def test_dedup_lines_matches_brute_force_for_mixed_line_lengths(spark, no_broadcast):
    rng = random.Random(0)
    lines = [
        "",
        *(
            generate_text(i, length)
            for i, length in enumerate([1, 1, 2, 3, 4, 5, 9] * 3)
        ),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)]
    actual = dedup_lines(documents(spark, enumerate(texts)))
    expected = list(enumerate(brute_force(texts, 3, 5)))
    assert rows(actual.select("document.doc_id", "document.text")) == expected


def test_removes_one_or_two_duplicate_lines_with_at_least_five_words(spark):
    five = generate_text("five", 5)
    four = generate_text("four", 4).replace(" ", " \t")
    repeated = generate_text("echo", 60)
    cases = [
        (1, five, five),
        (2, f" {five}\r", ""),
        (3, f"above\n{five}\nbelow", "above\nbelow"),
        (4, f"{repeated}\nbetween\n{repeated}", f"{repeated}\nbetween"),
        (5, four, four),
        (6, f"{four}\nmore", f"{four}\nmore"),
        (7, f"own\n{four}\n\nmore", "own"),
        (8, "a b\nc d", "a b\nc d"),
        (9, "a b\nc d", "a b\nc d"),
    ]
    actual = dedup_lines(documents(spark, [case[:2] for case in cases]))
    assert rows(actual.select("document.doc_id", "document.text")) == [
        case[::2] for case in cases
    ]


def test_edge_case_rows_preserve_other_columns(spark):
    long_text = "\n".join(f"line {number}" for number in range(30_000))
    cases = [
        (None, "a\nb\nc\nnameless", "nameless"),
        (1, None, None),
        (2, "", ""),
        (3, "a\nb\nc", "a\nb\nc"),
        (3, "a\nb\nc", "a\nb\nc"),
        (4, "a\nb\n\nc", ""),
        (5, "echo\n" * 50, "echo\n"),
        (6, long_text, long_text),
        (7, f"own\n{long_text}", "own"),
    ]
    actual = dedup_lines(documents(spark, [case[:2] for case in cases]))
    assert rows(actual.select("document.*")) == rows(
        documents(spark, [case[::2] for case in cases])
    )
    report = actual.where("document.doc_id IN (1, 4)").select(
        "n_lines", "deleted_lines"
    )
    assert rows(report) == [(0, ()), (4, (0, 1, 2, 3))]


def test_empty_table(spark):
    assert not rows(dedup_lines(documents(spark, [])))
