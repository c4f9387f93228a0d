"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from jobtide.sources.inline import create_inline_table

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc_order text_hash document node leader part start end line score kept block training"
    " n_words piece length offset row host path word segment"
).split()


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from `rows`, coalesced to three partitions."""
    return create_inline_table(spark, rows, StructType.fromDDL(schema)).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (id, text) pairs, with extra columns that clash with internal names."""
    return with_clashing_columns(table(spark, rows, "doc_id long, text string"))


def generate_text(seed: object, length: int) -> str:
    """Generate `length` random words whose sequences are effectively unique to `seed`."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(length))


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text`."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER))


def shingles_of(text: str | None) -> frozenset[tuple]:
    words = words_of(text)
    starts = range(max(1, len(words) - 4)) if words else ()
    return frozenset(tuple(words[start : start + 5]) for start in starts)


def brute_force_components(texts: list[str | None], threshold: str) -> list[int]:
    """Return the lowest index in each text's connected component, using all-pairs Jaccard."""
    shingle_sets, labels = [*map(shingles_of, texts)], list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        a, b = shingle_sets[i], shingle_sets[j]
        if a and len(a & b) >= Fraction(threshold) * len(a | b):
            merged = {labels[i], labels[j]}
            labels = [min(merged) if label in merged else label for label in labels]
    return labels
