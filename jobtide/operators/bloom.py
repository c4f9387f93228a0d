"""Bloom filters stored as DataFrames of 64-bit words, so that they scale with the data.

A layout maps each value to its bits. A filter is built with a `bit_or` per word, which is partially
aggregated before the shuffle, and probed with an equi-join on the word index.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    concat_ws,
    explode,
    isnotnull,
    isnull,
    lit,
    md5,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from jobtide.functions.hashing import md5_modulo
from jobtide.operators.joins import look_up
from jobtide.operators.sizing import broadcast_if_small, stage_if_large

WORD_BITS = 64
BIT_INDEX_WIDTH = 6


@dataclass(frozen=True)
class PortableLayout:
    """A layout other systems can reproduce: hash `i` sets bit `MD5("<value>_<i>") mod size`."""

    size: int = 10_000
    hashes: int = 5

    def __post_init__(self) -> None:
        if self.hashes < 1:
            raise ValueError("a filter needs at least one hash")

    @property
    def marks_per_value(self) -> int:
        """The number of rows that `marks` returns per value: one for each hash function."""
        return self.hashes

    def marks(self, df: DataFrame, column: str) -> DataFrame:
        """Return one row per value and hash function, with its `word` index and bit `mask`."""
        exploded_df = df.withColumn("_index", explode(lit(list(range(self.hashes)))))
        position = md5_modulo(md5(concat_ws("_", column, "_index")), self.size)
        return exploded_df.select(column, position.alias("_at")).select(
            column,
            shiftright("_at", BIT_INDEX_WIDTH).alias("word"),
            _bit_mask(col("_at")).alias("mask"),
        )


@dataclass(frozen=True)
class BlockedLayout:
    """A layout with all bits of a value in one word, so one join probes a filter of any size.

    Based on Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
    """

    words: int
    hashes: int = 6
    marks_per_value: ClassVar[int] = 1

    @classmethod
    def for_values(cls, capacity: int, bits_per_value: int = 16) -> "BlockedLayout":
        """Size a layout for `capacity` values. The default false positive rate is about 0.4%."""
        return cls(max(1, math.ceil(capacity * bits_per_value / WORD_BITS)))

    def marks(self, df: DataFrame, column: str) -> DataFrame:
        """Return each value with its single `word` index and bit `mask`."""
        return df.select(column, self.word(column), self.mask(column))

    def word(self, column: str) -> Column:
        """Return the index of the word that a value hashes to."""
        return pmod(xxhash64(column), self.words).alias("word")

    def mask(self, column: str) -> Column:
        """Return the mask of the bits that a value sets in its word."""
        bit_masks = [
            _bit_mask(xxhash64(lit(index), column)) for index in range(self.hashes)
        ]
        return reduce(lambda a, b: a.bitwiseOR(b), bit_masks).alias("mask")


Layout = PortableLayout | BlockedLayout


def build(df: DataFrame, column: str, layout: Layout) -> DataFrame:
    """Build a filter from a column's non-null values, with `word` and `bits` per non-zero word."""
    masks = layout.marks(df.where(isnotnull(column)), column)
    return merge(masks.select("word", col("mask").alias("bits")))


def merge(filters_df: DataFrame) -> DataFrame:
    """Merge the unioned rows of several filters into one. The filters must share a layout."""
    return filters_df.groupBy("word").agg(bit_or("bits").alias("bits"))


def get_set_bit_positions(filter_df: DataFrame) -> DataFrame:
    """Return one `bit_position` row for each set bit in the filter."""
    bits = filter_df.withColumn("_bit", explode(sequence(lit(0), lit(WORD_BITS - 1))))
    position = col("word") * WORD_BITS + col("_bit")
    return bits.where(bit_get("bits", "_bit") == 1).select(
        position.alias("bit_position")
    )


def get_candidate_values(
    df: DataFrame, column: str, filter_df: DataFrame, layout: Layout
) -> DataFrame:
    """Return a column's distinct values that the filter may contain, hashing each only once."""
    masks = layout.marks(df.select(column).dropna().distinct(), column)
    matches = masks.join(broadcast_if_small(filter_df), "word").where(
        "bits & mask = mask"
    )
    if layout.marks_per_value > 1:
        matches = (
            matches.groupBy(column)
            .count()
            .where(col("count") == layout.marks_per_value)
        )
    return matches.select(column)


def probe(
    df: DataFrame, column: str, filter_df: DataFrame, layout: Layout, flag_col: str
) -> DataFrame:
    """Add `flag_col`: true for values in the filter and for false positives, false for null."""
    candidates = stage_if_large(
        get_candidate_values(df, column, filter_df, layout), "bloom-passing"
    )
    flagged_df = look_up(df, candidates.withColumn(flag_col, lit(True)), column)
    return flagged_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def unseen(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    column: str,
    filter_df: DataFrame,
    layout: Layout,
) -> DataFrame:
    """Anti-join `incoming_df` to `existing_df` on `column`, using the filter of `existing_df`.

    Only values that pass the filter are looked up in `existing_df`. The lookup eliminates false
    positives, so the result is exact.
    """
    candidates = stage_if_large(
        get_candidate_values(incoming_df, column, filter_df, layout), "bloom-suspects"
    )
    matches = (
        existing_df.select(column)
        .distinct()
        .join(broadcast_if_small(candidates), column, "semi")
    )
    matches = stage_if_large(matches, "bloom-confirmed").withColumn("_seen", lit(True))
    return (
        look_up(incoming_df, matches, column)
        .where(isnull("_seen"))
        .select(*incoming_df.columns)
    )


def _bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of `position`."""
    index = position.bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), index)
