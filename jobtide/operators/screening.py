"""Selective joins and merges that use Bloom filters to avoid shuffling unaffected rows."""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, get, isnull

from jobtide.operators import bloom
from jobtide.operators.bloom import BlockedLayout
from jobtide.operators.copies import COPIES, count_copies
from jobtide.operators.sizing import fits_broadcast
from jobtide.workspace import stage

# 16 MB, enough for 8 million keys.
MAX_FILTER_WORDS = 2**21


def bloom_filtered_join(
    left: DataFrame,
    right: DataFrame,
    key: list[str],
    how: Literal["inner", "left", "anti"] = "inner",
) -> DataFrame:
    """Compute `left.join(right, key, how)`, where `right` is a materialized table.

    If `right` is too large to broadcast, a Bloom filter on its first join key column may still be
    small enough. In that case, only the `left` rows that pass the filter are shuffled. Input sizes
    affect the plan but not the result.
    """
    if fits_broadcast(right):
        return left.join(broadcast(right), key, how)
    layout = BlockedLayout.for_values(right.count())
    if layout.words > MAX_FILTER_WORDS:
        return left.join(right, key, how)
    may_match = _might_contain(right, key[0], layout)
    joined = left.where(may_match).join(right, key, how)
    if how == "inner":
        return joined
    return joined.unionByName(left.where(~may_match), allowMissingColumns=True)


def merge_duplicate_keys(
    df: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute `merge(df)`, where `merge` works per key and leaves rows with unique keys unchanged.

    A first pass over the key column builds a Bloom filter of duplicate keys. Only rows that pass it
    are sent to `merge` and shuffled. False positives are harmless, as they have nothing to merge with.
    """
    if fits_broadcast(df):
        return merge(df)
    key_counts = count_copies(df.select(key).dropna())
    duplicate_keys = stage(
        key_counts.where(col(COPIES) > 1).select(key), "repeated-keys"
    )
    layout = BlockedLayout.for_values(duplicate_keys.count())
    if layout.words > MAX_FILTER_WORDS:
        return merge(df)
    may_be_duplicate = isnull(key) | _might_contain(duplicate_keys, key, layout)
    return df.where(~may_be_duplicate).unionByName(merge(df.where(may_be_duplicate)))


def _might_contain(df: DataFrame, column: str, layout: BlockedLayout) -> Column:
    nonzero_words = bloom.build(df, column, layout).toArrow()
    words = np.zeros(layout.words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    # A scalar subquery sends the filter to the tasks without embedding it in the plan as a literal.
    bloom_filter = df.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    word = get(bloom_filter, layout.word(column).cast("int"))
    mask = layout.mask(column)
    return word.bitwiseAND(mask) == mask
