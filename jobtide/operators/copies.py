"""Count, deduplicate and re-expand duplicate rows and keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    first,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

from jobtide.functions.hashing import fingerprint
from jobtide.operators.sizing import get_shuffle_partitions

COPIES = "copies"
COPY_NUMBER = "copy_number"
COPIES_PER_CHUNK = 100_000


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name, optionally filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=fill_missing), dfs)


def count_copies(rows: DataFrame, output_col: str = COPIES) -> DataFrame:
    """Return each distinct row with its number of occurrences."""
    return rows.groupBy(*rows.columns).agg(count("*").alias(output_col))


def expand_copies(
    counts_df: DataFrame, chunk_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Invert `count_copies`, numbering the copies of each row from 0 in `copy_number`.

    A row with more than `chunk_size` copies is expanded across multiple tasks.
    """
    last_index = col(COPIES) - 1
    first_chunks = counts_df.withColumn("_start", lit(0).cast("bigint"))
    remaining_offsets = sequence(
        lit(chunk_size).cast("bigint"), last_index, lit(chunk_size)
    )
    remaining_chunks = (
        counts_df.where(col(COPIES) > chunk_size)
        .withColumn("_start", explode(remaining_offsets))
        .repartition(get_shuffle_partitions(counts_df.sparkSession))
    )
    copy_numbers = sequence(
        "_start", least(col("_start") + (chunk_size - 1), last_index)
    )
    chunks = first_chunks.unionByName(remaining_chunks)
    return chunks.withColumn(COPY_NUMBER, explode(copy_numbers)).drop("_start", COPIES)


def fingerprint_text_columns(rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Replace string columns not in `keep_cols` with a fingerprint for equality comparisons."""
    text_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "string" and name not in keep_cols
    ]
    return (
        rows.withColumns(fingerprint("_text", *text_cols)).drop(*text_cols)
        if text_cols
        else rows
    )


def distinct_rows(
    rows: DataFrame, keep_cols: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `rows.distinct().select(keep_cols)` without shuffling unselected string columns.

    `passthrough_cols` lists selected columns that are derived from the others. They are not
    compared, so Spark can prune any that are unused downstream.
    """
    rows = fingerprint_text_columns(rows, keep_cols)
    if not passthrough_cols:
        return rows.distinct().select(*keep_cols)
    first_values = [first(name).alias(name) for name in passthrough_cols]
    return (
        rows.groupBy(*rows.drop(*passthrough_cols).columns)
        .agg(*first_values)
        .select(*keep_cols)
    )


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key, ordered by `by` and then the other columns, nulls lowest.

    Partial aggregation emits one row per key per task, so a key may have any number of versions.
    """
    return _extreme_row_per_key(rows, key, by, F.max)


def min_row_per_key(
    rows: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, using the same ordering as `greatest_per_key`."""
    return _extreme_row_per_key(rows, key, by, F.min)


def collect_sorted_lists(
    rows: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect non-null values into a sorted array per key. Deduplicate first to bound its size."""
    return rows.groupBy(key).agg(sort_array(collect_list(value_col)).alias(output_col))


def collect_sorted_sets(
    rows: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Collect distinct non-null values into a sorted array per key."""
    return rows.groupBy(key).agg(sort_array(collect_set(value_col)).alias(output_col))


def _extreme_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    order_cols = [*by, *[name for name in rows.columns if name not in (*key, *by)]]
    if not order_cols:
        return rows.distinct()
    if len(order_cols) == 1:
        # A scalar can use hash aggregation, whereas a struct requires sort aggregation.
        deduped_df = rows.groupBy(*key).agg(
            agg_func(col(order_cols[0])).alias(order_cols[0])
        )
    else:
        deduped_df = rows.groupBy(*key).agg(
            agg_func(struct(*order_cols)).alias("_winner")
        )
        deduped_df = deduped_df.select(*key, "_winner.*")
    return deduped_df.select(*rows.columns)
