"""Approximate counts over sliding windows in logarithmic space (the DGIM algorithm).

Uses the exponential histogram of Datar, Gionis, Indyk and Motwani, "Maintaining Stream Statistics
over Sliding Windows" (2002): events are grouped, newest first, into one or two buckets each of
size 1, 2, 4 and so on, and a bucket stores only its size and its latest timestamp.

The paper inserts events sequentially. Here the buckets are computed in parallel, because their
sizes depend only on the event count: `n` events have one bucket of size `2**j` for each bit `j` of
`n + 1` below its most significant bit, and a second one where that bit is set. A running total then
locates the timestamp of the event at which each bucket starts.

Buckets have the same columns as events, `time` and `size`, so a histogram is updated incrementally
by rebuilding it from the union of its buckets and the new events.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    inline,
    length,
    lit,
    sequence,
    shiftright,
    struct,
)

from jobtide.operators.ranking import GROUP_TOTAL, PRECEDING, with_running_total


def build_buckets(
    events: DataFrame, group_cols: Sequence[str], now: int, span: int
) -> DataFrame:
    """Build each group's buckets from the events in the window `(now - span, now]`.

    Args:
        events: Rows with `group_cols`, an integer `time`, and `size`, the event count at that time.
    """
    window_events = events.where((col("time") > now - span) & (col("time") <= now))
    event_counts = window_events.groupBy(*group_cols, "time").agg(
        F.sum("size").alias("_events")
    )
    ranked_df = with_running_total(
        event_counts, [desc("time")], col("_events"), group_cols
    )

    first_rank = col(PRECEDING)
    end_rank = col(PRECEDING) + col("_events")
    # A bucket of size s starts at a rank from s - 1 to 3s - 2, so only a few levels need checking.
    min_level = greatest(_highest_bit(first_rank + 1) - 1, lit(0))
    candidates = ranked_df.withColumn(
        "_level", explode(sequence(min_level, _highest_bit(end_rank)))
    )
    candidates = candidates.withColumn("_twin", explode(lit([0, 1])))

    total_plus_one = col(GROUP_TOTAL) + 1
    size = call_function("shiftleft", lit(1).cast("bigint"), col("_level"))
    bucket_exists = (2 * size <= total_plus_one) & (
        col("_twin") <= bit_get(total_plus_one, "_level")
    )
    bucket_start = (size - 1) + total_plus_one % size + col("_twin") * size
    buckets = candidates.where(
        bucket_exists & (first_rank <= bucket_start) & (bucket_start < end_rank)
    )
    return buckets.select(*group_cols, "time", size.alias("size"))


def estimated_count() -> Column:
    """Return an aggregate that estimates a window's event count from its buckets, within 50%.

    The oldest bucket, which has the largest size, may extend past the window, so half is counted.
    """
    estimate = F.sum("size") - shiftright(F.max("size"), 1)
    return coalesce(estimate, lit(0)).alias("estimated_count")


def estimate_windows(
    buckets: DataFrame,
    group_cols: Sequence[str],
    now: int,
    spans: Mapping[int, int],
    label_col: str,
) -> DataFrame:
    """Return `estimated_count` and `bucket_count` for each group and non-empty window.

    Args:
        spans: Maps each value of `label_col` to its window length.
    """
    windows = [
        struct(
            lit(label).alias(label_col), lit(now - span).cast("bigint").alias("_start")
        )
        for label, span in spans.items()
    ]
    return (
        buckets.select("*", inline(array(*windows)))
        .where(col("time") > col("_start"))
        .groupBy(*group_cols, label_col)
        .agg(estimated_count(), count("*").cast("int").alias("bucket_count"))
    )


def _highest_bit(number: Column) -> Column:
    return length(F.bin(number)) - 1
