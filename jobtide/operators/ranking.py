"""Ranks, running totals, medians and top-N rows that never require a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    when,
)

from jobtide.operators.copies import COPIES, count_copies
from jobtide.operators.joins import null_safe_condition
from jobtide.workspace import checkpoint

PRECEDING = "preceding"
GROUP_TOTAL = "group_total"
TOP_ROWS_SHARDS = 256

Order = Sequence[Column | str]


def with_running_total(
    rows: DataFrame, order: Order, weight: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Add `preceding`, the total weight of the earlier rows in the group, and `group_total`.

    Rows are range-partitioned evenly, regardless of group size. Running totals are computed within
    each partition and then offset by the totals of the preceding partitions. `order` must have no
    ties within a group.
    """
    partitioned = rows.repartitionByRange(*by, *order)
    # Range bounds are sampled, so checkpoint to keep the partitioning stable.
    partitioned = checkpoint(
        partitioned.withColumns({"_range": spark_partition_id(), "_weight": weight})
    )
    partition_totals = partitioned.groupBy(*by, "_range").agg(
        F.sum("_weight").alias("_weight")
    )
    local_sums = partitioned.withColumn(
        PRECEDING, _preceding_weight([*by, "_range"], order)
    )
    with_offsets = (
        _with_group_offsets(local_sums, partition_totals, by)
        if by
        else _with_offsets(local_sums, partition_totals)
    )
    preceding = col(PRECEDING) + col("_offset")
    return with_offsets.select(*rows.columns, preceding.alias(PRECEDING), GROUP_TOTAL)


def with_row_number(
    rows: DataFrame,
    order: Order,
    name: str = "position",
    start: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group, or of the whole table, from `start` without gaps."""
    counted = with_running_total(rows, order, lit(1), by)
    return counted.select(
        *rows.columns, (col(PRECEDING) + start).cast("int").alias(name)
    )


def get_top_rows(rows: DataFrame, order: Order, count: int) -> DataFrame:
    """Return the top `count` rows with a 1-based `position`. Each task emits at most that many."""
    # The limit leaves a single sorted partition, so the generated ids are consecutive from 0.
    position = (monotonically_increasing_id() + 1).cast("int").alias("position")
    top_rows = (
        rows.orderBy(*order).limit(count).coalesce(1).sortWithinPartitions(*order)
    )
    return top_rows.select(position, "*")


def top_rows_per_group(
    rows: DataFrame,
    by: Sequence[str],
    order: Order,
    count: int,
    shards: int = TOP_ROWS_SHARDS,
) -> DataFrame:
    """Return the top `count` rows of each group with a 1-based `position`.

    The top rows are selected per partition and then per shard of partitions, so at most
    `shards * count` rows per group reach the final ranking. Pass `shards=1` to skip the
    intermediate step when groups are known to be small.
    """

    def rank_and_limit(candidates: DataFrame, group_keys: Sequence[str]) -> DataFrame:
        position = row_number().over(Window.partitionBy(*group_keys).orderBy(*order))
        return candidates.withColumn("position", position).where(
            col("position") <= count
        )

    if shards > 1:
        sharded = rows.withColumn("_shard", spark_partition_id() % shards)
        rows = rank_and_limit(sharded, [*by, "_shard"]).drop("_shard", "position")
    return rank_and_limit(rows, by)


def compute_exact_stats(
    rows: DataFrame, by: Sequence[str], value_column: str
) -> DataFrame:
    """Compute the `count`, `min`, exact `median` and `max` of the non-null values per group.

    Spark's `median` holds all values of a group in one task's memory. This instead counts each
    distinct value and finds the median from the cumulative counts.
    """
    value_counts = count_copies(
        rows.select(*by, value_column).dropna(subset=value_column)
    )
    ranked = with_running_total(value_counts, [value_column], col(COPIES), by)

    def value_at(index: Column) -> Column:
        contains_index = (col(PRECEDING) <= index) & (
            index < col(PRECEDING) + col(COPIES)
        )
        return F.max(when(contains_index, col(value_column)))

    lower, upper = (
        value_at(shiftright(col(GROUP_TOTAL) - offset, 1)) for offset in (1, 0)
    )
    return ranked.groupBy(*by).agg(
        F.sum(COPIES).alias("count"),
        F.min(value_column).alias("min"),
        (lower / 2 + upper / 2).alias("median"),
        F.max(value_column).alias("max"),
    )


def _preceding_weight(group_keys: Sequence[str], order: Order) -> Column:
    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("_weight").over(running_window) - col("_weight")


def _with_offsets(local_sums: DataFrame, partition_totals: DataFrame) -> DataFrame:
    """Add offsets for an ungrouped table. Collects at most one total per shuffle partition."""
    weights = dict(partition_totals.collect())
    ordered_weights = (
        weights.get(index, 0) for index in range(max(weights, default=0) + 1)
    )
    *offsets, total = accumulate(ordered_weights, initial=0)
    offset = lit(offsets).cast("array<bigint>")[col("_range")]
    return local_sums.withColumns(
        {"_offset": offset, GROUP_TOTAL: lit(total).cast("bigint")}
    )


def _with_group_offsets(
    local_sums: DataFrame, partition_totals: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add offsets for groups that span multiple partitions. Other groups need no adjustment."""
    join_keys = [*by, "_range"]
    group_window = Window.partitionBy(*by)
    key_aliases = [f"_of_{name}" for name in join_keys]
    spanning_groups = partition_totals.select(
        *[
            col(name).alias(alias)
            for name, alias in zip(join_keys, key_aliases, strict=True)
        ],
        _preceding_weight(by, ["_range"]).alias("_offset"),
        F.sum("_weight").over(group_window).alias("_total"),
        F.count("*").over(group_window).alias("_pieces"),
    ).where(col("_pieces") > 1)
    with_totals = local_sums.withColumn(
        GROUP_TOTAL, F.sum("_weight").over(Window.partitionBy(*join_keys))
    )
    # Only a partition's first and last groups can span partitions, so the broadcast has at most
    # two rows per shuffle partition.
    joined = with_totals.join(
        broadcast(spanning_groups), null_safe_condition(join_keys, key_aliases), "left"
    )
    return joined.fillna({"_offset": 0}).withColumn(
        GROUP_TOTAL, coalesce("_total", GROUP_TOTAL)
    )
