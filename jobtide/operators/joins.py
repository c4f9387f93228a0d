"""Skew-aware equi-joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
never splits the right side of a left join. It therefore misses joins to per-job or per-company
aggregates, which are the common case here. Each join below uses one of three strategies:

* Broadcast join, if the right side's inputs are small enough. The left side is not shuffled.
* Plain join, if there are no hot keys.
* Salted join otherwise. Each hot key is split into shards in proportion to its row count, and only
  the matching rows on the other side are replicated to every shard.

The strategy affects how work is distributed, never the result.
"""

from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    first,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from jobtide.operators.sizing import (
    ShardCounts,
    fits_broadcast,
    find_hot_keys,
    estimate_input_bytes,
    estimate_task_count,
)
from jobtide.schemas import INT, columns
from jobtide.sources.inline import create_inline_table

JoinKey = str | Sequence[str]
JoinType = Literal["left", "inner"]

# Compressed text takes about 50x its stored size in a task that both groups and sorts it.
STORED_BYTES_PER_TASK = 2**23


class JoinChain:
    """Join one DataFrame to several others on the same key, shuffling it only once.

    Args:
        like: A cheaper proxy with the same key distribution as `df`, such as the raw table that
            `df` was cleaned from. It is only scanned if some join is too large to broadcast.
    """

    def __init__(self, df: DataFrame, key: JoinKey, like: DataFrame | None = None):
        self._rows = df
        self._key = [key] if isinstance(key, str) else list(key)
        self._like = df if like is None else like
        # Keys that are not hot in `like` but became hot through fan-out in an earlier join.
        self._multiplied: ShardCounts = {}

    def prepare(self, transform: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a pre-join transform that groups rows within each key, such as deduplication.

        If no key is hot, the transform and the joins share one shuffle. Otherwise the transform
        has its own shuffle, preceded by map-side aggregation.
        """
        self._rows = transform(
            repartition_if_beneficial(
                self._rows, self._key, estimate_partition_count(self._like), self._like
            )
        )
        return self

    def prepare_with(
        self,
        transform: Callable[[DataFrame, list[str]], DataFrame],
        lookup_df: DataFrame,
        secondary_key: str,
    ) -> Self:
        """Apply a transform as in `prepare`, and join `lookup_df` in the same shuffle.

        `lookup_df` must have one row per join key and `secondary_key`. Joining on the extra column
        would cause another shuffle, so the lookup rows are unioned in and sorted first, and a
        window copies their values to the matching rows. Matching is null-safe. Hot keys are
        sharded by `secondary_key`, so no single combination of the two keys should be hot.

        `transform` must preserve all columns. It also receives the lookup column names, which it
        should pass through without comparing, so that Spark can prune the unused ones.
        """
        partition_cols, left_cols = self._key, self._rows.columns
        lookup_cols = [
            name
            for name in lookup_df.columns
            if name not in (*partition_cols, secondary_key)
        ]
        union_df = self._rows.withColumn("_own", lit(True)).unionByName(
            lookup_df.withColumn("_own", lit(False)), allowMissingColumns=True
        )
        if self._measured:
            union_df = _with_shard_count(
                union_df, partition_cols, self._measured, "_count"
            )
            shard = pmod(xxhash64(secondary_key), col("_count")).cast("int")
            union_df = union_df.withColumn("_shard", shard).drop("_count")
            partition_cols, left_cols = [*partition_cols, "_shard"], [
                *left_cols,
                "_shard",
            ]
        # Put these columns first so that the window can reuse the ordering of a sort aggregation.
        union_df = union_df.select(
            *dict.fromkeys([*partition_cols, secondary_key, "_own", *union_df.columns])
        )
        prepared_df = transform(
            union_df.repartition(estimate_partition_count(self._like), *partition_cols),
            lookup_cols,
        )
        window = Window.partitionBy(*partition_cols, secondary_key).orderBy("_own")
        running_window = window.rowsBetween(Window.unboundedPreceding, 0)
        enriched_df = prepared_df.withColumns(
            {name: first(name).over(running_window) for name in lookup_cols}
        )
        self._rows = enriched_df.where("_own").select(*left_cols, *lookup_cols)
        return self

    def look_up(self, lookup_df: DataFrame, how: JoinType = "left") -> Self:
        """Join a table with one or a few rows per key, such as a dimension or an aggregate."""
        return self._join(lookup_df, how, None)

    def join(
        self, right_df: DataFrame, how: JoinType = "left", like: DataFrame | None = None
    ) -> Self:
        """Join a table that may also have hot keys. Every key in `like` must be in `right_df`."""
        return self._join(right_df, how, right_df if like is None else like)

    def then_on(self, key: JoinKey) -> "JoinChain":
        """Continue the chain with a different join key from the original DataFrame."""
        next_chain = JoinChain(self.rows(), key, self._like)
        if self._multiplied:
            with_counts = _with_shard_count(
                self._like, self._key, self._multiplied, "_count"
            )
            affected_keys = (
                with_counts.where("_count > 1")
                .groupBy(*next_chain._key)
                .agg(F.max("_count"))
            )
            top_keys = affected_keys.orderBy(affected_keys[-1].desc()).take(
                sum(self._multiplied.values())
            )
            next_chain._multiplied = {tuple(row[:-1]): row[-1] for row in top_keys}
        return next_chain

    def rows(self) -> DataFrame:
        """Return the joined DataFrame."""
        return self._rows.drop("_shard")

    @cached_property
    def _measured(self) -> ShardCounts:
        return find_hot_keys(self._like, self._key)

    def _join(
        self, right_df: DataFrame, how: JoinType, right_like: DataFrame | None
    ) -> Self:
        key = self._key
        if fits_broadcast(right_df):
            self._rows = self._rows.join(broadcast(right_df), key, how)
            return self

        right_df = right_df.dropna(subset=key)
        join_cols = key
        if left_shards := _max_shard_counts(self._measured, self._multiplied):
            if "_shard" not in self._rows.columns:
                self._rows = _add_salt(self._rows, key, left_shards, "_shard")
            right_df = _replicate_to_shards(right_df, key, left_shards, "_shard")
            join_cols = [*key, "_shard"]

        right_hot_keys = {} if right_like is None else find_hot_keys(right_like, key)
        if right_shards := {
            value: count for value, count in right_hot_keys.items() if None not in value
        }:
            self._rows = _grid_salted_join(
                self._rows, right_df, key, join_cols, right_shards, how
            ).drop("_shard")
            self._multiplied = _max_shard_counts(self._multiplied, right_shards)
        else:
            self._rows = self._rows.join(right_df, join_cols, how)
        return self


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate the shuffle partition count for a table of wide rows and anything joined to it."""
    return estimate_task_count(
        df.sparkSession,
        estimate_input_bytes(df, files_only=True),
        STORED_BYTES_PER_TASK,
    )


def repartition_if_beneficial(
    df: DataFrame,
    key: Sequence[str],
    num_partitions: int,
    like: DataFrame | None = None,
) -> DataFrame:
    """Repartition by `key` so later steps share one shuffle, unless the data is small or skewed."""
    like = df if like is None else like
    if fits_broadcast(like) or find_hot_keys(like, key):
        return df
    return df.repartition(num_partitions, *key)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: JoinKey,
    how: JoinType = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one or a few rows per key, handling skew in `df`."""
    return JoinChain(df, key, like).look_up(lookup_df, how).rows()


def skew_join(
    left_df: DataFrame, right_df: DataFrame, key: JoinKey, how: JoinType = "left"
) -> DataFrame:
    """Join two DataFrames on `key`, handling hot keys on either side."""
    return JoinChain(left_df, key).join(right_df, how).rows()


def split_hot_keys(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with regular keys and rows with hot keys, in that order."""
    shard_counts = find_hot_keys(df, key)
    if not shard_counts:
        return df, df.limit(0)
    with_counts = _with_shard_count(df, key, shard_counts, "_count")
    return with_counts.where("_count = 1").drop("_count"), with_counts.where(
        "_count > 1"
    ).drop("_count")


def null_safe_condition(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    """Build a null-safe equi-join condition over pairs of columns."""
    conditions = [
        col(a).eqNullSafe(col(b)) for a, b in zip(left_cols, right_cols, strict=True)
    ]
    return reduce(lambda a, b: a & b, conditions)


def _max_shard_counts(a: ShardCounts, b: ShardCounts) -> ShardCounts:
    return {value: max(a.get(value, 1), b.get(value, 1)) for value in a | b}


def _grid_salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: list[str],
    join_cols: list[str],
    right_shards: ShardCounts,
    how: JoinType,
) -> DataFrame:
    """Join with the right side's hot keys also salted, matching each row pair in one grid cell."""
    replicated_df = _replicate_to_shards(
        left_df, key, right_shards, "_part", count="_parts"
    )
    salted_df = _add_salt(right_df, key, right_shards, "_part").withColumn(
        "_matched", lit(True)
    )
    joined_df = replicated_df.join(salted_df, [*join_cols, "_part"], how)
    # A right-side hot key always has matches, so drop the unmatched rows from its empty shards.
    return joined_df.where("_matched OR _parts = 1").drop("_part", "_parts", "_matched")


def _add_salt(
    df: DataFrame, key: list[str], shard_counts: ShardCounts, salt_col: str
) -> DataFrame:
    """Assign each row to one of its key's shards, based on its row hash and partition ID.

    The hash spreads a key concentrated in one partition, and the partition ID spreads exact
    duplicates. A retried task assigns the same salts.
    """
    with_counts = _with_shard_count(df, key, shard_counts, "_count")
    salt_hash = F.hash(*df.columns).cast("bigint") + spark_partition_id()
    return with_counts.withColumn(
        salt_col, pmod(salt_hash, col("_count")).cast("int")
    ).drop("_count")


def _replicate_to_shards(
    df: DataFrame,
    key: list[str],
    shard_counts: ShardCounts,
    salt_col: str,
    count: str = "_count",
) -> DataFrame:
    """Replicate each row to all its key's shards. Set `count` to keep a shard count column."""
    with_counts = _with_shard_count(df, key, shard_counts, count)
    return with_counts.withColumn(
        salt_col, explode(sequence(lit(0), col(count) - 1))
    ).drop("_count")


def _with_shard_count(
    df: DataFrame, key: list[str], shard_counts: ShardCounts, output_col: str
) -> DataFrame:
    hot_key_types = {f"_hot_{column}": df.schema[column].dataType for column in key}
    hot_key_rows = [(*value, count) for value, count in shard_counts.items()]
    hot_keys_df = create_inline_table(
        df.sparkSession, hot_key_rows, columns(**hot_key_types, **{output_col: INT})
    )
    # Safe to broadcast: the result of `find_hot_keys` is bounded by the shuffle partition count.
    with_counts = df.join(
        broadcast(hot_keys_df), null_safe_condition(key, list(hot_key_types)), "left"
    )
    return with_counts.drop(*hot_key_types).fillna({output_col: 1})
