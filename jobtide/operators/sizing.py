"""Table size and key skew estimates that operators use to choose an execution strategy."""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from jobtide.workspace import stage

# Sample enough rows that a key at the hot-key threshold appears about this many times.
SIGHTINGS_PER_HOT_VALUE = 100
# Assumed maximum stored row size, used to set the sampling fraction. Rows are counted only if the
# resulting sample is too small.
LARGE_ROW_BYTES = 1024

# The number of tasks for each hot key.
ShardCounts = dict[tuple, int]

_measured: WeakKeyDictionary[DataFrame, dict[tuple[str, ...], ShardCounts]] = (
    WeakKeyDictionary()
)


def estimate_input_bytes(rows: DataFrame, files_only: bool = False) -> int:
    """Estimate the total stored size of the inputs of `rows`.

    The result is very large if Spark has no size statistics for an input. `files_only` excludes
    inputs without a reliable size, such as a streaming micro-batch.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    inputs = [leaves.apply(index) for index in range(leaves.size())]
    if files_only:
        inputs = [node for node in inputs if node.nodeName() == "LogicalRelation"]
    return sum(int(node.stats().sizeInBytes()) for node in inputs)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the inputs of `rows` are within `spark.sql.autoBroadcastJoinThreshold`.

    That bounds `rows` itself as long as it filters, reduces or labels its inputs. To learn the size
    of a small result of large inputs, pass it through `sized`.
    """
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimate_input_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def stage_if_large(rows: DataFrame, label: str) -> DataFrame:
    """Stage `rows` if its inputs are too large to broadcast, so its own size can be checked."""
    return rows if fits_broadcast(rows) else stage(rows, label)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to `rows` if it passes `fits_broadcast`."""
    return broadcast(rows) if fits_broadcast(rows) else rows


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, amount: int, per_task: int) -> int:
    """Estimate how many tasks are needed to sort or group `amount` rows or bytes in memory.

    Adaptive query execution sizes partitions by compressed bytes, a poor proxy for memory use, and
    never uses more tasks than there are shuffle partitions.
    """
    return max(get_shuffle_partitions(spark), math.ceil(amount / per_task))


def find_hot_keys(rows: DataFrame, key: Sequence[str]) -> ShardCounts:
    """Return the shard count for each key with more than half an average partition's rows.

    There are at most about twice as many hot keys as shuffle partitions, regardless of data size.
    One pass profiles `key` together with all ID columns, and the results are cached per DataFrame.
    """
    cached = _measured.setdefault(rows, {})
    if tuple(key) not in cached:
        id_keys = [(name,) for name in rows.columns if name.endswith("_id")]
        cached |= _measure(rows, sorted({tuple(key), *id_keys} - cached.keys()))
    return cached[tuple(key)]


def _measure(
    rows: DataFrame, keys: list[tuple[str, ...]]
) -> dict[tuple[str, ...], ShardCounts]:
    max_shards = 2 * get_shuffle_partitions(rows.sparkSession)
    target_size = max_shards * SIGHTINGS_PER_HOT_VALUE
    # Emit each sampled row once per key, plus once with index -1 to count the sample size.
    key_index = explode(sequence(lit(-1), lit(len(keys) - 1)))
    key_structs = [when(col("_which") == i, struct(*key)) for i, key in enumerate(keys)]

    def sample_top_counts(row_count: float) -> list[Row]:
        sample = rows.select(*{name for key in keys for name in key})
        sample = sample.sample(
            target_size / max(target_size, row_count), seed=0
        ).withColumn("_which", key_index)
        key_counts = sample.groupBy("_which", *key_structs).agg(
            F.count("*").alias("_seen")
        )
        return key_counts.orderBy(desc("_seen"), "_which").take(
            1 + max_shards * len(keys)
        )

    min_rows = estimate_input_bytes(rows) / LARGE_ROW_BYTES
    top_counts = sample_top_counts(min_rows)
    if min_rows > target_size and (
        not top_counts or top_counts[0]["_seen"] < target_size / 2
    ):
        top_counts = sample_top_counts(rows.count())

    shard_counts = {key: {} for key in keys}
    sample_size = top_counts[0]["_seen"] if top_counts else 0
    for i, *key_values, count in top_counts[1:]:
        if max_shards < sample_size < count * max_shards:
            shard_counts[keys[i]][_to_hashable(key_values[i])] = math.ceil(
                count * max_shards / sample_size
            )
    return shard_counts


def _to_hashable(values: Sequence) -> tuple:
    return tuple(tuple(value) if isinstance(value, list) else value for value in values)
