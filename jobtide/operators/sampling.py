"""Seeded, deterministic samples and splits that are independent of row order and partitioning.

Fixed-size samples keep the rows with the lowest pseudo-random priorities. This makes the reservoirs
mergeable: sampling a union is equivalent to sampling its parts' samples, whatever the parts' sizes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from jobtide.functions.hashing import seeded_hash, row_hash, uniform
from jobtide.operators.copies import (
    COPY_NUMBER,
    greatest_per_key,
    count_copies,
    expand_copies,
)
from jobtide.operators.joins import null_safe_condition
from jobtide.operators.ranking import top_rows_per_group
from jobtide.workspace import stage

DEFAULT_SEED = 1234
TRAIN, TEST = "train", "test"


def bernoulli_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each row with probability `fraction`. Duplicate rows are sampled independently."""
    if not 0 <= fraction <= 1:
        raise ValueError("fraction must be between 0 and 1")
    random_value = uniform("sample", seed, row_hash(*df.columns), COPY_NUMBER)
    return (
        expand_copies(count_copies(df)).where(random_value < fraction).drop(COPY_NUMBER)
    )


def assign_split(
    key: str, train_fraction: float = 0.8, seed: int = DEFAULT_SEED
) -> Column:
    """Assign `train` or `test` by hashing the key, so that no key appears in both splits."""
    return when(uniform("split", seed, key) < train_fraction, TRAIN).otherwise(TEST)


def reservoir(df: DataFrame, size: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample `size` rows (or all, if fewer) uniformly without replacement. No key is required."""
    return (
        _with_row_priority(df, "reservoir", seed)
        .orderBy("_ticket")
        .limit(size)
        .drop("_ticket")
    )


def two_stage_reservoir_sample(
    group_keys: DataFrame,
    build_rows: Callable[[DataFrame], DataFrame],
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reservoir-sample a table that is expensive to build, building only the sampled groups.

    The first stage sets each group's row quota, and the second samples rows within each group.
    Overall, every row has the same inclusion probability.

    Args:
        group_keys: All rows of the table, projected to its grouping columns.
        build_rows: Takes at most `size` groups and returns the full rows of at least those groups.
    """
    group_cols = group_keys.columns
    quotas = stage(
        count_copies(reservoir(group_keys, size, seed), "_quota"), "drawn-groups"
    )
    candidates = _with_row_priority(build_rows(quotas), "member", seed)
    ranked = top_rows_per_group(candidates, group_cols, ["_ticket"], size)
    sampled_groups = quotas.withColumnsRenamed(
        {name: f"_drawn_{name}" for name in group_cols}
    )
    within_quota = null_safe_condition(group_cols, sampled_groups.columns[:-1]) & (
        col("position") <= col("_quota")
    )
    return ranked.join(sampled_groups, within_quota, "semi").drop("position", "_ticket")


def key_priority(key: str, seed: int = DEFAULT_SEED) -> Column:
    """Return the key's pseudo-random sampling priority. Samples keep the lowest values."""
    return seeded_hash("reservoir", seed, key)


def sample_distinct_keys(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` distinct keys uniformly, regardless of frequency, returning one row per key."""
    deduplicated = greatest_per_key(df.dropna(subset=key), [key], by=())
    return deduplicated.orderBy(key_priority(key, seed), key).limit(size)


def update_reservoir(
    current_sample: DataFrame,
    new_rows: DataFrame,
    key: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Merge `new_rows` into `current_sample`, as if `sample_distinct_keys` ran on all rows so far.

    Once the reservoir is full, new rows above its maximum priority are filtered out first.
    """
    priority = key_priority(key, seed)
    count, max_priority = current_sample.agg(F.count("*"), F.max(priority)).first()
    candidates = new_rows.where(priority <= max_priority) if count >= size else new_rows
    return sample_distinct_keys(current_sample.unionByName(candidates), key, size, seed)


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `size` rows per group, or all rows of a smaller group. `key` must be unique."""
    return top_rows_per_group(df, by, [key_priority(key, seed), key], size).drop(
        "position"
    )


def _with_row_priority(df: DataFrame, salt: str, seed: int) -> DataFrame:
    """Add `_ticket`, a pseudo-random priority that differs even between duplicate rows."""
    priority = seeded_hash(salt, seed, row_hash(*df.columns), COPY_NUMBER)
    return (
        expand_copies(count_copies(df))
        .withColumn("_ticket", priority)
        .drop(COPY_NUMBER)
    )
