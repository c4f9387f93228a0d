"""Privacy checks and anonymization to prevent re-identification of jobs in shared data."""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    least,
    lit,
    when,
)

from jobtide.functions.hashing import laplace_noise
from jobtide.operators.joins import look_up
from jobtide.schemas import TEXT, columns
from jobtide.sources.inline import create_inline_table
from jobtide.workspace import stage


def audit_groups(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    sensitive_column: str,
    min_rows: int,
    min_distinct: int,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute independent `k_anonymous` and `l_diverse` flags for each quasi-identifier group.

    The flags are based on `row_count` and `diversity`, the number of distinct sensitive values. Any
    `extra_aggs` are computed in the same pass.
    """
    row_count = count("*")
    diversity = count_distinct(sensitive_column)
    return df.groupBy(*quasi_identifiers).agg(
        row_count.alias("row_count"),
        diversity.alias("diversity"),
        (row_count >= min_rows).alias("k_anonymous"),
        (diversity >= min_distinct).alias("l_diverse"),
        *extra_aggs,
    )


def anonymous_groups(
    df: DataFrame, quasi_identifiers: Sequence[str], min_rows: int
) -> DataFrame:
    """Return the groups with at least `min_rows` rows, along with their `row_count`."""
    counts = df.groupBy(*quasi_identifiers).agg(count("*").alias("row_count"))
    return counts.where(col("row_count") >= min_rows)


def diverse_groups(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    sensitive_column: str,
    min_distinct: int,
    exact: bool = True,
) -> DataFrame:
    """Return the groups whose `diversity` (distinct sensitive values) is at least `min_distinct`.

    `exact=False` uses a HyperLogLog sketch per group, saving one of the exact count's two shuffles.
    """
    diversity = (
        count_distinct(sensitive_column)
        if exact
        else approx_count_distinct(sensitive_column)
    )
    counts = df.groupBy(*quasi_identifiers).agg(diversity.alias("diversity"))
    return counts.where(col("diversity") >= min_distinct)


def suppress_unsafe(
    df: DataFrame,
    quasi_identifiers: Sequence[str],
    sensitive_column: str,
    min_rows: int,
    min_distinct: int,
) -> DataFrame:
    """Null out the quasi-identifiers of rows whose group fails k-anonymity or l-diversity.

    Keeps every row's sensitive value, adds `suppressed`, and drops all other columns. Rows with a
    null quasi-identifier are always suppressed.
    """
    records = df.select(*quasi_identifiers, sensitive_column)
    audited = audit_groups(
        records, quasi_identifiers, sensitive_column, min_rows, min_distinct
    )
    safe_groups = audited.where("k_anonymous AND l_diverse").select(
        *quasi_identifiers, "k_anonymous"
    )
    is_suppressed = isnull("k_anonymous")
    anonymized = look_up(
        records, stage(safe_groups, "safe-groups"), quasi_identifiers
    ).select(
        *[when(~is_suppressed, col(name)).alias(name) for name in quasi_identifiers],
        sensitive_column,
        is_suppressed.alias("suppressed"),
    )
    # Sort so that rows cannot be re-identified from their original id order.
    return anonymized.sortWithinPartitions(*anonymized.columns)


def add_laplace_noise(
    df: DataFrame, value_column: str, epsilon: float, secret: str | None = None
) -> DataFrame:
    """Add Laplace noise of scale `1 / epsilon` to `value_column` of a single-row DataFrame.

    The scale ignores the sensitivity of the statistic, so this is not differentially private. Use
    `private_means` for differential privacy.
    """
    return _materialize_with_noise(
        df, value_column, lit(1 / _validate_epsilon(epsilon)), secret
    )


def private_means(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    bounds: tuple[float, float],
    epsilon: float,
    secret: str | None = None,
) -> DataFrame:
    """Compute `count`, `noise_scale` and `noisy_mean` per group using the Laplace mechanism.

    Values are clipped to `bounds` and counts are public, so a mean's sensitivity is the range
    divided by the count (Dwork, McSherry, Nissim and Smith, 2006). Every call without a `secret`
    draws new noise and spends another `epsilon` of the privacy budget. Pass a `secret` only to
    reproduce a release of the same data.
    """
    low, high = bounds
    if low >= high:
        raise ValueError("the lower bound must lie below the upper bound")
    clipped = least(greatest(col(value_column), lit(low)), lit(high))
    means = (
        df.dropna(subset=value_column)
        .groupBy(*by)
        .agg(
            count("*").alias("count"),
            ((high - low) / count("*") / _validate_epsilon(epsilon)).alias(
                "noise_scale"
            ),
            avg(clipped).alias("noisy_mean"),
        )
    )
    return _materialize_with_noise(means, "noisy_mean", col("noise_scale"), secret, by)


def _materialize_with_noise(
    df: DataFrame,
    value_column: str,
    scale: Column,
    secret: str | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add one noise sample per group to `value_column` and materialize the result.

    The secret seeds the noise, so a retried task cannot leak a second sample. It is passed as a
    table row to keep it out of query plans and event logs.
    """
    secret_df = create_inline_table(
        df.sparkSession, [(secret or secrets.token_hex(32),)], columns(key=TEXT)
    )
    noisy_value = col(value_column) + laplace_noise(scale, secret_df.scalar(), *by)
    return stage(df.withColumn(value_column, noisy_value), "release")


def _validate_epsilon(epsilon: float) -> float:
    if epsilon <= 0:
        raise ValueError("epsilon must be positive")
    return epsilon
