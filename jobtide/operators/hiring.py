"""Job counts by month, group and work type. `jobs` must have one row per job and group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import add_months, col, count, count_if, lag, when

from jobtide.functions.dates import utc_month


def monthly_counts(
    jobs: DataFrame, group_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return `job_count` and any `extra_aggs` per group and `month`, excluding undated jobs."""
    dated_jobs = jobs.dropna(subset="listed_time").withColumn(
        "month", utc_month("listed_time")
    )
    return dated_jobs.groupBy(*group_cols, "month").agg(
        count("*").alias("job_count"), *extra_aggs
    )


def with_previous_count(monthly_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add `previous_count`: the group's job count in the previous calendar month, or 0 if none.

    Each window partition has one row per month, regardless of the group's job count.
    """
    window = Window.partitionBy(*group_cols).orderBy("month")
    is_consecutive = lag("month").over(window) == add_months("month", -1)
    previous_count = when(is_consecutive, lag("job_count").over(window)).otherwise(0)
    return monthly_df.withColumn("previous_count", previous_count)


def count_job_types(jobs: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count total, full-time, contract and other jobs per group, plus remote jobs of any type."""
    full_time_count = count_if(col("work_type") == "FULL_TIME")
    contract_count = count_if(col("work_type") == "CONTRACT")
    return jobs.groupBy(*group_cols).agg(
        count("*").alias("job_count"),
        count_if("remote_allowed").alias("remote_jobs"),
        full_time_count.alias("full_time_jobs"),
        contract_count.alias("contract_jobs"),
        (count("*") - full_time_count - contract_count).alias("other_jobs"),
    )


def remote_shares(jobs: DataFrame) -> DataFrame:
    """Return `job_count`, `remote_jobs` and `remote_share` for each month."""
    monthly_df = monthly_counts(
        jobs, [], count_if("remote_allowed").alias("remote_jobs")
    )
    return monthly_df.withColumn("remote_share", col("remote_jobs") / col("job_count"))
