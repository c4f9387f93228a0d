"""Salary aggregations: offers, ranges, trends and skill premiums.

Functions that take `jobs` expect one row per job, or per job and industry, with `annual_salary`.
Zeros and outliers are included; jobs without a salary are excluded.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    create_map,
    explode,
    lit,
    percentile_approx,
    regr_slope,
    try_divide,
    unix_micros,
    when,
)

from jobtide.functions.aggregates import correlation, has_multiple_values
from jobtide.functions.dates import SECONDS_PER_DAY, epoch_seconds, utc_month
from jobtide.functions.pay import annual_salary
from jobtide.functions.text import null_to_unknown
from jobtide.operators.copies import count_copies
from jobtide.operators.joins import look_up
from jobtide.operators.merging import get_first_offers
from jobtide.operators.ranking import compute_exact_stats
from jobtide.workspace import checkpoint, stage

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def filter_offers_above(salaries: DataFrame, threshold: float) -> DataFrame:
    """Return `job_id` and `max_salary` where the maximum exceeds `threshold`, in any pay period."""
    return salaries.where(col("max_salary") > threshold).select("job_id", "max_salary")


def get_company_offers(
    postings: DataFrame, salaries: DataFrame, company_name: str
) -> DataFrame:
    """Return the salary amounts of every posting-offer pair with exactly this company name."""
    company_postings = postings.where(col("company_name") == company_name).select(
        "job_id", "company_name"
    )
    offers = salaries.join(company_postings, "job_id")
    return offers.select("company_name", "max_salary", "med_salary", "min_salary")


def compute_company_pay_ranges(postings: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute the posting-offer pair count, job count and overall salary range per company name.

    Both sides are pre-aggregated per job and their counts multiplied, which avoids join fan-out. On
    tables bucketed by `job_id`, only the per-company aggregation needs a shuffle.
    """
    posting_counts = count_copies(
        postings.select("job_id", "company_name"), "_postings"
    )
    offer_stats = salaries.groupBy("job_id").agg(
        count("*").alias("_offers"),
        F.min("min_salary").alias("min_salary"),
        F.max("max_salary").alias("max_salary"),
    )
    return (
        look_up(
            posting_counts,
            offer_stats,
            "job_id",
            "inner",
            like=postings.dropna(subset="job_id"),
        )
        .groupBy("company_name")
        .agg(
            F.sum(col("_postings") * col("_offers")).alias("pair_count"),
            count("*").alias("job_count"),
            F.min("min_salary").alias("lowest_min_salary"),
            F.max("max_salary").alias("highest_max_salary"),
        )
    )


def compute_ranges(jobs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `job_count` and the minimum, exact median and maximum annual salary per group."""
    renames = {"count": "job_count"} | {
        stat: f"{stat}_salary" for stat in ("min", "median", "max")
    }
    return compute_exact_stats(jobs, by, "annual_salary").withColumnsRenamed(renames)


def compute_approx_quartiles(jobs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute `job_count` and the approximate quartiles `p25`, `p50` and `p75` per group.

    Each quartile is an observed salary, not an interpolated value.
    """
    percentiles = (25, 50, 75)
    estimates = percentile_approx(
        "annual_salary", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        jobs.dropna(subset="annual_salary")
        .groupBy(*by)
        .agg(
            count("*").alias("job_count"),
            *[estimates[index].alias(f"p{p}") for index, p in enumerate(percentiles)],
        )
    )


def compute_mean_max_by_location(jobs: DataFrame) -> DataFrame:
    """Compute the job count and mean `annual_max` per location, for jobs that have a maximum."""
    return (
        jobs.dropna(subset="annual_max")
        .groupBy(null_to_unknown("location"))
        .agg(count("*").alias("job_count"), avg("annual_max").alias("mean_max_salary"))
    )


def compute_monthly_means(
    jobs: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Compute `job_count` and `mean_salary` per `dimension`, `category` and `month` in one pass.

    Args:
        dimensions: Maps each dimension name to an array column of the job's distinct categories.
    """
    map_args = [
        arg
        for name, categories in dimensions.items()
        for arg in (lit(name), categories)
    ]
    return (
        jobs.dropna(subset=["listed_time", "annual_salary"])
        .select("*", explode(create_map(*map_args)).alias("dimension", "_categories"))
        .withColumn("category", explode("_categories"))
        .groupBy("dimension", "category", utc_month("listed_time").alias("month"))
        .agg(count("*").alias("job_count"), avg("annual_salary").alias("mean_salary"))
    )


def fit_trend_lines(
    jobs: DataFrame, by: Sequence[str], as_of: datetime, days_ahead: int
) -> DataFrame:
    """Fit a least-squares salary trend per group and evaluate it at `as_of` and `days_ahead` later.

    The slope and predictions are null for a group whose jobs all have the same listing time.
    """
    offset_micros = unix_micros("listed_time") - epoch_seconds(as_of) * 1_000_000
    jobs_with_day = jobs.withColumn("_day", offset_micros / (SECONDS_PER_DAY * 1e6))
    slope = when(has_multiple_values("_day"), regr_slope("annual_salary", "_day"))
    intercept = avg("annual_salary") - slope * avg("_day")
    return (
        jobs_with_day.dropna(subset=["listed_time", "annual_salary"])
        .groupBy(*by)
        .agg(
            count("*").alias("job_count"),
            slope.alias("slope_per_day"),
            intercept.alias("salary_now"),
            (intercept + days_ahead * slope).alias(f"salary_in_{days_ahead}_days"),
        )
    )


def compute_skill_premiums(job_skills: DataFrame, salaries: DataFrame) -> DataFrame:
    """Compute demand, mean salary and its ratio to the overall mean salary for each skill code.

    A job's salary comes from its first offer. `demand_salary_corr` is the same on every row.
    """
    job_salaries = stage(
        get_first_offers(salaries).select("job_id", annual_salary()).dropna(), "job-pay"
    )
    skill_salaries = look_up(
        job_skills.dropna().distinct(), job_salaries, "job_id", like=job_skills
    )
    skill_stats = checkpoint(
        skill_salaries.groupBy("skill_abr").agg(
            count("*").alias("demand"),
            count("annual_salary").alias("salaried_jobs"),
            avg("annual_salary").alias("mean_salary"),
        )
    )
    market_mean = job_salaries.agg(avg("annual_salary")).scalar()
    demand_salary_corr = skill_stats.agg(
        correlation(col("demand"), col("mean_salary"))
    ).scalar()
    return skill_stats.withColumns(
        {
            "premium": try_divide("mean_salary", market_mean),
            "demand_salary_corr": demand_salary_corr,
        }
    )
