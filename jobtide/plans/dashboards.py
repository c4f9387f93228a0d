"""Aggregate tables for the salary, skill and company dashboards. Each job is counted once.

Salaries are annualized as in `normalize_salary`. Industry breakdowns count a job once for each of
its distinct industries.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_distinct, try_divide

from jobtide.functions.dates import DEFAULT_AS_OF
from jobtide.functions.text import null_to_unknown
from jobtide.operators import companies, hiring, merging, salaries
from jobtide.sources.curated import Curated
from jobtide.sources.export import Export


def salary_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, median and maximum salary per industry and location."""
    jobs = _paid_jobs_by_industry(Curated(spark, data_dir), ["location"])
    jobs_with_location = jobs.withColumn("location", null_to_unknown("location"))
    return salaries.compute_ranges(jobs_with_location, ["industry_name", "location"])


def salary_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quartiles per job title."""
    jobs = Curated(spark, data_dir).jobs_with_pay(["title"])
    return salaries.compute_approx_quartiles(jobs, ["title"])


def salary_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean salary for each month by industry, by role and by location."""
    store = Curated(spark, data_dir)
    jobs = store.jobs_with_pay(["listed_time", "title", "location"])
    dimensions = {
        "industry": col("industry_names"),
        "role": array("title"),
        "location": array(null_to_unknown("location")),
    }
    return salaries.compute_monthly_means(
        merging.with_industry_names(jobs, store.export), dimensions
    )


def salary_trend_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    days_ahead: int = 90,
) -> DataFrame:
    """Fit each industry's linear salary trend over listing time and project it `days_ahead`."""
    jobs = _paid_jobs_by_industry(Curated(spark, data_dir), ["listed_time"])
    return salaries.fit_trend_lines(jobs, ["industry_name"], as_of, days_ahead)


def max_salary_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean maximum salary per location, for the heat map."""
    jobs = Curated(spark, data_dir).jobs_with_pay(["location"])
    return salaries.compute_mean_max_by_location(jobs)


def skill_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each skill's demand, mean salary and premium, plus the demand-salary correlation."""
    export = Export(spark, data_dir)
    return salaries.compute_skill_premiums(export["job_skills"], export["salaries"])


def company_hiring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's monthly job count and its month-over-month change."""
    jobs = Curated(spark, data_dir).jobs(["company_id", "listed_time"])
    monthly = hiring.with_previous_count(
        hiring.monthly_counts(jobs, ["company_id"]), ["company_id"]
    )
    return monthly.withColumn("count_change", col("job_count") - col("previous_count"))


def industry_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count jobs and hiring companies per industry and month, with month-over-month job growth."""
    store = Curated(spark, data_dir)
    jobs = merging.explode_by_industry(
        store.jobs(["company_id", "listed_time"]), store.export
    )
    company_count = count_distinct("company_id").alias("company_count")
    monthly = hiring.monthly_counts(jobs, ["industry_name"], company_count)
    growth = try_divide(col("job_count") - col("previous_count"), "previous_count")
    return hiring.with_previous_count(monthly, ["industry_name"]).withColumn(
        "growth_rate", growth
    )


def company_job_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each company's remote, full-time, contract and other jobs."""
    columns = ["company_id", "work_type", "remote_allowed"]
    return hiring.count_job_types(
        Curated(spark, data_dir).jobs(columns), ["company_id"]
    )


def company_size_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of company size class and latest employee and follower counts."""
    export = Export(spark, data_dir)
    return companies.size_correlations(export["companies"], export["employee_counts"])


def remote_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of remote jobs per month."""
    columns = ["listed_time", "remote_allowed"]
    return hiring.remote_shares(Curated(spark, data_dir).jobs(columns))


def _paid_jobs_by_industry(store: Curated, columns: Sequence[str]) -> DataFrame:
    return merging.explode_by_industry(store.jobs_with_pay(columns), store.export)
