"""Clean and join the raw export into tables for analysts and downstream jobs."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import cleaning, companies, merging
from jobtide.sources.export import Export
from jobtide.sources.files import LONG_TEXT_COMPRESSION
from jobtide.sources.outputs import Output


def clean_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's latest complete posting, with typed columns and a cleaned description."""
    return cleaning.clean_postings(Export(spark, data_dir)["postings"])


def standardize_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls, cast and normalize each distinct posting version for the wide table."""
    return cleaning.standardize_postings(Export(spark, data_dir)["postings"])


def normalize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize each job's pay so that hourly and salaried jobs can be compared."""
    jobs = cleaning.jobs_with_pay(Export(spark, data_dir)["postings"], ["currency"])
    salary_columns = ("annual_min", "annual_salary", "annual_max")
    return jobs.select("job_id", "pay_period", "currency", *salary_columns)


def wide_postings_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the eleven tables and join them into a denormalized wide table for analysis.

    Writes the `wide_postings` table, with one row per combination of posting, salary offer,
    industry and headcount snapshot.
    """
    wide_df = merging.wide_postings(Export(spark, data_dir))
    output = Output(spark, output_dir, "wide-postings")
    return output.table("wide_postings", wide_df, LONG_TEXT_COMPRESSION)


def wide_postings_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job with its first offer, one industry, benefits and company size."""
    return merging.denormalize_jobs(Export(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the label and six features used by the salary random forest and privacy checks."""
    return merging.feature_table(Export(spark, data_dir))


def company_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company with its industries, specialities and latest headcount."""
    return companies.company_profiles(Export(spark, data_dir))


def dashboard_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the `dashboard_extract` table shared by all dashboards, with one row per job."""
    extract = merging.dashboard_extract(Export(spark, data_dir))
    return Output(spark, output_dir, "dashboard-extract").table(
        "dashboard_extract", extract
    )
