"""Common lookup queries on the raw tables. Duplicate rows are preserved in the results."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import companies, salaries
from jobtide.sources.export import Export


def high_salary_jobs(
    spark: SparkSession, data_dir: str, threshold: float = 100_000.0
) -> DataFrame:
    """Return offers with a maximum salary above `threshold`, in any pay period or currency."""
    return salaries.filter_offers_above(Export(spark, data_dir)["salaries"], threshold)


def companies_by_speciality(
    spark: SparkSession, data_dir: str, speciality: str = "Artificial Intelligence"
) -> DataFrame:
    """Return companies with an exact match on `speciality`."""
    export = Export(spark, data_dir)
    return companies.companies_with_speciality(
        export["companies"], export["company_specialities"], speciality
    )


def company_salaries(
    spark: SparkSession, data_dir: str, company_name: str = "Quorvane Staffing"
) -> DataFrame:
    """Return salary offers for postings with an exact match on `company_name`."""
    export = Export(spark, data_dir)
    return salaries.get_company_offers(
        export["postings"], export["salaries"], company_name
    )
