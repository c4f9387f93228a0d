"""Data quality audits of the raw tables and column profiles of the wide table."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import audits, merging, profiling
from jobtide.operators.merging import MEASURE_COLUMNS, VERBATIM_COLUMNS
from jobtide.sources.curated import WIDE, Curated
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.workspace import run_concurrently


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed rows per input table, without failing on missing inputs."""
    return audits.build_load_report(Export(spark, data_dir).load_tolerantly())


def table_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key violations in each raw table: duplicate rows, null keys and conflicting keys."""
    return audits.count_key_violations(Export(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows for each of the ten joins that build the wide table."""
    return audits.count_orphans(Export(spark, data_dir))


def market_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute count, mean, stddev, min and max of the wide table's salary and company-size columns.

    Jobs are weighted by their row count in the wide table, and zero-filled nulls are included. Also
    reports `salary_stats` and `headline_stats`, which are derived from the same single pass.
    """
    output = Output(spark, output_dir, "market-profile")
    profile = output.report("market_profile", _profile_measures(spark, data_dir))
    run_concurrently(
        spark,
        lambda: output.report("salary_stats", profiling.get_salary_statistics(profile)),
        lambda: output.report(
            "headline_stats", profiling.get_headline_statistics(profile)
        ),
    )
    return profile


def salary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean, stddev, min and max of the wide table's three posted salaries as one row."""
    return profiling.get_salary_statistics(_profile_measures(spark, data_dir))


def headline_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean `min_salary`, max `max_salary`, mean headcount and max followers as one row."""
    return profiling.get_headline_statistics(_profile_measures(spark, data_dir))


def describe_wide_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values and completeness of every string and numeric column in the wide table."""
    tables = Curated(spark, data_dir)
    if tables.has(WIDE):
        return profiling.describe(tables.wide())
    # Every posting appears in the wide table, so text min/max can be computed from the source.
    text_df = tables.export["postings"].select(*VERBATIM_COLUMNS)
    return profiling.describe(tables.wide(abridged=True), text_df)


def profile_head(spark: SparkSession, data_dir: str, rows: int = 1000) -> DataFrame:
    """Profile the first `rows` rows of the wide table, ordered by job ID, as a quick preview."""
    tables = Curated(spark, data_dir)
    if tables.has(WIDE):
        head_df = merging.first_rows(tables.wide_measures(), rows)
    else:
        head_df = merging.first_wide_measures(tables.export, rows)
    return profiling.profile(head_df, MEASURE_COLUMNS)


def _profile_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile(Curated(spark, data_dir).wide_measures(), MEASURE_COLUMNS)
