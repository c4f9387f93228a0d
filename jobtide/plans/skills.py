"""Skill demand reports, overall and by job title."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from jobtide.operators import audits, skills
from jobtide.operators.ranking import with_row_number, get_top_rows
from jobtide.sources.csv_files import RAW_RECORD, read_by_position
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.workspace import run_concurrently


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the skills present in both `job_skills` and `skills` by mention count."""
    export = Export(spark, data_dir)
    return _rank_by_demand(export["job_skills"], export["skills"])


def skills_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per job title and skill."""
    export = Export(spark, data_dir)
    return skills.count_demand_by_title(
        export["job_skills"], export["postings"], export["skills"]
    )


def top_title_skills(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the most frequent (job title, skill) pairs."""
    return get_top_rows(
        skills_by_title(spark, data_dir),
        _order_by_mentions("title", "skill_name"),
        count,
    )


def skill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the `skills` and `job_skills` row counts and average skills per job."""
    export = Export(spark, data_dir)
    return skills.summary(export["job_skills"], export["skills"])


def skill_reports_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the demand reports as CSV for a BI tool and return the per-title report.

    Writes headerless CSV to `skill_demand` and `skills_by_title`, sorted by descending count when
    read in filename order, plus the `input_counts` and `skill_summary` reports. Malformed rows and
    missing inputs are reported in the counts and don't fail the job.
    """
    output = Output(spark, output_dir, "skill-reports")
    inputs = Export(spark, data_dir).load_tolerantly(
        ["job_skills", "postings", "skills"]
    )
    job_skills, postings, skill_lookup = (df.drop(RAW_RECORD) for df in inputs.values())
    by_title = skills.count_demand_by_title(job_skills, postings, skill_lookup)
    by_title = by_title.orderBy(_order_by_mentions("title", "skill_name"))
    by_title_path, *_ = run_concurrently(
        spark,
        lambda: output.csv("skills_by_title", by_title),
        lambda: output.csv(
            "skill_demand",
            _rank_by_demand(job_skills, skill_lookup).orderBy("position"),
        ),
        lambda: output.report("input_counts", audits.build_load_report(inputs)),
        lambda: output.report(
            "skill_summary", skills.summary(job_skills, skill_lookup)
        ),
    )
    return read_by_position(spark, by_title_path, by_title.schema).select(
        *by_title.columns
    )


def _rank_by_demand(job_skills: DataFrame, skill_lookup: DataFrame) -> DataFrame:
    return with_row_number(
        skills.demand(job_skills, skill_lookup),
        _order_by_mentions("skill_abr", "skill_name"),
    )


def _order_by_mentions(*tie_breakers: str) -> list[Column]:
    return [desc("mention_count"), *map(asc_nulls_last, tie_breakers)]
