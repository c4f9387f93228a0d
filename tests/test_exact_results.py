"""Check every job that has a reference SQL query against that query's result."""

import pytest

from jobtide.cli import jobs
from jobtide.workspace import map_concurrently
from tests.compare import assert_matches_sql, get_reference_sql

EXACT_JOBS = {name: job for name, job in jobs().items() if get_reference_sql(job)}


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_job_matches_reference_sql(spark, data_dir, odd_dir, empty_dir, name):
    job = EXACT_JOBS[name]

    def check_dataset(input_dir):
        assert_matches_sql(job(spark, input_dir), input_dir, get_reference_sql(job))

    map_concurrently(spark, check_dataset, [data_dir, odd_dir, empty_dir])


@pytest.mark.parametrize(
    "name",
    [
        "wide_postings_build",
        "feature_table",
        "dashboard_extract",
        "company_job_types",
        "normalize_salary",
        "company_salaries",
        "skills_by_title",
        "skill_mentions",
        "bloom_dedup",
        "anonymized_release",
        "stream_clean_enrich",
        "stream_skill_trends",
        "stream_posting_skill_join",
    ],
)
def test_job_matches_reference_sql_without_broadcast(
    spark, odd_dir, no_broadcast, name
):
    job = EXACT_JOBS[name]
    assert_matches_sql(job(spark, odd_dir), odd_dir, get_reference_sql(job))
