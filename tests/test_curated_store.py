"""Tests that jobs return the same results from the curated store as from the export, with less I/O."""

import re

import pytest

from jobtide.operators import sizing
from jobtide.plans import curation, dashboards, prediction, privacy, quality, trends
from jobtide.sources import curated
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.workspace import map_concurrently
from tests.compare import assert_matches_sql, rows, get_reference_sql
from tests.made_up import posting, write_tables
from tests.plans import get_physical_plan

READER_JOBS = {
    job.__name__: job
    for job in (
        trends.skill_mentions,
        trends.trending_skills,
        trends.emerging_skills,
        dashboards.salary_trends,
        dashboards.industry_growth,
        dashboards.company_job_types,
        quality.describe_wide_columns,
        quality.market_profile,
        quality.profile_head,
        prediction.scaled_features,
        privacy.privacy_audit,
    )
}


@pytest.fixture(scope="module")
def store_dir(spark, odd_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("store"))
    curation.curated_store_build(spark, odd_dir, output_dir)
    return output_dir


def test_jobs_accept_store_in_place_of_export(spark, odd_dir, store_dir):
    def check_job(name):
        assert_matches_sql(
            READER_JOBS[name](spark, store_dir),
            odd_dir,
            get_reference_sql(READER_JOBS[name]),
        )

    map_concurrently(spark, check_job, READER_JOBS)
    history_df = curation.curated_skill_history(spark, "no such export", store_dir)
    assert_matches_sql(
        history_df, odd_dir, get_reference_sql(curation.curated_skill_history)
    )


def test_lookback_prunes_month_partitions(spark, store_dir):
    plan = get_physical_plan(trends.emerging_skills(spark, store_dir), "formatted")
    assert re.search(r"PartitionFilters: .*month#\d+ >= 2024-04-01", plan)


def test_lookback_filters_old_postings_before_aggregation(spark, odd_dir):
    plan = get_physical_plan(trends.emerging_skills(spark, odd_dir))
    assert ">= 1712016000" in plan[plan.rindex("partial_max") :]


def test_rerun_removes_stale_month_partitions(spark, tmp_path, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for day in ("2024-01-31", "2024-02-01"):
        postings = [posting(1, listed_time=day)]
        export_dir = write_tables(
            tmp_path / day, postings=postings, job_skills=[(1, "SQL")]
        )
        curation.curated_store_build(spark, export_dir, tmp_path / "store")
    assert rows(trends.skill_mentions(spark, tmp_path / "store")) == [
        (1, "SQL", 1706745600)
    ]


def test_build_scans_each_table_once_for_hot_keys(
    spark, tiny_dir, no_broadcast, monkeypatch
):
    measured_dfs = []
    original_measure = sizing._measure
    monkeypatch.setattr(
        sizing,
        "_measure",
        lambda df, keys: measured_dfs.append(df) or original_measure(df, keys),
    )
    inventory_df = curation.curated_store_build(spark, tiny_dir)
    for name in ("postings", "salaries", "employee_counts"):
        assert sum(f"/{name}.parquet" in df.inputFiles()[0] for df in measured_dfs) == 1
    assert_matches_sql(
        inventory_df, tiny_dir, get_reference_sql(curation.curated_store_build)
    )


@pytest.mark.parametrize("with_jobs", [True, False])
def test_mention_timestamps_use_stored_jobs_when_built_together(
    spark, tmp_path, no_broadcast, monkeypatch, with_jobs
):
    postings = [
        posting(1, listed_time=time) for time in ("1000", "2999", "2999", "soon", None)
    ]
    postings += [
        posting(1, listed_time="9000", description=None),
        posting(2, listed_time="soon"),
    ]
    postings += [
        posting(3, listed_time="0", description=""),
        posting(None, listed_time="5000"),
    ]
    job_skills = [
        (1, "SQL"),
        (1, "SQL"),
        (1, None),
        (2, "SQL"),
        (3, ""),
        (4, "SQL"),
        (None, "SQL"),
    ]
    export = Export(
        spark, write_tables(tmp_path / "in", postings=postings, job_skills=job_skills)
    )
    input_files = []
    original_skill_mentions = curated.trends.skill_mentions

    def spy_skill_mentions(jobs_df, *args, **kwargs):
        input_files.extend(jobs_df.inputFiles())
        return original_skill_mentions(jobs_df, *args, **kwargs)

    monkeypatch.setattr(curated.trends, "skill_mentions", spy_skill_mentions)
    table_names = [curated.JOBS, curated.MENTIONS] if with_jobs else [curated.MENTIONS]
    store = curated.write_store(
        export, Output(spark, tmp_path / "store", "store"), table_names
    )
    assert rows(store.mentions()) == [
        (1, None, 2),
        (1, "SQL", 2),
        (1, "SQL", 2),
        (3, "", 0),
    ]
    assert {f"/store/{curated.JOBS}/" in path for path in input_files} == {with_jobs}
