"""Test cleaning and merging on small inputs with hand-computed expected results."""

import re
from datetime import datetime

import pytest

from jobtide.operators import cleaning, merging
from jobtide.plans import dashboards, lookups, preparation, quality, trends
from jobtide.plans.preparation_sql import WIDE_POSTINGS_BUILD_SQL
from jobtide.sources.export import Export
from tests.compare import assert_matches_sql, rows
from tests.made_up import posting, write_tables
from tests.plans import get_physical_plan


def test_cleaning_keeps_latest_complete_version_of_each_job(spark, tmp_path):
    versions = [
        posting(1, title="Old", listed_time="2024-01-01"),
        posting(1, title="New", listed_time="2024-02-01", views="9"),
        posting(1, title="New", listed_time="1706745600000.0", views="10.5"),
        posting(1, title="Undated", listed_time="soon"),
        posting(1, title="Incomplete", listed_time="2024-03-01", description=None),
        posting(2, title=None),
        posting(None),
    ]
    cleaned_df = preparation.clean_postings(
        spark, write_tables(tmp_path, postings=versions)
    )
    assert rows(cleaned_df.select("job_id", "title", "listed_time", "views")) == [
        (1, "New", datetime(2024, 2, 1), 10)
    ]


@pytest.mark.parametrize(
    "keep", [[], ["title"], ["work_type", "views"], ["description"]]
)
def test_cleaning_column_subset_matches_full_result(spark, odd_dir, keep):
    postings_df = Export(spark, odd_dir)["postings"]
    expected_df = cleaning.clean_postings(postings_df).select("job_id", *keep)
    assert rows(cleaning.clean_postings(postings_df, keep)) == rows(expected_df)


def test_null_and_invalid_salaries_are_not_treated_as_duplicates(spark, tmp_path):
    amounts = [None, "0", "0.9", "n/a", "80k", "17.5"]
    versions = [
        posting(1, max_salary=amount, work_type="FULL_TIME") for amount in amounts
    ]
    standardized_df = preparation.standardize_postings(
        spark, write_tables(tmp_path, postings=versions)
    )
    assert rows(
        standardized_df.select("max_salary", "work_type", "location", "currency")
    ) == [(amount, "FULL TIME", "Unknown", "USD") for amount in (0, 0, 17)]


def test_joins_fan_out_in_wide_table_but_not_in_per_job_table(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        postings=[posting(1), posting(2, company_id=2)],
        salaries=[(5, 1, None, 17.5, None, None, None, None)],
        job_industries=[(1, 8), (1, 9)],
        industries=[(9, "Food")],
        employee_counts=[(1, 10, 1, 100), (1, None, 2, 200), (1, 30, None, 200)],
    )
    wide_df = preparation.wide_postings_build(spark, input_dir)
    assert rows(
        wide_df.groupBy(
            "job_id", "salaries_med_salary", "industry_id", "skills"
        ).count()
    ) == [
        (1, 17, None, (), 3),
        (1, 17, 9, (), 3),
        (2, 0, None, (), 1),
    ]
    columns = ["job_id", "salaries_med_salary", "industry_id", *merging.COUNT_FEATURES]
    per_job_df = preparation.wide_postings_per_job(spark, input_dir).select(*columns)
    assert rows(per_job_df) == [(1, 17.5, 8, 30, None), (2, None, None, None, None)]


def test_lookback_windows_are_inclusive_and_steady_demand_scores_above_one(
    spark, tmp_path
):
    day_ms = 86_400_000
    as_of = 1_719_792_000_000
    timestamps = [
        as_of + 1000,
        as_of,
        as_of - 7 * day_ms,
        as_of - 7 * day_ms - 1000,
        as_of - 90 * day_ms,
    ]
    input_dir = write_tables(
        tmp_path / "in",
        postings=[
            posting(job_id, listed_time=str(ts)) for job_id, ts in enumerate(timestamps)
        ],
        job_skills=[(job_id, "PYTHON") for job_id in range(5)] + [(1, "NEW")],
    )
    report_df = trends.skill_trend_report(spark, input_dir, tmp_path / "out")
    assert rows(report_df) == [
        ("NEW", 1, 1, 1, None),
        ("PYTHON", 2, 3, 4, pytest.approx(90 / 7)),
    ]

    def read_output(name):
        return rows(spark.read.parquet(f"{tmp_path}/out/{name}"))

    assert read_output("top_trending") == [(1, "PYTHON", 3), (2, "NEW", 1)]
    assert [row[:2] for row in read_output("top_emerging")] == [(1, "PYTHON")]
    assert read_output("estimated_mentions") == [(30, 3)]


def test_market_profile_writes_salary_and_headline_stats(spark, odd_dir, tmp_path):
    quality.market_profile(spark, odd_dir, tmp_path)
    for job in (quality.salary_stats, quality.headline_stats):
        actual = spark.read.parquet(f"{tmp_path}/{job.__name__}").first()
        assert tuple(actual) == pytest.approx(tuple(job(spark, odd_dir).first()))


def test_wide_table_shuffles_posting_text_once(
    spark, data_dir, no_broadcast, configure
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    wide_df = merging.wide_postings(Export(spark, data_dir))
    exchanges = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(wide_df, "formatted")
    )
    assert sum("skills_desc" in exchange for exchange in exchanges) == 1
    assert_matches_sql(wide_df, data_dir, WIDE_POSTINGS_BUILD_SQL)


def test_filters_and_projections_are_pushed_down(spark, data_dir):
    plan = get_physical_plan(lookups.high_salary_jobs(spark, data_dir))
    assert "GreaterThan(max_salary,100000.0)" in plan
    assert "ReadSchema: struct<job_id:bigint,max_salary:double>" in plan


@pytest.mark.parametrize(
    "job",
    [trends.skill_mentions, dashboards.company_job_types, preparation.feature_table],
)
def test_unused_description_column_is_pruned_before_aggregation(
    spark, data_dir, configure, job
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    aggregates = re.findall(
        r"(?:Hash|Sort)Aggregate.*", get_physical_plan(job(spark, data_dir))
    )
    assert aggregates and not any("description" in node for node in aggregates)


def test_unselected_column_still_breaks_ties_without_broadcast(
    spark, tmp_path, no_broadcast
):
    versions = [
        posting(1, listed_time="2024-01-02", title="B", work_type="loses as text"),
        posting(1, listed_time="2024-01-02", title="A", work_type="wins as text"),
        posting(2, listed_time="2024-01-02", title="A", work_type=None),
        posting(2, listed_time=None, title="B", work_type="undated"),
    ]
    postings_df = Export(spark, write_tables(tmp_path, postings=versions))["postings"]
    cleaned_df = cleaning.clean_postings(postings_df, ["work_type"])
    assert rows(cleaned_df) == [(1, "loses as text"), (2, None)]
