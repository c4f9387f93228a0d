"""Test job output against hand-calculated results on a small synthetic dataset."""

import math
from datetime import date, datetime

import pytest

from jobtide.models import baseline
from jobtide.plans import dashboards, prediction, privacy, quality
from tests.compare import rows
from tests.made_up import create_df, posting, write_tables

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)

# Job ID, company ID, location, listing date, industry ID and annual salary.
JOBS = [
    (1, 1, "North", "2024-01-22", 1, 100),
    (2, 1, "North", "2024-02-01", 1, 200),
    (3, 1, "South", "2024-02-11", 1, 300),
    (4, 2, "South", "2024-02-11", 2, 600),
]


@pytest.fixture(scope="module")
def market(tmp_path_factory):
    postings = [
        posting(
            job_id,
            company_id=company_id,
            location=location,
            listed_time=listed_date,
            med_salary=str(salary),
            pay_period="YEARLY",
        )
        for job_id, company_id, location, listed_date, _, salary in JOBS
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        postings=postings,
        salaries=[
            (job_id, job_id, None, salary, None, "YEARLY", None, None)
            for job_id, *_, salary in JOBS
        ],
        job_industries=[(job[0], job[4]) for job in JOBS],
        industries=[(1, "Food"), (2, "Steel")],
        job_skills=[
            (1, "BAKE"),
            (1, "BAKE"),
            (2, "BAKE"),
            (4, "WELD"),
            (9, "BAKE"),
            (3, None),
        ],
        skills=[("BAKE", "Baking"), ("BAKE", "Pastry"), (None, "Nameless")],
    )


def test_orphan_audit_counts_unmatched_foreign_keys(spark, market):
    audit = {row[:2]: row[2:] for row in rows(quality.orphan_audit(spark, market))}
    assert audit["job_skills", "job_id"] == (6, 0, 1, 1)
    assert audit["job_skills", "skill_abr"] == (6, 1, 1, 1)
    assert audit["postings", "company_id"] == (4, 0, 4, 2)


def test_key_audit_counts_null_and_duplicate_keys(spark, market):
    audit = {row[0]: row[1:] for row in rows(quality.table_key_audit(spark, market))}
    assert (audit["job_skills"], audit["skills"]) == ((6, 1, 1, 0), (3, 0, 1, 1))


def test_salary_statistics_by_skill(spark, market):
    assert rows(dashboards.skill_salary(spark, market)) == [
        ("BAKE", 3, 2, 150, 0.5, pytest.approx(-1)),
        ("WELD", 1, 1, 600, 2, pytest.approx(-1)),
    ]


def test_monthly_hiring_trends_by_company_and_industry(spark, market):
    assert rows(dashboards.company_hiring_trends(spark, market)) == [
        (1, JANUARY, 1, 0, 1),
        (1, FEBRUARY, 2, 1, 1),
        (2, FEBRUARY, 1, 0, 1),
    ]
    assert rows(dashboards.industry_growth(spark, market)) == [
        ("Food", JANUARY, 1, 1, 0, None),
        ("Food", FEBRUARY, 2, 1, 1, 1.0),
        ("Steel", FEBRUARY, 1, 1, 0, None),
    ]


def test_salary_forecast_extrapolates_linear_trend(spark, market):
    food, steel = rows(
        dashboards.salary_trend_forecast(spark, market, datetime(2024, 2, 21))
    )
    assert food[1:] == pytest.approx((3, 10, 400, 1300))
    assert steel == ("Steel", 1, None, None, None)


def test_anonymized_release_suppresses_groups_below_min_size(spark, market):
    assert rows(
        privacy.anonymized_release(spark, market, min_jobs=2, min_salaries=2)
    ) == [
        (None, None, 300, True),
        (None, None, 600, True),
        ("North", "Food", 100, False),
        ("North", "Food", 200, False),
    ]


def test_wide_table_summary_statistics(spark, market):
    stats = {
        row[0]: row[1:] for row in rows(quality.describe_wide_columns(spark, market))
    }
    assert stats["med_salary"] == (
        4,
        300,
        pytest.approx(math.sqrt(140_000 / 3)),
        "100",
        "600",
    )
    assert stats["location"] == (4, None, None, "North", "South")


def test_baseline_predicts_mean_salary_per_industry(spark, market):
    [metrics] = rows(prediction.baseline_regression_metrics(spark, market))
    assert metrics == pytest.approx((4, math.sqrt(20_000 / 4), 1 - 20_000 / 140_000))
    impact_df = prediction.baseline_disparate_impact(spark, market, privileged="North")
    assert rows(impact_df) == [("North", 2, 200, 1), ("South", 2, 400, 2)]


def test_baseline_metrics_avoid_catastrophic_cancellation(spark):
    labels = [(offset // 2, 1e9 + offset) for offset in range(4)]
    metrics_df = baseline.metrics(
        create_df(spark, labels, "group int, pay double"), ["group"], "pay"
    )
    assert rows(metrics_df) == [(4, 0.5, pytest.approx(0.8))]
