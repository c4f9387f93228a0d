"""Test approximate l-diversity and noisy aggregates against their exact values."""

import statistics

import pytest

from jobtide.operators.privacy import private_means
from jobtide.plans import privacy
from jobtide.plans.preparation_sql import FEATURE_TABLE_SQL, JOBS_WITH_PAY_SQL
from jobtide.plans.privacy_sql import (
    K_ANONYMOUS_GROUPS_SQL,
    L_DIVERSE_GROUPS_SQL,
    PRIVACY_AUDIT_SQL,
)
from jobtide.workspace import stage
from tests.compare import assert_matches_sql, rows, sql_rows
from tests.made_up import create_df
from tests.plans import get_physical_plan


def test_privacy_audit_writes_k_anonymous_and_l_diverse_groups(
    spark, odd_dir, tmp_path
):
    privacy.privacy_audit(spark, odd_dir, tmp_path)
    sql_by_output = {
        "k_anonymous_groups": K_ANONYMOUS_GROUPS_SQL,
        "l_diverse_groups": L_DIVERSE_GROUPS_SQL,
    }
    for name, sql in sql_by_output.items():
        assert_matches_sql(spark.read.parquet(f"{tmp_path}/{name}"), odd_dir, sql)
    assert spark.read.parquet(f"{tmp_path}/noisy_mean_salary").first().epsilon == 1


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approximate_l_diversity_is_within_tolerance(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    exact = {row[:2]: row[3] for row in sql_rows(input_dir, PRIVACY_AUDIT_SQL)}
    estimated = {
        row[:2]: row[2]
        for row in rows(privacy.l_diverse_groups_approx(spark, input_dir))
    }
    misclassified = [
        group for group, count in exact.items() if (count >= 3) != (group in estimated)
    ]
    assert len(misclassified) <= max(1, 0.02 * len(exact))
    assert all(
        abs(count - exact[group]) <= max(2, 0.15 * exact[group])
        for group, count in estimated.items()
    )


def test_noisy_mean_uses_fresh_noise_on_each_run(spark, odd_dir, empty_dir):
    [(true_mean,)] = sql_rows(
        odd_dir, f"SELECT avg(salaries_med_salary) FROM ({FEATURE_TABLE_SQL})"
    )
    first, second = (
        privacy.noisy_mean_salary(spark, odd_dir).first()[1] for _ in range(2)
    )
    assert first != second
    assert 0 < abs(first - true_mean) < 25
    assert rows(privacy.noisy_mean_salary(spark, empty_dir)) == [(1.0, None)]


def test_noise_is_calibrated_to_each_location(spark, data_dir):
    clipped_means_sql = f"""
        SELECT coalesce(location, 'Unknown'), count(*),
            avg(least(greatest(annual_salary, 0), 300000))
        FROM ({JOBS_WITH_PAY_SQL}) WHERE annual_salary IS NOT NULL GROUP BY 1
    """
    noisy_rows = rows(privacy.private_salary_by_location(spark, data_dir))
    scaled_errors = []
    for row, (location, count, mean) in zip(
        noisy_rows, sql_rows(data_dir, clipped_means_sql), strict=True
    ):
        assert row[:3] == (location, count, pytest.approx(300_000 / count))
        scaled_errors.append(abs(row[3] - mean) / row[2])
    assert max(scaled_errors) < 25
    assert 0.7 < statistics.mean(scaled_errors) < 1.3


def test_private_means_clip_outliers_and_are_reproducible_with_secret(spark):
    pay_df = create_df(
        spark, [("a", 1e9), ("a", -5.0), ("a", None)], "place string, pay double"
    )

    def compute_means():
        return rows(
            private_means(
                pay_df, ["place"], "pay", (0, 100), 1e6, "made up for the test"
            )
        )

    assert compute_means() == compute_means()
    assert compute_means()[0][1:] == (2, 5e-5, pytest.approx(50, abs=0.01))
    with pytest.raises(ValueError, match="epsilon"):
        private_means(pay_df, ["place"], "pay", (0, 100), epsilon=0)


def test_secret_does_not_leak_into_query_plans(spark, monkeypatch):
    plans, secret = [], "made up for the test"

    def spy_stage(df, label):
        plans.append(
            get_physical_plan(df, "extended") + get_physical_plan(df, "formatted")
        )
        return stage(df, label)

    monkeypatch.setattr("jobtide.operators.privacy.stage", spy_stage)
    pay_df = create_df(spark, [("a", 5.0)], "place string, pay double")
    plans.append(
        get_physical_plan(
            private_means(pay_df, ["place"], "pay", (0, 100), 1.0, secret), "extended"
        )
    )
    assert len(plans) == 2 and not any(secret in plan for plan in plans)
