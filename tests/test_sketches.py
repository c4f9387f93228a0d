"""Test Bloom filters, sliding-window summaries and quantile sketches against exact counts."""

import bisect
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobtide.operators import bloom, dgim
from jobtide.operators.bloom import BlockedLayout, PortableLayout
from jobtide.plans import dashboards, membership, trends
from jobtide.plans.preparation_sql import JOBS_WITH_PAY_SQL
from jobtide.plans.trends_sql import MENTION_AGES_SQL
from tests.compare import rows, sql_rows
from tests.made_up import create_df

EVENTS_SCHEMA = "key int, time bigint, size bigint"


@pytest.mark.parametrize(
    "layout, expected_rate",
    [
        (PortableLayout(), (1 - math.exp(-5 * 1000 / 10_000)) ** 5),
        (BlockedLayout.for_values(1000), 0.004),
    ],
)
def test_bloom_has_no_false_negatives_and_expected_false_positive_rate(
    spark, layout, expected_rate
):
    values_df = spark.range(31_000).withColumn("value", col("id").cast("string"))
    filter_df = bloom.build(values_df.where("id < 1000"), "value", layout)
    passed_df = bloom.probe(values_df, "value", filter_df, layout, "passed").where(
        "passed"
    )
    assert passed_df.where("id < 1000").count() == 1000
    assert (passed_df.count() - 1000) / 30_000 == pytest.approx(expected_rate, rel=0.4)


def test_merged_bloom_filters_match_single_build(spark):
    layout, df = BlockedLayout(50), spark.range(100)
    filters = [
        bloom.build(df.where(f"id % 2 = {parity}"), "id", layout) for parity in (0, 1)
    ]
    assert rows(bloom.merge(filters[0].union(filters[1]))) == rows(
        bloom.build(df, "id", layout)
    )


def test_saturated_bloom_filter_preserves_new_rows(spark):
    existing_df = spark.range(500)
    layout = BlockedLayout(words=1)
    incoming_df = create_df(spark, [(499,), (500,), (500,), (None,)], "id bigint")
    new_df = bloom.unseen(
        incoming_df, existing_df, "id", bloom.build(existing_df, "id", layout), layout
    )
    assert rows(new_df) == [(None,), (500,), (500,)]


def test_undersized_bloom_filter_flags_false_positives_as_known_and_warns(
    spark, odd_dir, caplog
):
    flagged_df = membership.bloom_probe(spark, odd_dir, size=2, hashes=3)
    assert all(is_known == (code is not None) for _, code, is_known in rows(flagged_df))
    assert "too small" in caplog.text


def build_reference_buckets(times):
    """Return (time, size) buckets using the DGIM paper's algorithm, adding events oldest first."""
    times_by_size = defaultdict(list)
    for time in sorted(times):
        size = 1
        times_by_size[size].append(time)
        while len(times_by_size[size]) == 3:
            _, merged_time, latest_time = times_by_size[size]
            times_by_size[size] = [latest_time]
            size *= 2
            times_by_size[size].append(merged_time)
    return sorted(
        (time, size) for size, end_times in times_by_size.items() for time in end_times
    )


def test_parallel_dgim_buckets_match_sequential_reference(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(3)
    times = {
        key: [rng.randrange(1, 101) for _ in range(key)]
        for key in [*range(1, 40), 1000]
    }
    times[0] = [70] * 300
    events_df = create_df(
        spark, [(key, time, 1) for key in times for time in times[key]], EVENTS_SCHEMA
    )
    expected = [
        (key, *bucket)
        for key in sorted(times)
        for bucket in build_reference_buckets(times[key])
    ]
    assert rows(dgim.build_buckets(events_df, ["key"], now=100, span=100)) == expected

    initial_df = dgim.build_buckets(events_df, ["key"], now=60, span=100)
    updated_df = dgim.build_buckets(
        initial_df.union(events_df.where("time > 60")), ["key"], now=100, span=100
    )
    assert rows(updated_df) == expected


def test_dgim_expires_events_at_window_boundary(spark):
    events_df = create_df(spark, [(1, 70, 5), (1, 71, 1), (1, 101, 5)], EVENTS_SCHEMA)
    assert rows(dgim.build_buckets(events_df, [], now=100, span=30)) == [(71, 1)]


def test_dgim_bucket_count_is_logarithmic_in_event_count(spark):
    buckets_df = dgim.build_buckets(
        create_df(spark, [(1, 5, 10**12)], EVENTS_SCHEMA), [], now=5, span=5
    )
    num_buckets, total_size = buckets_df.agg(F.count("*"), F.sum("size")).first()
    assert num_buckets <= 80 and total_size == 10**12


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_dgim_mention_estimates_are_within_50_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    ages = sql_rows(input_dir, MENTION_AGES_SQL)
    exact_counts = Counter(
        (code, days) for code, age in ages for days in (7, 30, 90) if age < days
    )
    estimates = rows(trends.dgim_skill_counts(spark, input_dir))
    assert Counter(row[:2] for row in estimates) == Counter(exact_counts.keys())
    for code, days, estimate, num_buckets in estimates:
        assert abs(estimate - exact_counts[code, days]) <= exact_counts[code, days] / 2
        assert 1 <= num_buckets <= 2 * (math.log2(exact_counts[code, days]) + 1)

    exact_total = sum(age < 30 for _, age in ages)
    [(days, estimate)] = rows(trends.dgim_mention_count(spark, input_dir))
    assert days == 30 and abs(estimate - exact_total) <= exact_total / 2


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    salaries = defaultdict(list)
    query = f"SELECT title, annual_salary FROM ({JOBS_WITH_PAY_SQL}) WHERE annual_salary NOT NULL"
    for title, salary in sql_rows(input_dir, query):
        bisect.insort(salaries[title], salary)
    estimates = rows(dashboards.salary_quartiles_approx(spark, input_dir))
    assert {row[0]: row[1] for row in estimates} == {
        title: len(values) for title, values in salaries.items()
    }
    for title, count, *quartiles in estimates:
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
            ranks = [
                rank
                for rank, salary in enumerate(salaries[title], 1)
                if salary == value
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.01 * count + 1
            )
