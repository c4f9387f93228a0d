"""Test samples and splits for size, row integrity, uniformity and independence from row order."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from jobtide.operators import sampling
from jobtide.operators.copies import union_all
from jobtide.plans import samples
from jobtide.plans.preparation_sql import (
    CLEAN_POSTINGS_SQL,
    FEATURE_TABLE_SQL,
    WIDE_POSTINGS_BUILD_SQL,
)
from tests.compare import rows, sql_rows
from tests.made_up import posting, write_tables


def assert_binomial(successes, trials, prob):
    assert abs(successes - trials * prob) <= 4 * math.sqrt(trials * prob * (1 - prob))


def test_sample_contains_expected_fraction_of_feature_table(spark, data_dir):
    population = sql_rows(data_dir, FEATURE_TABLE_SQL)
    sample = rows(samples.sample_fraction(spark, data_dir))
    assert Counter(sample) <= Counter(population)
    assert_binomial(len(sample), len(population), 0.15)


def test_bernoulli_samples_duplicates_independently_and_ignores_row_order(spark):
    df = spark.range(6000).select(when(col("id") % 2 == 0, col("id")).alias("value"))
    sample = rows(sampling.bernoulli_sample(df, 0.15))
    assert_binomial(sample.count((None,)), 3000, 0.15)
    assert rows(sampling.bernoulli_sample(df.repartition(5), 0.15)) == sample
    assert rows(sampling.bernoulli_sample(df, 0.15, seed=2)) != sample


def test_train_and_test_splits_have_disjoint_jobs(spark, data_dir):
    split_rows = rows(samples.train_test_split(spark, data_dir))
    assert Counter(row[:-1] for row in split_rows) == Counter(
        sql_rows(data_dir, FEATURE_TABLE_SQL)
    )
    assignments = list(dict.fromkeys((row[0], row[-1]) for row in split_rows))
    assert len(assignments) == len({job_id for job_id, _ in assignments})
    for half in (
        assignments[: len(assignments) // 2],
        assignments[len(assignments) // 2 :],
    ):
        assert_binomial(sum(split == "train" for _, split in half), len(half), 0.8)


def test_reservoir_does_not_oversample_small_partitions(spark):
    small_df = spark.range(10, numPartitions=1).select(lit("few").alias("part"))
    large_df = spark.range(90, numPartitions=1).select(lit("many").alias("part"))
    draws = rows(
        union_all(
            sampling.reservoir(small_df.union(large_df), 20, seed) for seed in range(12)
        )
    )
    assert len(draws) == 240
    assert_binomial(draws.count(("few",)), 240, 0.1)


def test_two_stage_reservoir_sample_is_uniform(spark):
    group = when(col("id") >= 3000, col("id"))
    df = spark.range(9000).select(
        group.alias("group"), (col("id") % 4 == 0).alias("marked")
    )
    sample = rows(
        sampling.two_stage_reservoir_sample(df.select("group"), lambda _: df, 900)
    )
    assert len(sample) == 900 and Counter(sample) <= Counter(rows(df))
    hot_key_flags = [marked for group, marked in sample if group is None]
    assert_binomial(len(hot_key_flags), 900, 1 / 3)
    assert_binomial(sum(hot_key_flags), len(hot_key_flags), 1 / 4)


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
def test_reservoir_sample_is_subset_of_wide_table(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    population = sql_rows(input_dir, WIDE_POSTINGS_BUILD_SQL)
    sample = rows(samples.reservoir_sample(spark, input_dir))
    assert len(sample) == min(5, len(population))
    assert Counter(sample) <= Counter(population)


def test_reservoir_returns_all_rows_when_table_is_smaller_than_sample_size(
    spark, tmp_path
):
    postings = [
        posting(None),
        posting(None, company_id=None),
        posting(1, company_id=None),
    ]
    input_dir = write_tables(
        tmp_path, postings=postings, job_industries=[(1, 8), (1, 9)]
    )
    assert rows(samples.reservoir_sample(spark, input_dir)) == sql_rows(
        input_dir, WIDE_POSTINGS_BUILD_SQL
    )


@pytest.mark.parametrize("tables, size", [("data_dir", 1000), ("odd_dir", 3)])
def test_stratified_sample_has_expected_size_per_work_type(
    spark, request, tables, size
):
    input_dir = request.getfixturevalue(tables)
    sample_df = samples.reservoir_per_group(spark, input_dir, size=size)
    work_type_idx = sample_df.columns.index("work_type")
    jobs = sql_rows(input_dir, CLEAN_POSTINGS_SQL)
    sample = rows(sample_df)
    assert Counter(sample) <= Counter(jobs)
    group_sizes = Counter(job[work_type_idx] for job in jobs)
    assert Counter(job[work_type_idx] for job in sample) == {
        work_type: min(size, n) for work_type, n in group_sizes.items()
    }

    largest_group = group_sizes.most_common(1)[0][0]
    ids = sorted(job[0] for job in jobs if job[work_type_idx] == largest_group)
    assert_binomial(
        len({job[0] for job in sample} & set(ids[: len(ids) // 2])), size, 0.5
    )
