"""Tests that join, ranking and copy operators match plain Spark and spread hot keys across tasks."""

import random
import statistics
from collections import defaultdict
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import array, col, desc, lit, row_number, when

from jobtide import workspace
from jobtide.operators import copies, joins, ranking, screening, sizing
from jobtide.plans import lookups, preparation
from jobtide.sources.export import Export
from tests.compare import rows
from tests.made_up import create_df
from tests.plans import largest_partition_share, get_physical_plan


@pytest.fixture
def all_partitions(configure):
    """Disable AQE partition coalescing so small tables keep multiple partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def make_skewed_df(spark, num_rows, value_col, hot_key):
    """Create a DataFrame over 40 keys, with every third row assigned to `hot_key`."""
    key = when(col("id") % 3 == 0, lit(hot_key)).otherwise(col("id") % 40)
    return spark.range(num_rows, numPartitions=8).select(
        key.alias("key"), col("id").alias(value_col)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("left_hot, right_hot", [(1, 1), (1, 2), (None, None), (99, 2)])
def test_skew_join_matches_plain_join(spark, no_broadcast, how, left_hot, right_hot):
    left = make_skewed_df(spark, 200, "a", left_hot)
    # The filter leaves some partitions without the hot key, so some of its shards are empty.
    right = make_skewed_df(spark, 240, "b", right_hot).where("b < 60")
    assert rows(joins.skew_join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


def test_join_chain_matches_plain_joins_and_shuffles_rows_once(spark, no_broadcast):
    left = make_skewed_df(spark, 200, "a", 1)
    right = make_skewed_df(spark, 90, "b", 2)
    first_lookup, second_lookup = (
        make_skewed_df(spark, 30, name, 1).groupBy("key").max(name) for name in "cd"
    )
    chain = joins.JoinChain(left, "key").look_up(first_lookup).look_up(second_lookup)
    shuffles = [
        line
        for line in get_physical_plan(chain.rows()).splitlines()
        if "Exchange hash" in line
    ]
    assert sum("_shard" in line for line in shuffles) == 3
    expected_df = left.join(first_lookup, "key", "left").join(
        second_lookup, "key", "left"
    )
    renamed_right = right.withColumnRenamed("b", "e")
    expected_df = expected_df.join(right, "key", "left").join(
        renamed_right, "key", "left"
    )
    assert rows(chain.join(right).join(renamed_right).rows()) == rows(expected_df)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_spreads_hot_key_across_partitions(
    spark, configure, no_broadcast, all_partitions, hot_side
):
    configure("spark.sql.shuffle.partitions", 32)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed_df = spark.range(30_000, numPartitions=24).select(key)
    uniform_df = spark.range(30_000).toDF("key")
    left, right = (
        (skewed_df, uniform_df) if hot_side == "left" else (uniform_df, skewed_df)
    )
    assert largest_partition_share(left.join(right, "key", "left")) > 0.25
    assert largest_partition_share(joins.skew_join(left, right, "key")) < 0.1


def test_join_fan_out_is_rebalanced_in_next_join(
    spark, configure, no_broadcast, all_partitions
):
    configure("spark.sql.shuffle.partitions", 32)
    jobs_df = spark.range(20_000).select(
        col("id").alias("key"), (col("id") + 1).alias("owner")
    )
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    offers_df = spark.range(20_000, numPartitions=24).select(key)
    owners_df = jobs_df.select("owner")
    joined_df = (
        joins.JoinChain(jobs_df, "key")
        .join(offers_df)
        .then_on("owner")
        .look_up(owners_df)
        .rows()
    )
    assert largest_partition_share(joined_df) < 0.15


def test_skew_join_spreads_hot_key_from_single_input_partition(
    spark, configure, no_broadcast, all_partitions
):
    configure("spark.sql.shuffle.partitions", 32)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(30_000, numPartitions=1).withColumn("key", key)
    joined_df = joins.skew_join(skewed_df, spark.range(30_000).toDF("key"), "key")
    assert largest_partition_share(joined_df) < 0.1


def test_finds_hot_keys_despite_inaccurate_size_estimate(spark):
    filtered_df = (
        spark.range(10_000_000).where("id < 900").select((col("id") % 3).alias("key"))
    )
    assert sizing.find_hot_keys(filtered_df, ["key"]) == {(0,): 6, (1,): 6, (2,): 6}


def test_skew_is_measured_once_per_table_and_never_for_lookups(
    spark, tiny_dir, no_broadcast, monkeypatch
):
    measured_dfs = []
    original_measure = sizing._measure
    monkeypatch.setattr(
        sizing,
        "_measure",
        lambda df, keys: measured_dfs.append(df) or original_measure(df, keys),
    )
    lookups.company_salaries(spark, tiny_dir)
    lookups.companies_by_speciality(spark, tiny_dir)
    assert not measured_dfs
    preparation.feature_table(spark, tiny_dir)
    assert len(measured_dfs) == len({tuple(df.columns) for df in measured_dfs}) == 4


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
@pytest.mark.parametrize("max_words", [0, screening.MAX_FILTER_WORDS])
def test_bloom_filtered_join_matches_plain_join(
    spark, no_broadcast, monkeypatch, how, max_words
):
    monkeypatch.setattr(screening, "MAX_FILTER_WORDS", max_words)
    left = make_skewed_df(spark, 200, "a", None)
    right = make_skewed_df(spark, 12, "b", None)
    joined_df = screening.bloom_filtered_join(left, right, ["key"], how)
    assert rows(joined_df) == rows(left.join(right, "key", how))


def test_lookup_supports_array_join_keys(spark, no_broadcast):
    left = make_skewed_df(spark, 200, "a", 1).withColumn("key", array("key"))
    lookup_df = left.groupBy("key").count()
    assert rows(joins.look_up(left, lookup_df, "key")) == rows(
        left.join(lookup_df, "key")
    )


def test_broadcasts_only_inputs_of_known_small_size(spark, data_dir, configure):
    export = Export(spark, data_dir)
    configure("spark.sql.autoBroadcastJoinThreshold", "20k")
    assert sizing.fits_broadcast(export["skills"].distinct())
    assert not sizing.fits_broadcast(export["postings"].select("job_id").limit(1))


@pytest.mark.parametrize("by", [(), ("group",)])
def test_row_numbers_match_window_function(spark, all_partitions, by):
    group = when(col("id") % 2 == 0, None).otherwise(col("id") % 7).alias("group")
    df = spark.range(2000).select("id", group, (col("id") * 37 % 11).alias("score"))
    order = [desc("score"), "id"]
    expected_df = df.withColumn(
        "position", row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    numbered_df = ranking.with_row_number(df, order, by=by)
    assert rows(numbered_df) == rows(expected_df)
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_median_is_exact(spark, all_partitions):
    rng = random.Random(1)
    records = [
        (rng.choice([0] * 30 + [None, *range(60)]), rng.randrange(50) / 4)
        for _ in range(400)
    ]
    groups = defaultdict(list)
    for group, value in records:
        groups[group].append(value)
    df = create_df(spark, [*records, (0, None), (99, None)], "group int, value double")
    actual = {
        row[0]: row[1:]
        for row in rows(ranking.compute_exact_stats(df, ["group"], "value"))
    }
    assert actual == {
        group: (len(values), min(values), statistics.median(values), max(values))
        for group, values in groups.items()
    }


def test_top_rows_applies_limit_before_each_shuffle(spark):
    df = spark.range(500, numPartitions=8).withColumn("group", col("id") % 2)
    top_df = ranking.top_rows_per_group(df, ["group"], [desc("id")], 2, shards=3)
    assert rows(top_df) == [(496, 0, 2), (497, 1, 2), (498, 0, 1), (499, 1, 1)]
    assert get_physical_plan(top_df.select("*")).count(", 2, Partial") == 2
    assert rows(ranking.get_top_rows(df, [desc("id")], 2)) == [(1, 499, 1), (2, 498, 0)]


def test_expand_copies_indexes_each_copy_and_balances_partitions(spark):
    counts_df = create_df(
        spark,
        [("a", 1), (None, 10), ("c", 11), ("d", 995)],
        "value string, copies bigint",
    )
    expanded_df = copies.expand_copies(counts_df, chunk_size=10)
    assert rows(expanded_df) == [
        (value, index) for value, count in rows(counts_df) for index in range(count)
    ]
    assert largest_partition_share(expanded_df) < 0.5


def test_stages_intermediate_results_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path
        for path in workspace.stage(spark.range(3), "trial").inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
