"""Tasks recomputed after executor loss must partition their rows exactly as on the first attempt."""

import pytest
from pyspark.sql.functions import col, when

from jobtide.operators import joins, ranking, sampling

OPERATORS = {
    "join": lambda df: joins.skew_join(
        df, df.where("id % 10 = 0").select("key"), "key"
    ),
    "ranks": lambda df: ranking.with_row_number(df, ["id"], by=["key"]),
    "sample": lambda df: sampling.bernoulli_sample(df.select("key"), 0.3),
    "sample per group": lambda df: sampling.sample_per_group(df, ["key"], "id", 3),
}


def simulate_shuffle_output_loss(spark):
    """Unregister some shuffle map outputs to simulate executor loss, and return how many."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()
    statuses = tracker.shuffleStatuses().valuesIterator()
    lost_count = 0
    while statuses.hasNext():
        status = statuses.next()
        if count_before := status.numAvailableMapOutputs():
            status.removeMapOutput(0, server_id)
            lost_count += count_before - status.numAvailableMapOutputs()
    tracker.incrementEpoch()
    return lost_count


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_partial_recomputation(
    spark, configure, no_broadcast, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 50)
    result_df = OPERATORS[name](
        spark.range(900, numPartitions=6).withColumn("key", skewed_key)
    )
    expected = sorted(result_df.collect())
    assert simulate_shuffle_output_loss(spark) > 0
    assert sorted(result_df.collect()) == expected
