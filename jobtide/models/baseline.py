"""Baseline model that predicts the mean label of each row's group.

All rows in a group share one prediction, so metrics are computed from per-group aggregates
without joining the predictions back to the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from jobtide.functions.aggregates import total
from jobtide.operators.joins import look_up
from jobtide.workspace import stage


def metrics(df: DataFrame, group_cols: Sequence[str], label_col: str) -> DataFrame:
    """Return one row of `row_count`, `rmse` and `r2`. Null handling matches `regression_metrics`."""
    group_stats = df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        avg(label_col).alias("mean"),
        var_pop(label_col).alias("variance"),
        F.min(label_col).alias("low"),
        F.max(label_col).alias("high"),
    )
    group_stats = stage(group_stats, "baseline-groups")
    # Subtract the global mean before squaring to avoid catastrophic cancellation when labels are
    # large and close together.
    global_mean = group_stats.agg(_row_weighted_mean(col("mean"))).scalar()
    within_var = _row_weighted_mean(col("variance"))
    between_var = _row_weighted_mean(col("offset") ** 2)
    return group_stats.withColumn("offset", col("mean") - global_mean).agg(
        total("row_count").alias("row_count"),
        sqrt(within_var).alias("rmse"),
        when(
            F.min("low") < F.max("high"),
            try_divide(between_var, within_var + between_var),
        ).alias("r2"),
    )


def mean_predictions(
    df: DataFrame, group_cols: Sequence[str], label_col: str, by: str
) -> DataFrame:
    """Return `row_count` and `avg_prediction` per value of `by`. `group_cols` must be non-null."""
    aggregations = count("*").alias("row_count"), avg(label_col).alias("mean")
    subgroup_stats = stage(
        df.groupBy(*group_cols, by).agg(*aggregations), "baseline-cells"
    )
    predictions = subgroup_stats.groupBy(*group_cols).agg(
        _row_weighted_mean(col("mean")).alias("prediction")
    )
    return (
        look_up(subgroup_stats, predictions, group_cols, "inner")
        .groupBy(by)
        .agg(
            F.sum("row_count").alias("row_count"),
            _row_weighted_mean(col("prediction")).alias("avg_prediction"),
        )
    )


def _row_weighted_mean(value: Column) -> Column:
    """Return the mean of a per-group value, weighted by each group's `row_count`."""
    return F.sum(value * col("row_count")) / F.sum("row_count")
