"""Fairness metrics that compare predictions across groups of jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide


def group_means(predictions: DataFrame, group_col: str, label_col: str) -> DataFrame:
    """Return `row_count`, `avg_actual` and `avg_prediction` for each group."""
    return predictions.groupBy(group_col).agg(
        count("*").alias("row_count"),
        avg(label_col).alias("avg_actual"),
        avg("prediction").alias("avg_prediction"),
    )


def with_disparate_impact(
    means: DataFrame, group_col: str, privileged: str, unprivileged: str | None = None
) -> DataFrame:
    """Add `disparate_impact`: the ratio of a group's `avg_prediction` to the privileged group's.

    If `unprivileged` is given, every row gets that group's ratio; otherwise each row gets its own.
    The ratio is null if a named group is absent or the divisor is 0. `means` is read more than once.
    """

    def get_group_mean(group: str) -> Column:
        return (
            means.where(col(group_col) == group).agg(F.max("avg_prediction")).scalar()
        )

    numerator = (
        col("avg_prediction") if unprivileged is None else get_group_mean(unprivileged)
    )
    return means.withColumn(
        "disparate_impact", try_divide(numerator, get_group_mean(privileged))
    )
