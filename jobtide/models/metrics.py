"""Regression evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

from jobtide.functions.aggregates import has_multiple_values


def regression_metrics(predictions: DataFrame, label_col: str) -> DataFrame:
    """Compute one row of `row_count`, `rmse` and `r2` for `prediction` in a single pass.

    `rmse` and `r2` are null for empty input. `r2` is also null when all labels are equal.
    """
    mse = avg(F.pow(col(label_col) - col("prediction"), 2))
    return predictions.agg(
        count("*").alias("row_count"),
        sqrt(mse).alias("rmse"),
        when(
            has_multiple_values(label_col), 1 - try_divide(mse, var_pop(label_col))
        ).alias("r2"),
    )
