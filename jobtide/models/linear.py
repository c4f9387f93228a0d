"""Ridge regression of annual salary on a job's categorical features and optional listing time.

Categories seen in training are one-hot encoded using an index lookup table. Unseen categories
contribute nothing to a prediction.
"""

import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    stddev_pop,
    unix_seconds,
    when,
)

from jobtide.functions.dates import SECONDS_PER_DAY
from jobtide.functions.hashing import encode
from jobtide.models import storage
from jobtide.models.encoding import (
    number_categories,
    sparse_vector,
    with_category_indices,
)
from jobtide.workspace import checkpoint, repartition_for_training, stage

log = logging.getLogger(__name__)

LABEL = "annual_salary"
POSTING_CATEGORIES = (
    "location",
    "work_type",
    "formatted_experience_level",
    "remote_allowed",
)
SECONDS_PER_YEAR = 365.25 * SECONDS_PER_DAY

# The L2 penalty acts like this many average-salary jobs in every category. It stops a rare category
# from overfitting to one mistyped salary, and its effect diminishes as the category grows.
PRIOR_JOBS = 50


@dataclass(frozen=True)
class FeatureSpec:
    """The model's input features and their fitted encoding.

    Attributes:
        categories: The output of `number_categories` for the columns in `sizes`.
        time: Optional timestamp column, encoded as years since `mean_seconds`, or 0 if missing.
    """

    categories: DataFrame
    sizes: dict[str, int]
    time: str | None
    mean_seconds: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        categorical_cols: Sequence[str],
        time: str | None,
        mean_seconds: float,
    ) -> Self:
        """Index the categories in `df`. Null is treated as a separate category."""
        encoded = df.select(
            *[encode(name).alias(f"_{name}") for name in categorical_cols]
        )
        categories = stage(number_categories(encoded, encoded.columns), "categories")
        sizes = dict(categories.groupBy("column_name").count().collect())
        return cls(
            categories,
            {name: sizes.get(f"_{name}", 0) for name in categorical_cols},
            time,
            mean_seconds,
        )

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add `features`: each column one-hot encoded with an unseen-value slot, then the time."""
        sizes = {f"_{name}": size for name, size in self.sizes.items()}
        encoded = df.withColumns({f"_{name}": encode(name) for name in self.sizes})
        *offsets, time_index = accumulate(
            (size + 1 for size in sizes.values()), initial=0
        )
        one_hot_indices = [
            col(f"{name}_indexed") + offset
            for name, offset in zip(sizes, offsets, strict=True)
        ]
        seconds = unix_seconds(self.time) if self.time else lit(None)
        years = coalesce((seconds - self.mean_seconds) / SECONDS_PER_YEAR, lit(0.0))
        values = array(*[lit(1.0)] * len(one_hot_indices), years)
        features = sparse_vector(
            time_index + 1, array(*one_hot_indices, lit(time_index)), values
        )
        indexed = with_category_indices(encoded, self.categories, sizes)
        return indexed.select(*df.columns, features.alias("features"))


@dataclass(frozen=True)
class LinearSalaryModel:
    """A fitted regression. Predicts `mean_salary` if trained on fewer than two distinct salaries.

    Labels are divided by `unit`, the largest absolute label, so squaring them cannot overflow.
    """

    inputs: FeatureSpec
    mean_salary: float
    unit: float
    regression: LinearRegressionModel | None

    @classmethod
    def fit(
        cls,
        jobs: DataFrame,
        categorical_cols: Sequence[str],
        time: str | None = None,
        tolerance: float = 1e-5,
        max_passes: int = 1000,
    ) -> "LinearSalaryModel":
        """Fit on `jobs`, which is scanned several times and must have a non-null `annual_salary`.

        Training stops when the relative change in loss falls below `tolerance`. Logs a warning if
        `max_passes` is reached first, and another with the count of any jobs excluded for having a
        non-finite salary.
        """
        is_finite = F.abs(LABEL) <= sys.float_info.max
        non_finite_count, scale = jobs.agg(
            count_if(~is_finite), F.max(when(is_finite, F.abs(LABEL)))
        ).first()
        if non_finite_count:
            log.warning(
                "%d jobs have no finite pay and are not trained on", non_finite_count
            )
        scale = scale or 1.0
        jobs = jobs.where(is_finite).withColumn(LABEL, col(LABEL) / scale)
        seconds = unix_seconds(time) if time else lit(0)
        summary = jobs.agg(F.count("*"), avg(LABEL), stddev_pop(LABEL), avg(seconds))
        count, mean, stddev, mean_seconds = (value or 0 for value in summary.first())
        inputs = FeatureSpec.fit(jobs, categorical_cols, time, mean_seconds)
        if not stddev:
            return cls(inputs, mean * scale, scale, None)
        examples = checkpoint(
            repartition_for_training(
                inputs.with_features(jobs).select(LABEL, "features"), count
            )
        )
        # MLlib divides the penalty by the label's stddev and the squared errors by the row count.
        regression = LinearRegression(
            labelCol=LABEL,
            regParam=PRIOR_JOBS * stddev / count,
            standardization=False,
            solver="l-bfgs",
            tol=tolerance,
            maxIter=max_passes,
        ).fit(examples)
        if regression.summary.totalIterations >= max_passes:
            log.warning(
                "the linear model has not converged after %d passes", max_passes
            )
        return cls(inputs, mean * scale, scale, regression)

    def predict(self, jobs: DataFrame) -> DataFrame:
        """Add a `prediction` column, clamped to finite values."""
        if self.regression is None:
            return jobs.withColumn("prediction", lit(self.mean_salary))
        scored = self.regression.transform(self.inputs.with_features(jobs)).drop(
            "features"
        )
        max_float = lit(sys.float_info.max)
        salary = greatest(least(col("prediction") * self.unit, max_float), -max_float)
        return scored.withColumn("prediction", salary)

    def save(self, spark: SparkSession, model_dir: str, mode: str = "error") -> None:
        """Save the model. An existing model is replaced only with `mode="overwrite"`."""
        inputs = self.inputs
        inputs.categories.write.parquet(f"{model_dir}/categories", mode=mode)
        storage.save_mllib_model(self.regression, f"{model_dir}/regression", mode)
        settings = {
            "inputs": {
                name: getattr(inputs, name)
                for name in ("sizes", "time", "mean_seconds")
            },
            "mean_salary": self.mean_salary,
            "unit": self.unit,
            "fitted": self.regression is not None,
        }
        storage.save_settings(spark, model_dir, settings, mode)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "LinearSalaryModel":
        """Load a saved model."""
        settings = storage.load_settings(spark, model_dir)
        inputs = FeatureSpec(
            spark.read.parquet(f"{model_dir}/categories"), **settings["inputs"]
        )
        regression = (
            LinearRegressionModel.load(f"{model_dir}/regression")
            if settings["fitted"]
            else None
        )
        return cls(inputs, settings["mean_salary"], settings["unit"], regression)
