"""Random forest model that predicts an offer's median salary from the feature table."""

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit

from jobtide.models import storage
from jobtide.models.encoding import FeatureEncoder
from jobtide.operators.merging import CATEGORY_FEATURES, COUNT_FEATURES, LABEL
from jobtide.operators.sampling import DEFAULT_SEED
from jobtide.workspace import checkpoint, run_concurrently, repartition_for_training

# MLlib caches every example with its per-tree weights, and scans that cache at each tree level.
BYTES_PER_EXAMPLE = 128
BYTES_PER_TREE_WEIGHT = 4


@dataclass(frozen=True)
class SalaryForest:
    """A fitted random forest and its encoder. `trees` is None if the training set was empty."""

    encoder: FeatureEncoder
    trees: RandomForestRegressionModel | None
    label_range: tuple[float, float] | tuple[None, None]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        seed: int = DEFAULT_SEED,
        trees: int = 100,
        max_depth: int = 5,
    ) -> "SalaryForest":
        """Fit the category indices, scaling factors and random forest using only `df`."""
        encoder, (count, min_label, max_label) = run_concurrently(
            df.sparkSession,
            lambda: FeatureEncoder.fit(df, CATEGORY_FEATURES, COUNT_FEATURES),
            df.agg(F.count("*"), F.min(LABEL), F.max(LABEL)).first,
        )
        if count == 0:
            return cls(encoder, None, (min_label, max_label))
        # MLlib's bootstrap sampling depends on row order. Sorting and checkpointing make runs
        # reproducible, and let a lost executor's partitions be reloaded instead of recomputed.
        examples = encoder.transform(df).select(LABEL, *encoder.scaled_columns)
        examples = repartition_for_training(
            examples, count, BYTES_PER_EXAMPLE + trees * BYTES_PER_TREE_WEIGHT
        )
        examples = checkpoint(examples.sortWithinPartitions(*examples.columns))
        estimator = RandomForestRegressor(
            labelCol=LABEL, numTrees=trees, maxDepth=max_depth, seed=seed
        )
        return cls(
            encoder,
            estimator.fit(_assemble_features(examples, encoder)),
            (min_label, max_label),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a `prediction` column, including for rows with categories unseen in training."""
        if self.trees is None:
            return df.withColumn("prediction", lit(None).cast("double"))
        scored = self.trees.transform(
            _assemble_features(self.encoder.transform(df), self.encoder)
        )
        # Clamp to the label range, which a mean of leaf values can exceed by floating-point error.
        min_label, max_label = map(lit, self.label_range)
        clamped = least(greatest("prediction", min_label), max_label)
        return scored.select(*df.columns, clamped.alias("prediction"))

    def save(self, model_dir: str, mode: str = "error") -> None:
        """Save the model. An existing model is replaced only with `mode="overwrite"`."""
        encoder = self.encoder
        encoder.categories.write.parquet(f"{model_dir}/categories", mode=mode)
        storage.save_mllib_model(self.trees, f"{model_dir}/trees", mode)
        settings = {
            "sizes": encoder.sizes,
            "deviations": encoder.deviations,
            "label_range": self.label_range,
        }
        storage.save_settings(
            encoder.categories.sparkSession, model_dir, settings, mode
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SalaryForest":
        """Load a saved model."""
        settings = storage.load_settings(spark, model_dir)
        categories = spark.read.parquet(f"{model_dir}/categories")
        encoder = FeatureEncoder(categories, settings["sizes"], settings["deviations"])
        min_label, max_label = settings["label_range"]
        trees = (
            None
            if min_label is None
            else RandomForestRegressionModel.load(f"{model_dir}/trees")
        )
        return cls(encoder, trees, (min_label, max_label))


def _assemble_features(df: DataFrame, encoder: FeatureEncoder) -> DataFrame:
    return VectorAssembler(
        inputCols=encoder.scaled_columns, outputCol="features"
    ).transform(df)
