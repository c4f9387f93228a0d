"""Salary prediction models and fairness audits of their predictions across locations."""

import logging
from collections import ChainMap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from jobtide.models import baseline, encoding, storage
from jobtide.models.forest import SalaryForest
from jobtide.models.linear import POSTING_CATEGORIES, LinearSalaryModel
from jobtide.models.metrics import regression_metrics
from jobtide.operators import cleaning, fairness, merging, sampling
from jobtide.operators.merging import CATEGORY_FEATURES, COUNT_FEATURES, LABEL
from jobtide.operators.sampling import DEFAULT_SEED, TEST, TRAIN
from jobtide.sources import feed
from jobtide.sources.curated import Curated
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.workspace import checkpoint, map_concurrently, run_concurrently, stage

log = logging.getLogger(__name__)

BASELINE_GROUP = ("job_industry_name", "work_type")
PRIVILEGED_LOCATION = "Velmorra, ZV"
UNPRIVILEGED_LOCATION = "Dunmarrow, QK"

SHORT_FEATURE_NAMES = {
    "location": "location",
    "job_industry_name": "industry",
    "work_type": "work_type",
    "remote_allowed": "remote",
    "company_employee_count": "employees",
    "company_follower_count": "followers",
}


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the values of the random forest's four categorical features by frequency.

    `encoding.with_category_indices` applies the indices and maps unseen values to the next index.
    """
    return encoding.number_categories(
        _load_features(spark, data_dir), CATEGORY_FEATURES
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the random forest's six features and scale each to unit standard deviation."""
    features = checkpoint(_load_features(spark, data_dir))
    encoder = encoding.FeatureEncoder.fit(features, CATEGORY_FEATURES, COUNT_FEATURES)
    scaled_columns = [
        col(f"{name}_scaled").alias(f"{short_name}_scaled")
        for name, short_name in SHORT_FEATURE_NAMES.items()
    ]
    return encoder.transform(features).select("job_id", LABEL, *scaled_columns)


def baseline_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a baseline that predicts the mean salary per industry and work type."""
    return baseline.metrics(_load_features(spark, data_dir), BASELINE_GROUP, LABEL)


def baseline_disparate_impact(
    spark: SparkSession, data_dir: str, privileged: str = PRIVILEGED_LOCATION
) -> DataFrame:
    """Compute disparate impact by location for a baseline that has no location feature.

    This is the benchmark for `fairness_audit`: it shows the disparity explained by job mix alone.
    """
    means = baseline.mean_predictions(
        _load_features(spark, data_dir), BASELINE_GROUP, LABEL, "location"
    )
    return fairness.with_disparate_impact(checkpoint(means), "location", privileged)


def salary_forest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the salary random forest on 80% of the jobs and score the entire feature table.

    Writes the `model` and the `predictions` table, and reports `metrics` on the test set.
    The test `rmse` and `r2` are added to every returned row.
    """
    output = Output(spark, output_dir, "salary-forest")
    return _train_and_test_forest(_load_features(spark, data_dir), output, seed)


def salary_forest_sampled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.15,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run `salary_forest` on a sample of the feature table to train faster on large datasets."""
    sample = sampling.bernoulli_sample(_load_features(spark, data_dir), fraction, seed)
    return _train_and_test_forest(
        sample, Output(spark, output_dir, "sampled-forest"), seed
    )


def salary_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Predict salaries for new jobs in the feed using the random forest saved in `model_dir`.

    `model_dir` can point to the `model` output of `salary_forest`. If no model exists, one is first
    trained on all stored jobs and saved there. Feed data is never used for fitting.
    """
    model_dir = model_dir or Output(spark, None, "forest-scoring").path("model")
    if not storage.is_saved(spark, model_dir):
        SalaryForest.fit(checkpoint(_load_features(spark, data_dir)), seed).save(
            model_dir
        )
    return SalaryForest.load(spark, model_dir).predict(
        _build_new_job_features(Export(spark, data_dir))
    )


def fairness_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    privileged: str = PRIVILEGED_LOCATION,
    unprivileged: str = UNPRIVILEGED_LOCATION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute the sampled random forest's mean prediction per location on the test set.

    `disparate_impact` is the ratio of the unprivileged location's mean to the privileged one's. If
    either has no test rows, the ratio is null and a warning is logged for that location.
    """
    predictions = salary_forest_sampled(spark, data_dir, output_dir, seed=seed)
    means = checkpoint(
        fairness.group_means(_filter_split(predictions, TEST), "location", LABEL)
    )
    required = {privileged, unprivileged}
    present = {
        row.location for row in means.where(col("location").isin(required)).collect()
    }
    for location in sorted(required - present):
        log.warning(
            "no held-out job in %r, so there is no disparate impact to report", location
        )
    audit = fairness.with_disparate_impact(means, "location", privileged, unprivileged)
    return audit.withColumnRenamed("row_count", "test_rows")


def salary_linear(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit a linear model of annual salary on job attributes and score every job.

    Jobs with a positive salary are split into `train` and `test`; the rest are `unlabelled`. Writes
    the `model` and the `predictions` table, and reports `metrics` on the test set.
    """
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "salary-linear")
    categories = [*POSTING_CATEGORIES, "industry_id"]
    split_expr = when(
        col("annual_salary") > 0, sampling.assign_split("job_id", seed=seed)
    )
    jobs = checkpoint(
        cleaning.jobs_with_pay(export["postings"], [*POSTING_CATEGORIES, "listed_time"])
        .join(merging.get_min_industry_ids(export["job_industries"]), "job_id", "left")
        .withColumn("split", split_expr.otherwise("unlabelled"))
        .select("job_id", "annual_salary", "split", "listed_time", *categories)
    )
    model = LinearSalaryModel.fit(
        _filter_split(jobs, TRAIN), categories, time="listed_time"
    )
    model.save(spark, output.path("model"), "overwrite")
    predictions = output.table(
        "predictions", model.predict(jobs).drop("listed_time", *categories)
    )
    output.report(
        "metrics", regression_metrics(_filter_split(predictions, TEST), "annual_salary")
    )
    return predictions


def _load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return Curated(spark, data_dir).features()


def _build_new_job_features(export: Export) -> DataFrame:
    """Build the feature table for jobs that are in the feed but not in the export."""
    existing_ids = stage(export["postings"].select("job_id").distinct(), "stored-jobs")

    def stage_topic(topic: str) -> DataFrame:
        records = feed.parse_topic_records(export.feed, topic).dropna(subset="job_id")
        # Postings are deduplicated downstream, so redelivered records only need to be dropped
        # from the other topics.
        if topic == "postings":
            filtered_df = records.join(existing_ids, "job_id", "anti")
        else:
            filtered_df = records.distinct()
        return stage(filtered_df.drop(*feed.ENVELOPE_COLUMNS), topic)

    tables = map_concurrently(
        export.spark, stage_topic, ["postings", "salaries", "job_industries"]
    )
    return stage(merging.feature_table(ChainMap(tables, export)), "new-features")


def _filter_split(df: DataFrame, split: str) -> DataFrame:
    return df.where(col("split") == split)


def _train_and_test_forest(features: DataFrame, output: Output, seed: int) -> DataFrame:
    split_df = checkpoint(
        features.withColumn("split", sampling.assign_split("job_id", seed=seed))
    )
    model = SalaryForest.fit(_filter_split(split_df, TRAIN), seed)
    predictions, _ = run_concurrently(
        output.spark,
        lambda: output.table("predictions", model.predict(split_df)),
        lambda: model.save(output.path("model"), "overwrite"),
    )
    metrics = output.report(
        "metrics", regression_metrics(_filter_split(predictions, TEST), LABEL)
    ).first()
    return predictions.withColumns(
        {name: lit(metrics[name]).cast("double") for name in ("rmse", "r2")}
    )
