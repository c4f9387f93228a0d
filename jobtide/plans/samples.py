"""Samples and splits for quick experiments. Deterministic for a given input and seed."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import cleaning, merging, sampling
from jobtide.operators.joins import look_up
from jobtide.operators.sampling import DEFAULT_SEED
from jobtide.operators.sizing import stage_if_large
from jobtide.sources.export import Export
from jobtide.workspace import stage


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a Bernoulli sample of the feature table with per-row probability `fraction`."""
    return sampling.bernoulli_sample(
        merging.feature_table(Export(spark, data_dir)), fraction, seed
    )


def train_test_split(
    spark: SparkSession,
    data_dir: str,
    train_share: float = 0.8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a `split` column to the feature table, assigning each job to either `train` or `test`."""
    features = merging.feature_table(Export(spark, data_dir))
    return features.withColumn(
        "split", sampling.assign_split("job_id", train_share, seed)
    )


def reservoir_sample(
    spark: SparkSession, data_dir: str, size: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a uniform random sample of up to `size` full rows from the wide table."""
    export = Export(spark, data_dir)
    row_keys = merging.wide_measures(export).select("job_id", "company_id")

    def build_wide_rows(ids: DataFrame) -> DataFrame:
        return merging.wide_postings(merging.filter_tables_by_ids(export, ids))

    return sampling.two_stage_reservoir_sample(row_keys, build_wide_rows, size, seed)


def reservoir_per_group(
    spark: SparkSession,
    data_dir: str,
    by: str = "work_type",
    size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample up to `size` cleaned postings per `by` group so that rare groups are represented."""
    postings = Export(spark, data_dir)["postings"]
    cleaned_df = cleaning.clean_postings(postings, [by])
    sampled_ids = sampling.sample_per_group(
        cleaned_df, [by], "job_id", size, seed
    ).select("job_id")
    # Filter first so that only the sampled jobs' descriptions are cleaned and shuffled.
    sampled_postings = look_up(
        postings, stage(sampled_ids, "drawn-jobs"), "job_id", "inner"
    )
    return cleaning.clean_postings(stage_if_large(sampled_postings, "drawn-versions"))
