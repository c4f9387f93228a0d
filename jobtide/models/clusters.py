"""K-means clustering of jobs by skill profile."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    collect_list,
    desc,
    explode,
    lit,
    size,
    sort_array,
    struct,
)

from jobtide.models.encoding import sparse_vector
from jobtide.operators.copies import count_copies
from jobtide.operators.joins import look_up
from jobtide.operators.ranking import with_row_number, top_rows_per_group
from jobtide.operators.sampling import DEFAULT_SEED
from jobtide.operators.skills import vocabulary
from jobtide.workspace import checkpoint, repartition_for_training, stage

log = logging.getLogger(__name__)


def cluster_sets(
    job_skill_sets: DataFrame,
    skills: DataFrame,
    num_clusters: int,
    seed: int = DEFAULT_SEED,
    max_iterations: int = 300,
    max_attempts: int = 10,
) -> DataFrame:
    """Return each distinct set of `skills` with its `job_count` and assigned `cluster`.

    Sets are multi-hot encoded with one dimension per skill name. Each distinct set is clustered
    once, weighted by job count, which yields the same centroids as clustering every job. Logs a
    warning if k-means has not converged after `max_iterations`.

    Raises:
        RuntimeError: If all `max_attempts` attempts produce an empty cluster.
    """
    skill_sets = checkpoint(count_copies(job_skill_sets.select("skills"), "job_count"))
    set_count = skill_sets.count()
    if set_count <= num_clusters:
        return with_row_number(skill_sets, ["skills"], "cluster", start=0)
    # Use a deterministic row order so the seed picks the same initial centroids on every run.
    points = repartition_for_training(_with_vectors(skill_sets, skills), set_count)
    points = checkpoint(points.sortWithinPartitions("skills"))
    estimator = KMeans(k=num_clusters, seed=seed, maxIter=max_iterations, tol=1e-3)
    estimator.setWeightCol("job_count").setPredictionCol("cluster")
    return (
        _fit_kmeans(estimator, points, max_attempts).transform(points).drop("features")
    )


def describe_clusters(clustered_sets: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `job_count` and `top_skills` (most frequent skill names) of each `cluster`."""
    skill_counts = (
        clustered_sets.withColumn("skill", explode("skills"))
        .groupBy("cluster", "skill")
        .agg(F.sum("job_count").alias("holders"))
    )
    top_skills = top_rows_per_group(
        skill_counts, ["cluster"], [desc("holders"), "skill"], top_n, shards=1
    )
    sorted_skills = sort_array(collect_list(struct("position", "skill")))["skill"]
    sizes = clustered_sets.groupBy("cluster").agg(F.sum("job_count").alias("job_count"))
    return sizes.join(
        top_skills.groupBy("cluster").agg(sorted_skills.alias("top_skills")), "cluster"
    )


def label_jobs(
    job_skill_sets: DataFrame, clustered_sets: DataFrame, cluster_summary: DataFrame
) -> DataFrame:
    """Return each job with its `skills`, its `cluster` and that cluster's `top_skills`."""
    labels = look_up(
        clustered_sets.drop("job_count"), cluster_summary.drop("job_count"), "cluster"
    )
    return look_up(job_skill_sets, labels, "skills").select(
        "job_id", "skills", "cluster", "top_skills"
    )


def _fit_kmeans(estimator: KMeans, points: DataFrame, max_attempts: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster is empty, as can happen on small inputs."""
    for _ in range(max_attempts):
        model = estimator.fit(points)
        if all(model.summary.clusterSizes):
            if model.summary.numIter >= estimator.getMaxIter():
                log.warning(
                    "k-means has not converged after %d iterations",
                    model.summary.numIter,
                )
            return model
        estimator.setInitMode("random").setSeed(estimator.getSeed() + 1)
    raise RuntimeError(f"k-means left a cluster empty in each of {max_attempts} starts")


def _with_vectors(skill_sets: DataFrame, skills: DataFrame) -> DataFrame:
    """Add a multi-hot `features` vector. The vocabulary stays a DataFrame regardless of its size."""
    vocab = stage(vocabulary(skills), "vocabulary")
    indexed_skills = look_up(
        skill_sets.withColumn("skill_name", explode("skills")), vocab, "skill_name"
    )
    indices = sort_array(collect_list("skill_index"))
    vector = sparse_vector(
        vocab.count(), indices, array_repeat(lit(1.0), size("skills"))
    )
    return indexed_skills.groupBy(*skill_sets.columns).agg(vector.alias("features"))
