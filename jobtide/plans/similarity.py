"""Skill-based job similarity: sparse vectors, MinHash signatures, nearest neighbours and clusters.

A job's skill set contains the distinct names of its skill codes found in the `skills` table. Jobs
do not need a matching row in `postings`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from jobtide.models import clusters
from jobtide.operators import neighbours, similarity, skills
from jobtide.operators.neighbours import NeighbourIndex
from jobtide.operators.sampling import DEFAULT_SEED
from jobtide.operators.similarity import SkillIndex
from jobtide.sources import feed
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.workspace import checkpoint, stage

DEFAULT_QUERY_SKILLS = ("Python", "SQL")


def skill_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode each job's skills as a sparse binary vector and write the `vocabulary` table."""
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "skill-vectors")
    vocabulary = output.table("vocabulary", skills.vocabulary(export["skills"]))
    return skills.build_sparse_vectors(
        export["job_skills"], export["skills"], vocabulary
    )


def minhash_signatures(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each job's skill set with three MinHash values for similarity search."""
    return similarity.with_minhash_signatures(
        _load_skill_sets(spark, data_dir), "skills", seed=seed
    )


def similar_jobs_exact(
    spark: SparkSession,
    data_dir: str,
    wanted: Sequence[str] = DEFAULT_QUERY_SKILLS,
    count: int = 5,
) -> DataFrame:
    """Find the exact nearest neighbours of the query skills by scanning all jobs."""
    return similarity.nearest(
        _load_skill_sets(spark, data_dir), "skills", wanted, count
    )


def similar_jobs_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    wanted: Sequence[str] = DEFAULT_QUERY_SKILLS,
    count: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Index all jobs with MinHash and find approximate nearest neighbours of the query skills.

    Writes the `vocabulary` and `signatures` tables, which a `SkillIndex` can reuse for later
    searches without rebuilding the index.
    """
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "similar-jobs")
    vocabulary = output.table("vocabulary", skills.vocabulary(export["skills"]))
    vectors = skills.build_sparse_vectors(
        export["job_skills"], export["skills"], vocabulary
    )
    signatures = output.table("signatures", SkillIndex.sign(vectors, seed))
    return SkillIndex(vocabulary, signatures, seed).search(wanted, count)


def similar_jobs_for_all(
    spark: SparkSession, data_dir: str, count: int = 5, max_distance: float = 0.5
) -> DataFrame:
    """Find up to `count` other jobs with similar skills for each job, ranked by distance."""
    return neighbours.find_all_nearest_neighbours(
        _load_skill_sets(spark, data_dir), count, max_distance
    )


def similar_jobs_stored_index(
    spark: SparkSession, data_dir: str, index_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Find the approximate `count` nearest indexed jobs for each job with skills in the feed.

    The first run indexes the export's jobs in `index_dir` and writes the `vocabulary` table that
    maps skill codes to names. Later runs read only the feed and the index.
    """
    export = Export(spark, data_dir)
    output = Output(spark, index_dir, "skill-index")
    if not NeighbourIndex.is_stored(spark, output.folder):
        vocabulary = output.table("vocabulary", export["skills"].dropna().distinct())
        NeighbourIndex.build(
            skills.collect_skill_sets(export["job_skills"], vocabulary), output
        )
    job_skills = feed.parse_topic_records(export.feed, "job_skills").dropna(
        subset="job_id"
    )
    query_sets = skills.collect_skill_sets(
        job_skills, spark.read.parquet(f"{output.folder}/vocabulary")
    )
    return search_stored_index(output.folder, query_sets, count)


def search_stored_index(
    index_dir: str, query_sets: DataFrame, count: int = 5
) -> DataFrame:
    """Find the approximate `count` nearest indexed jobs for each query row (`job_id`, `skills`)."""
    index = NeighbourIndex.load(query_sets.sparkSession, index_dir)
    return index.search(NeighbourIndex.build(query_sets), count)


def skill_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    count: int = 8,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster jobs by skills with k-means. Writes a `clusters` report of sizes and top skills."""
    skill_sets = checkpoint(_load_skill_sets(spark, data_dir))
    skill_lookup = Export(spark, data_dir)["skills"]
    clustered = stage(
        clusters.cluster_sets(skill_sets, skill_lookup, count, seed), "clustered-sets"
    )
    output = Output(spark, output_dir, "skill-clusters")
    cluster_summary = output.report("clusters", clusters.describe_clusters(clustered))
    return clusters.label_jobs(skill_sets, clustered, cluster_summary)


def _load_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    export = Export(spark, data_dir)
    return skills.collect_skill_sets(export["job_skills"], export["skills"])
