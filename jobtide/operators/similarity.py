"""Job similarity search based on the Jaccard distance between skill sets."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    transform,
)

from jobtide.functions.hashing import seeded_hash
from jobtide.operators.ranking import get_top_rows
from jobtide.operators.sampling import DEFAULT_SEED

SIGNATURE_LENGTH = 3


def jaccard_distance_from_sizes(
    size_a: Column, size_b: Column, intersection_size: Column
) -> Column:
    """Compute the Jaccard distance (1 - intersection / union) from set sizes."""
    return 1 - intersection_size / (size_a + size_b - intersection_size)


def jaccard_distance(a: Column, b: Column) -> Column:
    """Compute the Jaccard distance between two arrays that contain no duplicates."""
    return jaccard_distance_from_sizes(size(a), size(b), size(array_intersect(a, b)))


def with_minhash_signatures(
    df: DataFrame,
    set_col: str,
    length: int = SIGNATURE_LENGTH,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add `hash_1`, `hash_2`, ...: the minimum hash of the `set_col` elements per hash function.

    The probability that two sets share a given MinHash value equals their Jaccard similarity.
    """
    hash_arrays = _hash_members(col(set_col), length, seed)
    return df.withColumns(
        {name: array_min(hashes) for name, hashes in hash_arrays.items()}
    )


def nearest(df: DataFrame, set_col: str, query_items: Collection, k: int) -> DataFrame:
    """Return the exact `k` nearest jobs to `query_items`, with `position` and `distance`."""
    if not query_items:
        raise ValueError("name at least one skill to search for")
    distance = jaccard_distance(col(set_col), lit(sorted(set(query_items))))
    distances = df.select("job_id", set_col, distance.alias("distance"))
    return get_top_rows(distances, ["distance", "job_id"], k)


@dataclass(frozen=True)
class SkillIndex:
    """MinHash index of each job's encoded skills. Searches compute distances only for candidates.

    Attributes:
        vocabulary: Maps `skill_name` to `skill_index`.
        signatures: The result of `sign` for that vocabulary and the same `seed`.
    """

    vocabulary: DataFrame
    signatures: DataFrame
    seed: int = DEFAULT_SEED

    @staticmethod
    def sign(vectors: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return `job_id`, `skill_indices` and the MinHash signature of each non-empty vector."""
        non_empty = vectors.where(size("skill_indices") > 0).select(
            "job_id", "skill_indices"
        )
        return with_minhash_signatures(non_empty, "skill_indices", seed=seed)

    def search(self, query_skills: Collection[str], k: int) -> DataFrame:
        """Return `job_id`, `skills` and exact `distance` for the approximate `k` nearest jobs.

        A job is a candidate if any of its MinHash values is the hash of a query skill. This covers
        every job that matches the query's own signature, and every subset of the query.
        """
        known_skills = self.vocabulary.where(col("skill_name").isin(set(query_skills)))
        encoded = known_skills.agg(collect_list("skill_index").alias("indices"))
        hash_arrays = _hash_members(col("indices"), SIGNATURE_LENGTH, self.seed)
        query = encoded.withColumns(hash_arrays).first()
        # Passing the query hashes as literals allows predicate pushdown on a stored index.
        is_candidate = reduce(
            or_, [col(name).isin(query[name]) for name in hash_arrays]
        )
        # Out-of-vocabulary skills match no job, but still count toward every distance.
        unknown_indices = range(len(query.indices) - len(set(query_skills)), 0)
        candidates = self.signatures.where(is_candidate)
        return self._named(
            nearest(candidates, "skill_indices", [*query.indices, *unknown_indices], k)
        )

    def _named(self, neighbors: DataFrame) -> DataFrame:
        return (
            neighbors.withColumn("skill_index", explode("skill_indices"))
            .join(self.vocabulary, "skill_index")
            .groupBy("job_id", "distance")
            .agg(sort_array(collect_list("skill_name")).alias("skills"))
            .select("job_id", "skills", "distance")
        )


def _hash_members(members: Column, length: int, seed: int) -> dict[str, Column]:
    """Map each signature column name to an array of the members' seeded hashes."""

    def hash_array(salt: str) -> Column:
        return transform(members, lambda member: seeded_hash(salt, seed, member))

    return {
        name: hash_array(name)
        for name in (f"hash_{index + 1}" for index in range(length))
    }
