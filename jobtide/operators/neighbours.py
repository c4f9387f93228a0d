"""Batch approximate nearest-neighbour search that scales linearly with the number of jobs.

Skills come from a small vocabulary, so any hash bucket of popular skills holds a large share of all
jobs, and comparing all pairs within a bucket is infeasible. Instead:

1. Jobs with identical skills are deduplicated into one skill set.
2. Each set is indexed by every prefix of its members under many MinHash permutations, so that
   longer prefixes split large buckets (Bawa, Condie and Ganesan, "LSH Forest", 2005).
3. Among the sets indexed by a subset, the smallest are the nearest to any query that shares only
   that subset with them. Distances are therefore computed for just a few candidates per subset.

The same rule applies to sets of every size. A neighbour can be missed only if no permutation
indexes both sets by their full intersection. Identical sets always match, and the returned
distances are exact.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from jobtide.functions.hashing import seeded_hash
from jobtide.operators.joins import look_up
from jobtide.operators.ranking import top_rows_per_group
from jobtide.operators.sampling import DEFAULT_SEED
from jobtide.operators.similarity import jaccard_distance
from jobtide.operators.sizing import (
    broadcast_if_small,
    fits_broadcast,
    get_shuffle_partitions,
    estimate_task_count,
)
from jobtide.sources import files
from jobtide.sources.outputs import Output
from jobtide.workspace import stage

MINHASH_ORDERS = 64
# Candidates per requested neighbour. The extras make up for subsets that no permutation produces.
LEADERS_PER_NEIGHBOUR = 2
# Each ranked pair is two ids and a distance, so this many take about 250 MB to sort.
PAIRS_PER_TASK = 4_000_000

# Listed in write order.
INDEX_TABLES = ("jobs", "sets", "entries")


@dataclass(frozen=True)
class NeighbourIndex:
    """A nearest-neighbour index of jobs by skill set.

    Attributes:
        jobs: One row per `job_id`, with its non-empty, sorted, distinct `skills`.
        sets: One row per distinct set of `skills`, with its lowest job id as `set_id`.
        entries: One row per set and `subset` that indexes it, with the set's `set_id` and `size`.
    """

    jobs: DataFrame
    sets: DataFrame
    entries: DataFrame

    @classmethod
    def build(cls, job_sets: DataFrame, output: Output | None = None) -> Self:
        """Build the index, writing its tables to `output` if provided."""

        def materialize(name: str, df: DataFrame) -> DataFrame:
            return output.table(name, df) if output else stage(df, name)

        jobs = materialize("jobs", job_sets.select("job_id", "skills"))
        sets = materialize(
            "sets", jobs.groupBy("skills").agg(F.min("job_id").alias("set_id"))
        )
        return cls(jobs, sets, materialize("entries", _build_prefix_index(sets)))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a stored index from `folder`."""
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in INDEX_TABLES))

    @staticmethod
    def is_stored(spark: SparkSession, folder: str) -> bool:
        """Return whether `folder` contains a complete index."""
        return files.is_committed(spark, f"{folder}/{INDEX_TABLES[-1]}")

    def search(self, queries: Self, count: int, max_distance: float = 1.0) -> DataFrame:
        """Find up to `count` other jobs sharing a skill with each job in `queries`, nearest first.

        Returns `job_id`, `position`, and the `similar_job_id` with its `skills` and `distance`.
        """
        # Fetch one extra neighbour, because a job may match itself.
        top_k = count + 1
        nearest = self._nearest_jobs(
            self._partners(queries, top_k, max_distance), top_k
        )
        nearest = nearest.join(queries.sets, "set_id").select("skills", "nearest")
        other_jobs = F.filter(
            "nearest", lambda neighbour: neighbour["similar_job_id"] != col("job_id")
        )
        return (
            look_up(queries.jobs, stage(nearest, "nearest-jobs"), "skills", "inner")
            .select(
                "job_id",
                posexplode(F.slice(other_jobs, 1, count)).alias("index", "found"),
            )
            .withColumn("position", col("index") + 1)
            .select(
                "job_id",
                "position",
                "found.similar_job_id",
                "found.skills",
                "found.distance",
            )
        )

    def _partners(self, queries: Self, top_k: int, max_distance: float) -> DataFrame:
        """Return the `partner_id` and `distance` of the nearest sets for each query `set_id`."""
        candidate_entries = self.entries
        if queries is not self:
            query_subsets = broadcast_if_small(
                queries.entries.select("subset").distinct()
            )
            candidate_entries = look_up(
                candidate_entries, query_subsets, "subset", "inner"
            )
        # Break size ties with a per-subset hash, so a set's subsets yield different candidates.
        order = ["size", seeded_hash("turn", DEFAULT_SEED, "subset", "set_id")]
        top_candidates = (
            top_rows_per_group(
                candidate_entries, ["subset"], order, LEADERS_PER_NEIGHBOUR * top_k
            )
            .groupBy("subset")
            .agg(collect_list("set_id").alias("leaders"))
        )
        candidate_pairs = (
            look_up(
                queries.entries,
                stage(top_candidates, "subset-leaders"),
                "subset",
                "inner",
            )
            .groupBy("set_id")
            .agg(array_distinct(flatten(collect_list("leaders"))).alias("partners"))
            .join(queries.sets, "set_id")
            .select("set_id", "skills", explode("partners").alias("partner_id"))
        )
        candidate_sets = self.sets.selectExpr(
            "set_id AS partner_id", "skills AS partner_skills"
        )
        # Popular candidates are hot keys, but both join sides are plain shuffles, so AQE can split
        # the skew. Only the sets are held in memory; the far more numerous pairs are streamed.
        build_side = candidate_sets.hint(
            "broadcast" if fits_broadcast(candidate_sets) else "shuffle_hash"
        )
        distance = jaccard_distance(col("skills"), col("partner_skills"))
        matches = (
            candidate_pairs.join(build_side, "partner_id")
            .select("set_id", "partner_id", distance.alias("distance"))
            .where(col("distance") <= max_distance)
        )
        max_pairs = queries.entries.count() * LEADERS_PER_NEIGHBOUR * top_k
        matches = matches.repartition(
            estimate_task_count(matches.sparkSession, max_pairs, PAIRS_PER_TASK),
            "set_id",
        )
        return top_rows_per_group(
            matches, ["set_id"], ["distance", "partner_id"], top_k, shards=1
        )

    def _nearest_jobs(self, nearest_sets: DataFrame, top_k: int) -> DataFrame:
        """Return the `nearest` jobs for each query `set_id`, sorted by distance."""
        lowest_id_jobs = (
            top_rows_per_group(self.jobs, ["skills"], ["job_id"], top_k)
            .join(self.sets, "skills")
            .selectExpr("set_id AS partner_id", "job_id AS similar_job_id", "skills")
        )
        neighbour = struct("distance", "similar_job_id", "skills")
        top_neighbours = F.slice(sort_array(collect_list(neighbour)), 1, top_k)
        joined = nearest_sets.join(stage(lowest_id_jobs, "lowest-jobs"), "partner_id")
        return joined.groupBy("set_id").agg(top_neighbours.alias("nearest"))


def find_all_nearest_neighbours(
    job_sets: DataFrame, count: int = 5, max_distance: float = 0.5
) -> DataFrame:
    """Return `job_id`, `position`, `similar_job_id` and `distance` for each job's neighbours.

    Args:
        job_sets: One row per `job_id`, with its non-empty, sorted, distinct `skills`.
        max_distance: Maximum Jaccard distance to a neighbour. Must be below 1.
    """
    if not 0 <= max_distance < 1:
        raise ValueError("max_distance must be at least 0 and below 1")
    index = NeighbourIndex.build(job_sets)
    return index.search(index, count, max_distance).drop("skills")


def _build_prefix_index(sets: DataFrame) -> DataFrame:
    """Index each set by all its prefixes. The `subset` key is the XOR of its members' hashes."""

    def with_sort_key(member: Column) -> Column:
        return struct(
            seeded_hash("order", DEFAULT_SEED, "_order", member), member.alias("member")
        )

    def append_prefix(prefixes: Column, entry: Column) -> Column:
        return array_append(
            prefixes, element_at(prefixes, -1).bitwiseXOR(entry["member"])
        )

    permuted = sort_array(transform("members", with_sort_key))
    prefixes = aggregate(permuted, array(lit(0)).cast("array<bigint>"), append_prefix)
    skill_hashes = transform("skills", lambda name: xxhash64(name))
    # Each set explodes into many rows, so the input size underestimates the partitions needed.
    return (
        sets.select(
            "set_id", size("skills").alias("size"), skill_hashes.alias("members")
        )
        .repartition(get_shuffle_partitions(sets.sparkSession), "set_id")
        .withColumn("_order", explode(sequence(lit(1), lit(MINHASH_ORDERS))))
        .select(
            "set_id", "size", explode(F.slice(prefixes, 2, col("size"))).alias("subset")
        )
        .distinct()
    )
