"""Test MinHash signatures, nearest-neighbour search and clustering against brute-force results."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from jobtide.models import clusters
from jobtide.operators import neighbours
from jobtide.operators.similarity import SkillIndex, with_minhash_signatures
from jobtide.plans import similarity
from jobtide.plans.preparation_sql import SKILL_SETS_SQL
from jobtide.plans.similarity_sql import SKILL_VOCABULARY_SQL
from jobtide.sources.feed_sql import records
from tests.compare import assert_matches_sql, rows, sql_rows
from tests.made_up import create_df, write_tables

SKILL_SETS_SCHEMA = "job_id bigint, skills array<string>"


def to_binary_vectors(skill_sets):
    vocabulary = sorted({skill for skills in skill_sets for skill in skills})
    return np.array(
        [[skill in skills for skill in vocabulary] for skills in skill_sets],
        dtype=float,
    )


def check_neighbour_recall(skill_sets, results, k=5, max_distance=0.5):
    """Assert neighbour invariants and return recall: the fraction of ranks with the exact distance."""
    index_by_job = {job_id: idx for idx, (job_id, _) in enumerate(skill_sets)}
    vectors = to_binary_vectors([skills for _, skills in skill_sets])
    sizes = vectors.sum(axis=1)
    neighbours_by_job = defaultdict(list)
    for job_id, rank, neighbour_id, distance in results:
        neighbours_by_job[job_id].append((distance, neighbour_id))
        assert rank == len(neighbours_by_job[job_id]) <= k

    expected_count = hits = 0
    for job_id, idx in index_by_job.items():
        overlap = vectors[:, vectors[idx] > 0].sum(axis=1)
        distances = 1 - overlap / (sizes + sizes[idx] - overlap)
        actual = neighbours_by_job[job_id]
        assert actual == sorted(set(actual))
        for distance, neighbour_id in actual:
            assert (
                neighbour_id != job_id
                and distance == distances[index_by_job[neighbour_id]] <= max_distance
            )
        expected = [
            d for d in np.sort(np.delete(distances, idx))[:k] if d <= max_distance
        ]
        expected_count += len(expected)
        hits += sum(
            distance == exact
            for (distance, _), exact in zip(actual, expected, strict=False)
        )
    return hits / expected_count


def generate_skill_sets(num_jobs, size, seed):
    """Generate synthetic jobs by randomly varying a few templates of `size` skills."""
    rng = random.Random(seed)
    vocabulary = [f"skill {index}" for index in range(100)]
    templates = [rng.sample(vocabulary, size) for _ in range(12)]

    def make_variant():
        base_skills = rng.sample(
            rng.choice(templates), size - rng.randrange(size // 3 + 1)
        )
        return sorted({*base_skills, *rng.sample(vocabulary, rng.randrange(3))})

    return [(job_id, make_variant()) for job_id in range(num_jobs)]


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_neighbour_search_has_near_perfect_recall(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    results = rows(similarity.similar_jobs_for_all(spark, input_dir))
    assert check_neighbour_recall(sql_rows(input_dir, SKILL_SETS_SQL), results) > 0.999


@pytest.mark.parametrize("count, max_distance", [(5, 0.5), (2, 0.8), (3, 0.0)])
def test_neighbour_search_has_perfect_recall_for_small_sets(spark, count, max_distance):
    skill_sets = generate_skill_sets(400, size=7, seed=1) + [
        (1000 + i, ["hot"]) for i in range(200)
    ]
    results = rows(
        neighbours.find_all_nearest_neighbours(
            create_df(spark, skill_sets, SKILL_SETS_SCHEMA), count, max_distance
        )
    )
    assert check_neighbour_recall(skill_sets, results, count, max_distance) == 1


@pytest.mark.parametrize("size", [12, 30])
def test_neighbour_search_has_high_recall_for_large_sets(spark, size):
    skill_sets = generate_skill_sets(600, size, seed=2)
    assert (
        check_neighbour_recall(
            skill_sets,
            rows(
                neighbours.find_all_nearest_neighbours(
                    create_df(spark, skill_sets, SKILL_SETS_SCHEMA)
                )
            ),
        )
        > 0.95
    )


def test_stored_index_finds_neighbours_of_new_jobs(spark, data_dir, tmp_path):
    results = rows(
        similarity.similar_jobs_stored_index(spark, data_dir, tmp_path / "index")
    )
    corpus = dict(sql_rows(data_dir, SKILL_SETS_SQL))
    job_skills_sql = f"FROM ({records('job_skills')}) WHERE job_id NOT NULL"
    feed_skill_sets_sql = (
        f"WITH job_skills AS ({job_skills_sql}) FROM ({SKILL_SETS_SQL})"
    )
    queries = dict(sql_rows(data_dir, feed_skill_sets_sql))
    vectors = to_binary_vectors([*corpus.values(), *queries.values()])
    ids = np.array(list(corpus))
    corpus_vectors, expected = vectors[: len(corpus)], {}
    for job_id, vector in zip(queries, vectors[len(corpus) :], strict=True):
        overlap = corpus_vectors @ vector
        distances = 1 - overlap / (corpus_vectors.sum(axis=1) + vector.sum() - overlap)
        nearest = np.sort(distances[(ids != job_id) & (overlap > 0)])[:5]
        expected |= {
            (job_id, rank): distance for rank, distance in enumerate(nearest, start=1)
        }

    for job_id, _, neighbour_id, skills, distance in results:
        assert neighbour_id != job_id and skills == corpus[neighbour_id]
        assert distance == 1 - len({*skills} & {*queries[job_id]}) / len(
            {*skills, *queries[job_id]}
        )
    hits = {row[:2] for row in results if row[-1] == expected[row[:2]]}
    assert len(hits) > 0.99 * len(expected)
    assert hits >= {key for key, distance in expected.items() if distance == 0}

    (tmp_path / "feed_records.parquet").symlink_to(f"{data_dir}/feed_records.parquet")
    assert (
        rows(similarity.similar_jobs_stored_index(spark, tmp_path, tmp_path / "index"))
        == results
    )


def test_skill_vectors_job_writes_vocabulary(spark, odd_dir, tmp_path):
    similarity.skill_vectors(spark, odd_dir, tmp_path)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/vocabulary"), odd_dir, SKILL_VOCABULARY_SQL
    )


def test_minhash_signatures_reflect_superset_and_disjoint_relations(spark, tiny_dir):
    signature_rows = rows(similarity.minhash_signatures(spark, tiny_dir))
    assert [row[:2] for row in signature_rows] == sql_rows(tiny_dir, SKILL_SETS_SQL)
    assert all(len(set(row[2:])) == 3 for row in signature_rows)
    for a, b in combinations(signature_rows, 2):
        hash_pairs = list(zip(a[2:], b[2:], strict=True))
        if set(a[1]) >= set(b[1]):
            assert all(x <= y for x, y in hash_pairs)
        if set(a[1]).isdisjoint(b[1]):
            assert all(x != y for x, y in hash_pairs)


def test_minhash_match_rate_approximates_jaccard_similarity(spark):
    skill_sets_df = create_df(
        spark, [(1, ["a", "b"]), (2, ["b", "c"])], SKILL_SETS_SCHEMA
    )
    a, b = rows(with_minhash_signatures(skill_sets_df, "skills", length=150))
    assert np.mean(np.equal(a[2:], b[2:])) == pytest.approx(1 / 3, abs=0.12)


@pytest.mark.parametrize("tables", ["tiny_dir", "data_dir"])
def test_approximate_search_is_within_tolerance_of_exact_search(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    expected = [
        row[-1] for row in rows(similarity.similar_jobs_exact(spark, input_dir))
    ]
    actual = sorted(
        row[-1] for row in rows(similarity.similar_jobs_search(spark, input_dir))
    )
    assert all(
        exact <= approx <= exact + 0.35
        for exact, approx in zip(expected, actual, strict=True)
    )


def test_search_finds_exact_match_and_excludes_disjoint_sets(spark, tmp_path):
    skills = [(code, code.title()) for code in ("A", "B", "C")]
    input_dir = write_tables(
        tmp_path, skills=skills, job_skills=[(1, "C"), (2, "A"), (2, "B")]
    )
    matches_df = similarity.similar_jobs_search(
        spark, input_dir, tmp_path, wanted=["B", "A", "A"], count=2
    )
    assert rows(matches_df) == [(2, ("A", "B"), 0.0)]
    index_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("vocabulary", "signatures")
    ]
    assert rows(SkillIndex(*index_dfs).search(["C", "Unheard of"], 2)) == [
        (1, ("C",), 0.5)
    ]
    assert rows(SkillIndex(*index_dfs).search(["Unheard of"], 2)) == []


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_clustering_converges_and_reduces_within_cluster_variance(
    spark, request, tables, tmp_path
):
    input_dir = request.getfixturevalue(tables)
    jobs = rows(similarity.skill_clusters(spark, input_dir, tmp_path))
    assert [job[:2] for job in jobs] == sql_rows(input_dir, SKILL_SETS_SQL)
    labels = np.array([job[2] for job in jobs])
    vectors = to_binary_vectors([job[1] for job in jobs])
    assert set(labels) == set(range(8))

    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    sq_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(jobs)), labels]
    assert np.mean(assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9) >= 0.99
    assert (
        assigned_sq_distances.sum()
        <= 0.9 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )

    for cluster, size, top_skills in rows(spark.read.parquet(f"{tmp_path}/clusters")):
        members = [job for job in jobs if job[2] == cluster]
        skill_counts = Counter(skill for job in members for skill in job[1])
        assert size == len(members) and {job[3] for job in members} == {top_skills}
        assert (
            list(top_skills)
            == sorted(skill_counts, key=lambda skill: (-skill_counts[skill], skill))[:5]
        )


def test_clustering_vectorizes_full_vocabulary_and_logs_non_convergence(spark, caplog):
    skill_sets_df = create_df(
        spark, generate_skill_sets(200, size=7, seed=3), SKILL_SETS_SCHEMA
    )
    vocabulary_df = spark.range(300_000).selectExpr("'skill ' || id AS skill_name")
    for skills, vector in clusters._with_vectors(
        skill_sets_df.select("skills").distinct(), vocabulary_df
    ).collect():
        assert (vector.size, vector.numNonzeros()) == (300_000, len(skills))
    clusters.cluster_sets(skill_sets_df, vocabulary_df.limit(100), 8, max_iterations=1)
    assert "not converged" in caplog.text


def test_each_distinct_set_gets_own_cluster_when_fewer_than_k(spark, tmp_path):
    job_skills = [(1, "A"), (2, "A"), (3, "B")]
    input_dir = write_tables(
        tmp_path, skills=[("A", "a"), ("B", "b")], job_skills=job_skills
    )
    assert [job[2] for job in rows(similarity.skill_clusters(spark, input_dir))] == [
        0,
        0,
        1,
    ]


@pytest.mark.parametrize(
    "job",
    [
        similarity.similar_jobs_for_all,
        similarity.similar_jobs_search,
        similarity.skill_clusters,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0
