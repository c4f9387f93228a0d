"""Skill demand reports, per-job skill sets and their vector encodings.

The demand reports do not deduplicate their inputs, so duplicates on either side of a join multiply
the counts. Each side is pre-aggregated and the counts are multiplied, which avoids join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from jobtide.functions.aggregates import total
from jobtide.operators.copies import collect_sorted_sets, count_copies
from jobtide.operators.joins import JoinChain, look_up
from jobtide.operators.ranking import with_row_number


def demand(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Return `skill_abr`, `skill_name` and `mention_count` for each mentioned skill in `skills`."""
    link_counts = count_copies(job_skills.select("skill_abr"), "_links")
    matched = link_counts.join(count_copies(skills, "_listings"), "skill_abr")
    mention_count = col("_links") * col("_listings")
    return matched.select(
        "skill_abr", "skill_name", mention_count.alias("mention_count")
    )


def count_demand_by_title(
    job_skills: DataFrame, postings: DataFrame, skills: DataFrame
) -> DataFrame:
    """Compute `mention_count` per `title` and `skill_name` from the raw postings."""
    title_counts = count_copies(postings.select("job_id", "title"), "_postings")
    link_counts = count_copies(job_skills, "_links")
    link_counts = look_up(
        link_counts,
        count_copies(skills, "_listings"),
        "skill_abr",
        "inner",
        like=job_skills,
    )
    mention_count = F.sum(col("_postings") * col("_links") * col("_listings"))
    return (
        JoinChain(link_counts, "job_id", like=job_skills)
        .join(title_counts, "inner", like=postings)
        .rows()
        .groupBy("title", "skill_name")
        .agg(mention_count.alias("mention_count"))
    )


def summary(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and the mean number of skill links per job.

    Jobs without skill links are excluded from the mean.
    """
    link_counts = count_copies(job_skills.select("job_id"), "_links")
    link_stats = link_counts.agg(
        total("_links").alias("job_skill_rows"),
        avg("_links").alias("avg_skills_per_job"),
    )
    return link_stats.select(skills.agg(count("*")).scalar().alias("skill_rows"), "*")


def join_skill_names(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Return `job_id` and `skill_name` for each job-skill link whose code has a name in `skills`."""
    joined = look_up(job_skills, skills.dropna().distinct(), "skill_abr", "inner")
    return joined.select("job_id", "skill_name")


def collect_skill_sets(job_skills: DataFrame, skills: DataFrame) -> DataFrame:
    """Collect the sorted, distinct skill names into `skills` for each `job_id` that has any.

    The array size is bounded by the `skills` dimension table, regardless of duplicate links.
    """
    return collect_sorted_sets(
        join_skill_names(job_skills, skills), "job_id", "skill_name", "skills"
    )


def vocabulary(skills: DataFrame) -> DataFrame:
    """Assign a zero-based `skill_index` to the sorted, distinct skill names, even unused ones."""
    names = skills.select("skill_name").dropna().distinct()
    return with_row_number(names, ["skill_name"], "skill_index", start=0)


def build_sparse_vectors(
    job_skills: DataFrame, skills: DataFrame, vocab: DataFrame
) -> DataFrame:
    """Encode each job as a multi-hot vector over `vocab`, stored as its sorted nonzero indices."""
    code_indices = (
        skills.join(vocab, "skill_name").select("skill_abr", "skill_index").distinct()
    )
    indexed_links = look_up(job_skills, code_indices, "skill_abr")
    vectors = collect_sorted_sets(
        indexed_links, "job_id", "skill_index", "skill_indices"
    )
    vocab_size = vocab.agg(count("*").cast("int")).scalar()
    return vectors.select("job_id", vocab_size.alias("vector_size"), "skill_indices")
