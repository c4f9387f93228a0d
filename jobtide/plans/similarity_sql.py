"""DuckDB reference queries for the exact (non-approximate) plans in `similarity`."""

from jobtide.plans.preparation_sql import SKILL_SETS_SQL

SKILL_VOCABULARY_SQL = """
SELECT skill_name, CAST(row_number() OVER (ORDER BY skill_name) - 1 AS INTEGER) AS skill_index
FROM skills WHERE skill_name IS NOT NULL GROUP BY skill_name
"""

SKILL_VECTORS_SQL = f"""
WITH vocabulary AS ({SKILL_VOCABULARY_SQL})
SELECT job_id, (SELECT CAST(count(*) AS INTEGER) FROM vocabulary) AS vector_size,
    list_sort(list_distinct(list(skill_index))) AS skill_indices
FROM job_skills LEFT JOIN skills USING (skill_abr) LEFT JOIN vocabulary USING (skill_name)
GROUP BY job_id
"""

SIMILAR_JOBS_EXACT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY distance, job_id) AS INTEGER) AS position, *
FROM (
    SELECT *, 1 - len(list_intersect(skills, ['Python', 'SQL']))
        / len(list_distinct(skills || ['Python', 'SQL'])) AS distance
    FROM ({SKILL_SETS_SQL}))
ORDER BY 1 LIMIT 5
"""
