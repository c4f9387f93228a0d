"""DuckDB reference queries for the plans in `skills`."""

SKILL_DEMAND_SQL = """
SELECT skill_abr, skill_name, count(*) AS mention_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, skill_abr, skill_name NULLS LAST) AS INTEGER)
        AS position
FROM job_skills JOIN skills USING (skill_abr) GROUP BY skill_abr, skill_name
"""

SKILLS_BY_TITLE_SQL = """
SELECT title, skill_name, count(*) AS mention_count
FROM job_skills JOIN postings USING (job_id) JOIN skills USING (skill_abr)
GROUP BY title, skill_name
"""

TOP_TITLE_SKILLS_SQL = f"""
SELECT CAST(row_number() OVER (
    ORDER BY mention_count DESC, title NULLS LAST, skill_name NULLS LAST) AS INTEGER) AS position, *
FROM ({SKILLS_BY_TITLE_SQL}) ORDER BY 1 LIMIT 10
"""

SKILL_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM skills) AS skill_rows, count(*) AS job_skill_rows,
    count(*) / nullif(count(DISTINCT job_id), 0) AS avg_skills_per_job
FROM job_skills
"""

SKILL_REPORTS_EXPORT_SQL = SKILLS_BY_TITLE_SQL
