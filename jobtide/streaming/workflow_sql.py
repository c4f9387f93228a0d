"""DuckDB reference query for the final result of `workflow`."""

from jobtide.functions.parsing_sql import ANNUAL_SALARY
from jobtide.sources.feed_sql import records
from jobtide.streaming.upserts_sql import STREAM_POSTINGS_UPSERT_SQL

FEED_TO_DASHBOARD_SQL = f"""
SELECT skill_abr, count(*) AS job_count, count(*) FILTER (remote_allowed) AS remote_jobs,
    count({ANNUAL_SALARY}) AS salaried_jobs, avg({ANNUAL_SALARY}) AS mean_salary
FROM ({STREAM_POSTINGS_UPSERT_SQL})
JOIN (SELECT * FROM job_skills UNION SELECT job_id, skill_abr FROM ({records("job_skills")}))
    USING (job_id)
WHERE skill_abr IS NOT NULL GROUP BY skill_abr
"""
