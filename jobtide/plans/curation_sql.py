"""DuckDB reference queries for the results of `curation`."""

from jobtide.plans.preparation_sql import (
    CLEAN_POSTINGS_SQL,
    FEATURE_TABLE_SQL,
    JOBS_WITH_PAY_SQL,
    WIDE_POSTINGS_BUILD_SQL,
)
from jobtide.plans.trends_sql import SKILL_MENTIONS_SQL

_DATED_TABLES = {
    "clean_postings": (CLEAN_POSTINGS_SQL, "listed_time"),
    "skill_mentions": (SKILL_MENTIONS_SQL, "epoch_ms(listed_seconds * 1000)"),
    "wide_postings_build": (WIDE_POSTINGS_BUILD_SQL, "listed_time"),
    "feature_table": (FEATURE_TABLE_SQL, "NULL::TIMESTAMP"),
}

CURATED_STORE_BUILD_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, month, count(*) AS row_count,
        count(DISTINCT job_id) AS job_count,
        sum(len(cells) - list_count(cells))::BIGINT AS null_cells
    FROM (SELECT job_id, date_trunc('month', {timestamp_expr})::DATE AS month,
              list_value(UNPACK(COLUMNS(*)::VARCHAR)) AS cells
          FROM ({table_sql}))
    GROUP BY month
    """ for name, (table_sql, timestamp_expr) in _DATED_TABLES.items())

CURATED_SKILL_HISTORY_SQL = f"""
WITH jobs AS (
    SELECT job_id, annual_salary, date_trunc('month', listed_time)::DATE AS month,
        count(*) OVER (PARTITION BY date_trunc('month', listed_time)) AS listed
    FROM ({JOBS_WITH_PAY_SQL}) WHERE listed_time IS NOT NULL)
SELECT skill_abr, month, sum(links)::BIGINT AS mention_count, count(*) AS job_count,
    count(*) / max(listed) AS demand_share, count(annual_salary) AS salaried_jobs,
    avg(annual_salary) AS mean_salary
FROM (SELECT job_id, skill_abr, count(*) AS links FROM job_skills GROUP BY ALL)
JOIN jobs USING (job_id) GROUP BY skill_abr, month
"""
