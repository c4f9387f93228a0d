"""DuckDB reference queries for the `privacy` plans that have exact results."""

from jobtide.plans.preparation_sql import FEATURE_TABLE_SQL, WIDE_POSTINGS_PER_JOB_SQL

PRIVACY_AUDIT_SQL = f"""
SELECT location, job_industry_name, count(*) AS row_count,
    count(DISTINCT salaries_med_salary) AS diversity,
    row_count >= 5 AS k_anonymous, diversity >= 3 AS l_diverse
FROM ({FEATURE_TABLE_SQL}) GROUP BY location, job_industry_name
"""

K_ANONYMOUS_GROUPS_SQL = f"""
SELECT location, job_industry_name, row_count FROM ({PRIVACY_AUDIT_SQL}) WHERE k_anonymous
"""

L_DIVERSE_GROUPS_SQL = f"""
SELECT location, job_industry_name, diversity FROM ({PRIVACY_AUDIT_SQL}) WHERE l_diverse
"""

ANONYMIZED_RELEASE_SQL = f"""
SELECT if(safe, location, NULL) AS location, if(safe, job_industry_name, NULL) AS job_industry_name,
    salaries_med_salary, NOT safe AS suppressed
FROM (
    SELECT *, count(*) OVER peers >= 5 AND count(DISTINCT salaries_med_salary) OVER peers >= 3
        AS safe
    FROM ({WIDE_POSTINGS_PER_JOB_SQL}) WHERE salaries_med_salary IS NOT NULL
    WINDOW peers AS (PARTITION BY location, job_industry_name))
"""
