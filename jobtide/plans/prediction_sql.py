"""DuckDB reference queries for the `prediction` plans that have exact results."""

from jobtide.plans.preparation_sql import FEATURE_TABLE_SQL

INDEX_CATEGORIES_SQL = f"""
SELECT column_name, category, count(*) AS row_count,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1
        AS INTEGER) AS category_index
FROM (
    SELECT unnest(['location', 'job_industry_name', 'work_type', 'remote_allowed']) AS column_name,
        unnest([location, job_industry_name, work_type, remote_allowed]) AS category
    FROM ({FEATURE_TABLE_SQL}))
GROUP BY column_name, category
"""


def _scaled(column: str) -> str:
    return f"coalesce({column} / nullif(stddev_samp({column}) OVER (), 0), 0)"


SCALED_FEATURES_SQL = f"""
WITH indices AS MATERIALIZED ({INDEX_CATEGORIES_SQL})
SELECT job_id, salaries_med_salary,
    {_scaled("l.category_index")} AS location_scaled,
    {_scaled("i.category_index")} AS industry_scaled,
    {_scaled("w.category_index")} AS work_type_scaled,
    {_scaled("r.category_index")} AS remote_scaled,
    {_scaled("company_employee_count")} AS employees_scaled,
    {_scaled("company_follower_count")} AS followers_scaled
FROM ({FEATURE_TABLE_SQL})
JOIN indices l ON l.column_name = 'location' AND l.category = location
JOIN indices i ON i.column_name = 'job_industry_name' AND i.category = job_industry_name
JOIN indices w ON w.column_name = 'work_type' AND w.category = work_type
JOIN indices r ON r.column_name = 'remote_allowed' AND r.category = remote_allowed
"""

BASELINE_PREDICTIONS_SQL = f"""
SELECT location, salaries_med_salary AS label,
    avg(salaries_med_salary) OVER (PARTITION BY job_industry_name, work_type) AS prediction,
    avg(salaries_med_salary) OVER () AS overall
FROM ({FEATURE_TABLE_SQL})
"""

BASELINE_REGRESSION_METRICS_SQL = f"""
SELECT count(*) AS row_count, sqrt(avg((label - prediction) ** 2)) AS rmse,
    CASE WHEN count(DISTINCT label) > 1
        THEN 1 - sum((label - prediction) ** 2) / sum((label - overall) ** 2) END AS r2
FROM ({BASELINE_PREDICTIONS_SQL})
"""

BASELINE_DISPARATE_IMPACT_SQL = f"""
WITH means AS MATERIALIZED (
    SELECT location, count(*) AS row_count, avg(prediction) AS avg_prediction
    FROM ({BASELINE_PREDICTIONS_SQL}) GROUP BY location
)
SELECT *, avg_prediction / (
    SELECT nullif(avg_prediction, 0) FROM means WHERE location = 'Velmorra, ZV') AS disparate_impact
FROM means
"""
