"""DuckDB reference queries for the exact results of `dashboards`."""

from jobtide.functions.parsing_sql import ANNUAL_SALARY, number
from jobtide.plans.preparation_sql import (
    FIRST_OFFERS_SQL,
    JOBS_WITH_PAY_SQL,
    LATEST_HEADCOUNTS_SQL,
)

JOBS_BY_INDUSTRY_SQL = f"""
SELECT DISTINCT job_id, company_id, coalesce(location, 'Unknown') AS location, listed_time, month,
    annual_salary, coalesce(industry_name, 'Unknown') AS industry_name
FROM ({JOBS_WITH_PAY_SQL})
LEFT JOIN job_industries USING (job_id) LEFT JOIN industries USING (industry_id)
"""

SALARY_RANGES_SQL = f"""
SELECT industry_name, location, count(*) AS job_count, min(annual_salary) AS min_salary,
    median(annual_salary) AS median_salary, max(annual_salary) AS max_salary
FROM ({JOBS_BY_INDUSTRY_SQL}) WHERE annual_salary IS NOT NULL GROUP BY industry_name, location
"""

SALARY_TRENDS_SQL = f"""
WITH jobs AS MATERIALIZED ({JOBS_WITH_PAY_SQL})
SELECT dimension, category, month, count(*) AS job_count, avg(annual_salary) AS mean_salary
FROM (
    SELECT 'industry' AS dimension, industry_name AS category, month, annual_salary
    FROM ({JOBS_BY_INDUSTRY_SQL})
    UNION ALL SELECT 'role', title, month, annual_salary FROM jobs
    UNION ALL SELECT 'location', coalesce(location, 'Unknown'), month, annual_salary FROM jobs)
WHERE month IS NOT NULL AND annual_salary IS NOT NULL GROUP BY dimension, category, month
"""

SALARY_TREND_FORECAST_SQL = f"""
SELECT industry_name, count(*) AS job_count,
    if(count(DISTINCT x) > 1, regr_slope(annual_salary, x), NULL) AS slope_per_day,
    if(count(DISTINCT x) > 1, regr_intercept(annual_salary, x), NULL) AS salary_now,
    salary_now + 90 * slope_per_day AS salary_in_90_days
FROM (
    SELECT *, (epoch_ms(listed_time) - epoch_ms(TIMESTAMP '2024-07-01')) / 86400000 AS x
    FROM ({JOBS_BY_INDUSTRY_SQL}))
WHERE x IS NOT NULL AND annual_salary IS NOT NULL GROUP BY industry_name
"""

MAX_SALARY_BY_REGION_SQL = f"""
SELECT coalesce(location, 'Unknown') AS location, count(*) AS job_count,
    avg(annual_max) AS mean_max_salary
FROM ({JOBS_WITH_PAY_SQL}) WHERE annual_max IS NOT NULL GROUP BY 1
"""

SKILL_SALARY_SQL = f"""
WITH pay AS (
    SELECT job_id, {ANNUAL_SALARY} AS amount FROM ({FIRST_OFFERS_SQL})
), per_skill AS (
    SELECT skill_abr, count(*) AS demand, count(amount) AS salaried_jobs, avg(amount) AS mean_salary
    FROM (SELECT DISTINCT * FROM job_skills) LEFT JOIN pay USING (job_id)
    WHERE skill_abr IS NOT NULL GROUP BY skill_abr
)
SELECT *, mean_salary / (SELECT nullif(avg(amount), 0) FROM pay) AS premium,
    (SELECT nullif(corr(demand, mean_salary), 'NaN'::DOUBLE) FROM per_skill) AS demand_salary_corr
FROM per_skill
"""

COMPANY_HIRING_TRENDS_SQL = f"""
WITH monthly AS MATERIALIZED (
    SELECT company_id, month, count(*) AS job_count
    FROM ({JOBS_WITH_PAY_SQL}) WHERE month IS NOT NULL GROUP BY company_id, month
)
SELECT m.*, coalesce(b.job_count, 0) AS previous_count, m.job_count - previous_count AS count_change
FROM monthly m
LEFT JOIN monthly b ON b.company_id = m.company_id AND b.month = m.month - INTERVAL 1 MONTH
"""

INDUSTRY_GROWTH_SQL = f"""
WITH monthly AS MATERIALIZED (
    SELECT industry_name, month, count(*) AS job_count, count(DISTINCT company_id) AS company_count
    FROM ({JOBS_BY_INDUSTRY_SQL}) WHERE month IS NOT NULL GROUP BY industry_name, month
)
SELECT m.*, coalesce(b.job_count, 0) AS previous_count,
    (m.job_count - b.job_count) / b.job_count AS growth_rate
FROM monthly m
LEFT JOIN monthly b ON b.industry_name = m.industry_name AND b.month = m.month - INTERVAL 1 MONTH
"""

COMPANY_JOB_TYPES_SQL = f"""
SELECT company_id, count(*) AS job_count, count(*) FILTER (remote_allowed) AS remote_jobs,
    count(*) FILTER (work_type = 'FULL_TIME') AS full_time_jobs,
    count(*) FILTER (work_type = 'CONTRACT') AS contract_jobs,
    count(*) FILTER (coalesce(work_type, '') NOT IN ('FULL_TIME', 'CONTRACT')) AS other_jobs
FROM ({JOBS_WITH_PAY_SQL}) GROUP BY company_id
"""

COMPANY_SIZE_CORRELATION_SQL = f"""
WITH sizes AS (
    SELECT {number("company_size")} AS size, employee_count, follower_count
    FROM (SELECT DISTINCT * FROM companies) LEFT JOIN ({LATEST_HEADCOUNTS_SQL}) USING (company_id)
), pairs(measure_a, measure_b, company_count, correlation) AS (
    SELECT 'company_size', 'employee_count', count(size + employee_count),
        corr(size, employee_count) FROM sizes
    UNION ALL SELECT 'company_size', 'follower_count', count(size + follower_count),
        corr(size, follower_count) FROM sizes
    UNION ALL SELECT 'employee_count', 'follower_count', count(employee_count = follower_count),
        corr(employee_count, follower_count) FROM sizes
)
SELECT * REPLACE (nullif(correlation, 'NaN'::DOUBLE) AS correlation) FROM pairs
"""

REMOTE_TREND_SQL = f"""
SELECT month, count(*) AS job_count, count(*) FILTER (remote_allowed) AS remote_jobs,
    remote_jobs / job_count AS remote_share
FROM ({JOBS_WITH_PAY_SQL}) WHERE month IS NOT NULL GROUP BY month
"""
