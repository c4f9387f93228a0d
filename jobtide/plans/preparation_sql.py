"""DuckDB reference queries for the `preparation` plans."""

from jobtide.functions.parsing_sql import (
    ANNUAL_FACTOR,
    ANNUAL_SALARY,
    number,
    time,
    truncate_to_integer,
)
from jobtide.schemas import TABLES

IS_COMPLETE = """job_id IS NOT NULL AND title IS NOT NULL AND company_id IS NOT NULL
    AND description IS NOT NULL"""


def typed_postings_sql(source: str) -> str:
    """Build a query that casts the columns of `source` and cleans the description."""
    return f"""
        SELECT * REPLACE (
            trim(regexp_replace(description, '[^A-Za-z0-9]+', ' ', 'g')) AS description,
            {number("max_salary")} AS max_salary,
            {number("med_salary")} AS med_salary,
            {number("min_salary")} AS min_salary,
            {truncate_to_integer(number("views"))} AS views,
            {truncate_to_integer(number("applies"))} AS applies,
            {time("original_listed_time")} AS original_listed_time,
            {time("closed_time")} AS closed_time,
            {time("listed_time")} AS listed_time,
            coalesce(lower(remote_allowed) = 'true', false) AS remote_allowed)
        FROM {source}
    """


_TIE_BREAKERS = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in TABLES["postings"].schema.names
    if name != "description"
)

CLEAN_POSTINGS_SQL = f"""
SELECT * FROM ({typed_postings_sql("postings")}) WHERE {IS_COMPLETE}
QUALIFY row_number() OVER (
    PARTITION BY job_id
    ORDER BY listed_time DESC NULLS LAST, {_TIE_BREAKERS}, description DESC) = 1
"""

JOBS_WITH_PAY_SQL = f"""
SELECT *, min_salary * {ANNUAL_FACTOR} AS annual_min, {ANNUAL_SALARY} AS annual_salary,
    max_salary * {ANNUAL_FACTOR} AS annual_max,
    CAST(date_trunc('month', listed_time) AS DATE) AS month
FROM ({CLEAN_POSTINGS_SQL})
"""

NORMALIZE_SALARY_SQL = f"""
SELECT job_id, pay_period, currency, annual_min, annual_salary, annual_max
FROM ({JOBS_WITH_PAY_SQL})
"""

STANDARDIZE_POSTINGS_SQL = f"""
SELECT * REPLACE (
    coalesce(max_salary, 0) AS max_salary, coalesce(med_salary, 0) AS med_salary,
    coalesce(min_salary, 0) AS min_salary, replace(work_type, '_', ' ') AS work_type)
FROM (
    SELECT DISTINCT * REPLACE (
        {truncate_to_integer(number("coalesce(max_salary, '0')"))} AS max_salary,
        {truncate_to_integer(number("coalesce(med_salary, '0')"))} AS med_salary,
        {truncate_to_integer(number("coalesce(min_salary, '0')"))} AS min_salary,
        coalesce(location, 'Unknown') AS location,
        coalesce(currency, 'USD') AS currency,
        if(pay_period IN ('HOURLY', 'YEARLY'), lower(pay_period), pay_period) AS pay_period,
        {time("listed_time")} AS listed_time,
        {time("expiry")} AS expiry,
        {time("closed_time")} AS closed_time)
    FROM postings)
"""

LATEST_HEADCOUNTS_SQL = """
SELECT * FROM employee_counts
QUALIFY row_number() OVER (
    PARTITION BY company_id
    ORDER BY time_recorded DESC, employee_count DESC NULLS LAST, follower_count DESC NULLS LAST) = 1
"""

FIRST_OFFERS_SQL = """
SELECT * FROM salaries WHERE job_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY salary_id) = 1
"""

COMPANY_INDUSTRY_LISTS_SQL = """
SELECT company_id, list(industry ORDER BY industry) AS names
FROM (SELECT DISTINCT * FROM company_industries) WHERE industry IS NOT NULL GROUP BY company_id
"""

COMPANY_SPECIALITY_LISTS_SQL = """
SELECT company_id, list_sort(list(coalesce(speciality, 'Unknown'))) AS names
FROM (SELECT DISTINCT * FROM company_specialities) GROUP BY company_id
"""

WIDE_POSTINGS_BUILD_SQL = f"""
WITH skill_lists AS (
    SELECT job_id, list_sort(list(coalesce(skill_name, 'Unknown'))) AS names
    FROM (SELECT DISTINCT * FROM job_skills) JOIN (SELECT DISTINCT * FROM skills) USING (skill_abr)
    GROUP BY job_id
), benefit_lists AS (
    SELECT job_id, list_sort(list(coalesce(type, 'Unknown'))) AS names
    FROM (SELECT DISTINCT * FROM benefits) GROUP BY job_id
), profiles AS (
    SELECT DISTINCT * REPLACE (
        coalesce(name, 'Unknown') AS name, coalesce(state, 'Unknown') AS state,
        coalesce(country, 'Unknown') AS country, coalesce(zip_code, 'Unknown') AS zip_code)
    FROM companies
)
SELECT p.* REPLACE (coalesce(p.pay_period, 'Unknown') AS pay_period),
    coalesce({truncate_to_integer("s.min_salary")}, 0) AS salaries_min_salary,
    coalesce({truncate_to_integer("s.max_salary")}, 0) AS salaries_max_salary,
    coalesce({truncate_to_integer("s.med_salary")}, 0) AS salaries_med_salary,
    if(s.salary_id IS NULL, NULL, coalesce(s.pay_period, 'Unknown')) AS salaries_pay_period,
    i.industry_id, coalesce(i.industry_name, 'Unknown') AS job_industry_name,
    coalesce(sk.names, []) AS skills, coalesce(b.names, []) AS benefits,
    c.name AS company_profile_name, c.description AS company_description, c.company_size,
    c.state AS company_state, c.country AS company_country, c.city AS company_city,
    c.zip_code AS company_zip_code, c.address, c.url,
    coalesce(ci.names, []) AS company_industries, coalesce(cs.names, []) AS company_specialties,
    coalesce(e.employee_count, 0) AS company_employee_count,
    coalesce(e.follower_count, 0) AS company_follower_count, e.time_recorded
FROM ({STANDARDIZE_POSTINGS_SQL}) p
LEFT JOIN (SELECT DISTINCT * FROM salaries) s ON s.job_id = p.job_id
LEFT JOIN (SELECT DISTINCT * FROM job_industries) ji ON ji.job_id = p.job_id
LEFT JOIN (SELECT DISTINCT * FROM industries) i ON i.industry_id = ji.industry_id
LEFT JOIN skill_lists sk ON sk.job_id = p.job_id
LEFT JOIN benefit_lists b ON b.job_id = p.job_id
LEFT JOIN profiles c ON c.company_id = p.company_id
LEFT JOIN ({COMPANY_INDUSTRY_LISTS_SQL}) ci ON ci.company_id = p.company_id
LEFT JOIN ({COMPANY_SPECIALITY_LISTS_SQL}) cs ON cs.company_id = p.company_id
LEFT JOIN (SELECT DISTINCT * FROM employee_counts) e ON e.company_id = p.company_id
"""

WIDE_POSTINGS_PER_JOB_SQL = f"""
SELECT p.job_id, p.title, p.company_id, coalesce(p.location, 'Unknown') AS location, s.salary_id,
    s.min_salary AS salaries_min_salary, s.med_salary AS salaries_med_salary,
    s.max_salary AS salaries_max_salary, s.pay_period AS salaries_pay_period,
    ji.industry_id, coalesce(i.industry_name, 'Unknown') AS job_industry_name,
    coalesce(b.names, []) AS benefits,
    e.employee_count AS company_employee_count, e.follower_count AS company_follower_count
FROM ({CLEAN_POSTINGS_SQL}) p
LEFT JOIN ({FIRST_OFFERS_SQL}) s ON s.job_id = p.job_id
LEFT JOIN (SELECT job_id, min(industry_id) AS industry_id FROM job_industries GROUP BY job_id) ji
    ON ji.job_id = p.job_id
LEFT JOIN (SELECT DISTINCT * FROM industries) i ON i.industry_id = ji.industry_id
LEFT JOIN (SELECT job_id, list_sort(list_distinct(list(type))) AS names FROM benefits GROUP BY 1) b
    ON b.job_id = p.job_id
LEFT JOIN ({LATEST_HEADCOUNTS_SQL}) e ON e.company_id = p.company_id
"""

FEATURE_TABLE_SQL = """
SELECT p.job_id, coalesce(s.med_salary, 0) AS salaries_med_salary,
    coalesce(p.location, 'Unknown') AS location,
    coalesce(i.industry_name, 'Unknown') AS job_industry_name,
    coalesce(p.work_type, 'Unknown') AS work_type,
    coalesce(p.remote_allowed, 'Unknown') AS remote_allowed,
    coalesce(e.employee_count, 0) AS company_employee_count,
    coalesce(e.follower_count, 0) AS company_follower_count
FROM (SELECT DISTINCT * FROM postings) p
LEFT JOIN salaries s ON s.job_id = p.job_id
LEFT JOIN job_industries ji ON ji.job_id = p.job_id
LEFT JOIN industries i ON i.industry_id = ji.industry_id
LEFT JOIN employee_counts e ON e.company_id = p.company_id
"""

COMPANY_PROFILES_SQL = f"""
SELECT company_id, coalesce(name, 'Unknown') AS name, coalesce(state, 'Unknown') AS state,
    coalesce(country, 'Unknown') AS country, coalesce(ci.names, []) AS company_industries,
    coalesce(cs.names, []) AS company_specialties, coalesce(employee_count, 0) AS employee_count,
    coalesce(follower_count, 0) AS follower_count, time_recorded
FROM (SELECT DISTINCT * FROM companies)
LEFT JOIN ({COMPANY_INDUSTRY_LISTS_SQL}) ci USING (company_id)
LEFT JOIN ({COMPANY_SPECIALITY_LISTS_SQL}) cs USING (company_id)
LEFT JOIN ({LATEST_HEADCOUNTS_SQL}) USING (company_id)
"""

SKILL_SETS_SQL = """
SELECT job_id, list_sort(list(DISTINCT skill_name)) AS skills
FROM job_skills JOIN skills USING (skill_abr) WHERE skill_name IS NOT NULL GROUP BY job_id
"""

DASHBOARD_EXTRACT_SQL = f"""
WITH industry_lists AS (
    SELECT job_id, list_sort(list_distinct(list(industry_name))) AS names
    FROM job_industries JOIN industries USING (industry_id) GROUP BY job_id
)
SELECT job_id, title, coalesce(location, 'Unknown') AS location, month, work_type, remote_allowed,
    annual_salary, annual_max, coalesce(i.names, []) AS industries,
    coalesce(s.skills, []) AS skills, company_id, c.name AS company_profile_name,
    {truncate_to_integer(number("c.company_size"))} AS company_size, employee_count, follower_count
FROM ({JOBS_WITH_PAY_SQL})
LEFT JOIN industry_lists i USING (job_id)
LEFT JOIN ({SKILL_SETS_SQL}) s USING (job_id)
LEFT JOIN (SELECT DISTINCT * FROM companies) c USING (company_id)
LEFT JOIN ({LATEST_HEADCOUNTS_SQL}) USING (company_id)
"""
