"""DuckDB reference queries for the plans in `warehousing`."""

from jobtide.functions.parsing_sql import truncate_to_integer
from jobtide.plans.preparation_sql import STANDARDIZE_POSTINGS_SQL
from jobtide.schemas import TABLES
from jobtide.sources.feed_sql import records

# Columns whose nulls are all filled during cleaning.
_FILLED_COLUMNS = {
    "salaries": ("pay_period", "currency", "compensation_type"),
    "skills": ("skill_name",),
    "industries": ("industry_name",),
    "benefits": ("type",),
    "companies": ("name", "state", "country", "zip_code"),
    "company_specialities": ("speciality",),
    "employee_counts": ("employee_count", "follower_count"),
}

_CLEANED_TABLE_SQL = {name: f"SELECT DISTINCT * FROM {name}" for name in TABLES} | {
    "postings": STANDARDIZE_POSTINGS_SQL,
    "salaries": f"""
        SELECT * REPLACE ({truncate_to_integer("max_salary")} AS max_salary, {truncate_to_integer("med_salary")} AS med_salary,
            {truncate_to_integer("min_salary")} AS min_salary)
        FROM (SELECT DISTINCT * FROM salaries)
    """,
}


def _export_report_sql(name: str) -> str:
    nullable_cols = [
        c for c in TABLES[name].schema.names if c not in _FILLED_COLUMNS.get(name, ())
    ]
    null_count_sql = " + ".join(
        f'count(*) FILTER ("{column}" IS NULL)' for column in nullable_cols
    )
    return f"""
        SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows_read,
            count(*) AS rows_written, {null_count_sql} AS null_cells
        FROM ({_CLEANED_TABLE_SQL[name]})
    """


CLEANED_FILES_EXPORT_SQL = " UNION ALL ".join(map(_export_report_sql, TABLES))

WAREHOUSE_LOAD_SQL = f"""
SELECT table_name, rows_written AS row_count, CAST(0 AS BIGINT) AS rejected_rows
FROM ({CLEANED_FILES_EXPORT_SQL})
"""

SALARIES_BULK_APPEND_SQL = f"""
SELECT * FROM salaries
UNION ALL
SELECT * EXCLUDE (record_id, received_at) FROM (SELECT DISTINCT * FROM ({records("salaries")}))
"""

COLOCATED_SALARY_JOIN_SQL = """
SELECT company_name, count(*) AS pair_count, count(DISTINCT job_id) AS job_count,
    min(s.min_salary) AS lowest_min_salary, max(s.max_salary) AS highest_max_salary
FROM postings JOIN salaries s USING (job_id) GROUP BY company_name
"""

WAREHOUSE_LOOKUPS_SQL = f"""
WITH offers AS ({_CLEANED_TABLE_SQL["salaries"]})
SELECT lookup, job_id, company_name, speciality, max_salary::DOUBLE AS max_salary,
    med_salary::DOUBLE AS med_salary, min_salary::DOUBLE AS min_salary
FROM (
    SELECT 'high_salary_jobs' AS lookup, job_id, max_salary FROM offers WHERE max_salary > 100000
    UNION ALL BY NAME
    SELECT 'companies_by_speciality' AS lookup, coalesce(name, 'Unknown') AS company_name,
        speciality
    FROM ({_CLEANED_TABLE_SQL["companies"]}) JOIN ({_CLEANED_TABLE_SQL["company_specialities"]}) USING (company_id)
    WHERE speciality = 'Artificial Intelligence'
    UNION ALL BY NAME
    SELECT 'company_salaries' AS lookup, company_name, offers.max_salary, offers.med_salary,
        offers.min_salary
    FROM ({_CLEANED_TABLE_SQL["postings"]}) JOIN offers USING (job_id)
    WHERE company_name = 'Quorvane Staffing')
"""
