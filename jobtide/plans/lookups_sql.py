"""DuckDB reference queries for the `lookups` plans."""

HIGH_SALARY_JOBS_SQL = (
    "SELECT job_id, max_salary FROM salaries WHERE max_salary > 100000"
)

COMPANIES_BY_SPECIALITY_SQL = """
SELECT name, speciality FROM company_specialities JOIN companies USING (company_id)
WHERE speciality = 'Artificial Intelligence'
"""

COMPANY_SALARIES_SQL = """
SELECT company_name, salaries.max_salary, salaries.med_salary, salaries.min_salary
FROM postings JOIN salaries USING (job_id) WHERE company_name = 'Quorvane Staffing'
"""
