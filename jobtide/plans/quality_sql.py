"""DuckDB reference queries for the `quality` plans."""

from jobtide.functions.parsing_sql import number
from jobtide.operators.audits import LINKS
from jobtide.operators.merging import LIST_COLUMNS, MEASURE_COLUMNS, WIDE_COLUMNS
from jobtide.plans.preparation_sql import WIDE_POSTINGS_BUILD_SQL
from jobtide.schemas import TABLES


def _key_audit_sql(name: str) -> str:
    key_columns = ", ".join(TABLES[name].key)
    has_null_key = " OR ".join(f"{column} IS NULL" for column in TABLES[name].key)
    return f"""
        SELECT '{name}' AS table_name, count(*) AS row_count,
            count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS repeated_rows,
            count(*) FILTER ({has_null_key}) AS null_key_rows,
            (SELECT count(*) FROM (
                SELECT {key_columns} FROM (SELECT DISTINCT * FROM {name}) WHERE NOT ({has_null_key})
                GROUP BY {key_columns} HAVING count(*) > 1)) AS conflicting_keys
        FROM {name}
    """


def _orphan_audit_sql(name: str, column: str, parent_table: str) -> str:
    return f"""
        SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
            count(*) - count(s.{column}) AS null_rows,
            count(s.{column}) FILTER (t.{column} IS NULL) AS orphan_rows,
            count(DISTINCT s.{column}) FILTER (t.{column} IS NULL) AS orphan_values
        FROM {name} s LEFT JOIN (SELECT DISTINCT {column} FROM {parent_table}) t
            ON s.{column} = t.{column}
    """


def _profile_sql(source_sql: str, column_names: list[str], min_max_type: str) -> str:
    stats_sql = " UNION ALL ".join(f"""
        SELECT '{name}' AS column_name, count(v) AS value_count, avg(n) AS mean,
            stddev_samp(n) AS stddev, CAST(min(v) AS {min_max_type}) AS min_value,
            CAST(max(v) AS {min_max_type}) AS max_value
        FROM (SELECT {name} AS v, {number(f"CAST({name} AS VARCHAR)")} AS n FROM profiled)
        """ for name in column_names)
    return f"WITH profiled AS MATERIALIZED ({source_sql}) {stats_sql}"


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, if(count(*) = 0, 'missing', 'loaded') AS status,
        count(*) AS row_count, CAST(0 AS BIGINT) AS malformed_rows FROM {name}"""
    for name in TABLES
)

TABLE_KEY_AUDIT_SQL = " UNION ALL ".join(map(_key_audit_sql, TABLES))

ORPHAN_AUDIT_SQL = " UNION ALL ".join(
    _orphan_audit_sql(name, column, parent_table)
    for (parent_table, column), child_tables in LINKS.items()
    for name in child_tables
)

MARKET_PROFILE_SQL = _profile_sql(
    WIDE_POSTINGS_BUILD_SQL, list(MEASURE_COLUMNS), "BIGINT"
)

SALARY_STATS_SQL = f"""
SELECT avg(min_salary) AS mean_min_salary, stddev_samp(min_salary) AS stddev_min_salary,
    min(min_salary)::BIGINT AS min_min_salary, max(min_salary)::BIGINT AS max_min_salary,
    avg(med_salary) AS mean_med_salary, stddev_samp(med_salary) AS stddev_med_salary,
    min(med_salary)::BIGINT AS min_med_salary, max(med_salary)::BIGINT AS max_med_salary,
    avg(max_salary) AS mean_max_salary, stddev_samp(max_salary) AS stddev_max_salary,
    min(max_salary)::BIGINT AS min_max_salary, max(max_salary)::BIGINT AS max_max_salary
FROM ({WIDE_POSTINGS_BUILD_SQL})
"""

HEADLINE_STATS_SQL = f"""
SELECT avg(min_salary) AS mean_min_salary, max(max_salary)::BIGINT AS max_max_salary,
    avg(company_employee_count) AS mean_employee_count,
    max(company_follower_count)::BIGINT AS max_follower_count
FROM ({WIDE_POSTINGS_BUILD_SQL})
"""

DESCRIBE_WIDE_COLUMNS_SQL = _profile_sql(
    WIDE_POSTINGS_BUILD_SQL,
    [
        c
        for c in WIDE_COLUMNS
        if c not in (*LIST_COLUMNS, "listed_time", "expiry", "closed_time")
    ],
    "VARCHAR",
)

PROFILE_HEAD_SQL = _profile_sql(
    f"""SELECT * FROM ({WIDE_POSTINGS_BUILD_SQL})
        ORDER BY job_id NULLS LAST, {", ".join(MEASURE_COLUMNS)} LIMIT 1000""",
    list(MEASURE_COLUMNS),
    "BIGINT",
)
