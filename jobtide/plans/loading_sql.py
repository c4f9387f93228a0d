"""DuckDB reference queries for the `loading` plans."""

from jobtide.schemas import TABLES
from jobtide.sources.feed_sql import CHECKED_RECORDS_SQL

CSV_LOAD_TOLERANT_SQL = f"""
SELECT table_name, if(count(body) = 0, 'missing', 'loaded') AS status, count(body) AS row_count,
    count(reason) AS malformed_rows
FROM (SELECT unnest({list(TABLES)}) AS table_name)
LEFT JOIN ({CHECKED_RECORDS_SQL}) ON topic = table_name AND body <> ''
GROUP BY table_name
"""

LOAD_ERRORS_SQL = f"""
SELECT DISTINCT record_id, topic, reason, column_name, body
FROM ({CHECKED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""
