"""DuckDB SQL equivalents of the final results of `live_views`."""

from jobtide.functions.parsing_sql import ANNUAL_SALARY
from jobtide.streaming.upserts_sql import FEED_POSTINGS_SQL, IS_LATEST_CHANGE

STREAM_DAILY_LISTINGS_SQL = f"""
SELECT CAST(listed_time AS DATE) AS listed_day, work_type, count(*) AS listing_count,
    count(*) FILTER (remote_allowed) AS remote_count
FROM (SELECT DISTINCT * FROM ({FEED_POSTINGS_SQL}))
WHERE received_at BETWEEN listed_time AND listed_time + INTERVAL 24 HOUR
GROUP BY listed_day, work_type
"""

STREAM_SALARY_DASHBOARD_SQL = f"""
SELECT coalesce(location, 'Unknown') AS location, count(*) AS job_count,
    count({ANNUAL_SALARY}) AS salaried_jobs, avg({ANNUAL_SALARY}) AS mean_salary
FROM (SELECT * FROM ({FEED_POSTINGS_SQL}) WHERE job_id IS NOT NULL QUALIFY {IS_LATEST_CHANGE})
GROUP BY 1
"""
