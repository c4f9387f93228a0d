"""DuckDB reference queries for the final results of `upserts`."""

from jobtide.plans.preparation_sql import (
    CLEAN_POSTINGS_SQL,
    IS_COMPLETE,
    LATEST_HEADCOUNTS_SQL,
    typed_postings_sql,
)
from jobtide.sources.feed_sql import records

FEED_POSTINGS_SQL = typed_postings_sql(f"({records('postings')})")

IS_LATEST_CHANGE = """
row_number() OVER (PARTITION BY job_id ORDER BY received_at DESC, record_id DESC) = 1
"""

STREAM_POSTINGS_UPSERT_SQL = f"""
WITH changes AS MATERIALIZED (
    SELECT * FROM ({FEED_POSTINGS_SQL}) WHERE {IS_COMPLETE} QUALIFY {IS_LATEST_CHANGE}
)
SELECT * EXCLUDE (record_id, received_at), record_id FROM changes
UNION ALL
SELECT *, NULL FROM ({CLEAN_POSTINGS_SQL}) ANTI JOIN changes USING (job_id)
"""

STREAM_COMPANY_HEADCOUNTS_SQL = LATEST_HEADCOUNTS_SQL
