"""DuckDB SQL equivalents of the final results of `mentions`."""

from jobtide.plans.preparation_sql import IS_COMPLETE, typed_postings_sql
from jobtide.sources.feed_sql import records

STREAM_CLEAN_ENRICH_SQL = f"""
SELECT job_id, company_id, title, remote_allowed, skill_abr,
    epoch_ms(listed_time) // 1000 AS listed_seconds
FROM ({typed_postings_sql("postings")}) JOIN job_skills USING (job_id)
WHERE {IS_COMPLETE} AND listed_time IS NOT NULL
"""

STREAM_SKILL_TRENDS_SQL = f"""
SELECT window_start, window_start + INTERVAL 7 DAY AS window_end, skill_abr,
    count(*) AS mention_count
FROM (
    SELECT skill_abr,
        epoch_ms((listed_seconds // 86400 - unnest(range(7))) * 86400000) AS window_start
    FROM ({STREAM_CLEAN_ENRICH_SQL}))
GROUP BY window_start, skill_abr
"""

STREAM_POSTING_SKILL_JOIN_SQL = f"""
SELECT DISTINCT p.record_id AS posting_record_id, s.record_id AS skill_record_id, job_id, title,
    skill_abr
FROM ({records("postings")}) p JOIN ({records("job_skills")}) s USING (job_id)
WHERE abs(epoch_us(p.received_at) - epoch_us(s.received_at)) <= 3600000000
"""
