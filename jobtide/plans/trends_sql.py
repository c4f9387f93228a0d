"""DuckDB reference queries for the exact (non-approximate) plans in `trends`."""

from jobtide.plans.preparation_sql import CLEAN_POSTINGS_SQL

SKILL_MENTIONS_SQL = f"""
SELECT job_id, skill_abr, epoch_ms(listed_time) // 1000 AS listed_seconds
FROM job_skills JOIN ({CLEAN_POSTINGS_SQL}) USING (job_id) WHERE listed_time IS NOT NULL
"""

MENTION_AGES_SQL = f"""
SELECT skill_abr, (epoch(TIMESTAMP '2024-07-01') - listed_seconds) / 86400 AS age_days
FROM ({SKILL_MENTIONS_SQL}) WHERE age_days >= 0
"""

TRENDING_SKILLS_SQL = f"""
SELECT skill_abr, count(*) AS mention_count,
    CAST(row_number() OVER (ORDER BY count(*) DESC, skill_abr NULLS LAST) AS INTEGER) AS position
FROM ({MENTION_AGES_SQL}) WHERE age_days <= 30 GROUP BY skill_abr
"""

SKILL_TREND_WINDOWS_SQL = f"""
SELECT window_days, 'PYTHON' AS skill, count(skill_abr) AS mention_count
FROM (VALUES (7), (30), (90)) windows(window_days)
LEFT JOIN ({MENTION_AGES_SQL}) ON skill_abr = 'PYTHON' AND age_days <= window_days
GROUP BY window_days
"""

EMERGING_SKILLS_SQL = f"""
SELECT skill_abr, count(*) FILTER (age_days <= 7) AS recent_count,
    count(*) FILTER (age_days > 7) AS historical_count,
    recent_count * (90 / 7) / historical_count AS growth_ratio
FROM ({MENTION_AGES_SQL}) WHERE age_days <= 90 AND skill_abr IS NOT NULL
GROUP BY skill_abr HAVING recent_count > 0 AND historical_count > 0
"""

SKILL_TREND_REPORT_SQL = f"""
SELECT skill_abr, count(*) FILTER (age_days <= 7) AS count_7d,
    count(*) FILTER (age_days <= 30) AS count_30d, count(*) AS count_90d,
    nullif(count_7d, 0) * (90 / 7) / nullif(count_90d - count_7d, 0) AS growth_ratio
FROM ({MENTION_AGES_SQL}) WHERE age_days <= 90 GROUP BY skill_abr
"""
