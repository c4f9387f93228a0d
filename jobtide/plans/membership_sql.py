"""DuckDB reference queries for the `membership` plans."""

from jobtide.sources.feed_sql import records

# Five bit positions per `skill_abr`: each MD5 digest's two 64-bit halves, combined modulo 10000.
_BIT_POSITIONS_SQL = """
list_transform(list_transform(range(5), lambda i: md5(skill_abr || '_' || i)), lambda hex:
    CAST((CAST('0x' || hex[1:16] AS UBIGINT) % 10000 * 18446744073709551616::HUGEINT
        + CAST('0x' || hex[17:32] AS UBIGINT)) % 10000 AS INTEGER))
"""

BLOOM_BUILD_SQL = f"""
SELECT DISTINCT unnest({_BIT_POSITIONS_SQL}) AS bit_position FROM skills WHERE skill_abr IS NOT NULL
"""

BLOOM_PROBE_SQL = f"""
SELECT job_id, skill_abr, skill_abr IS NOT NULL AND coalesce(
    list_has_all((SELECT list(bit_position) FROM ({BLOOM_BUILD_SQL})), {_BIT_POSITIONS_SQL}), false)
    AS is_known_skill
FROM job_skills
"""

BLOOM_DEDUP_SQL = f"""
SELECT DISTINCT record_id, job_id, company_id, title
FROM ({records("postings")}) ANTI JOIN postings USING (job_id)
"""
