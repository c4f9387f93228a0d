"""DuckDB SQL equivalents of the final results of `ingest`."""

from jobtide.sources.feed_sql import records

STREAM_INGEST_SQL = f"SELECT DISTINCT * FROM ({records('postings')})"
