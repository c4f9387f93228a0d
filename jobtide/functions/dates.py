"""UTC date arithmetic, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, trunc, unix_seconds

SECONDS_PER_DAY = 86_400

# Default reference time for report lookback windows.
DEFAULT_AS_OF = datetime(2024, 7, 1, tzinfo=UTC)


def epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to whole Unix epoch seconds. Naive datetimes are treated as UTC."""
    return int(dt.replace(tzinfo=dt.tzinfo or UTC).timestamp())


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")
