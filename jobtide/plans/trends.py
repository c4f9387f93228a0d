"""Reports on trending and emerging skills over lookback windows."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from jobtide.functions.dates import DEFAULT_AS_OF
from jobtide.operators import trends
from jobtide.operators.ranking import with_row_number, get_top_rows
from jobtide.sources.curated import Curated
from jobtide.sources.outputs import Output
from jobtide.workspace import checkpoint, run_concurrently

MAX_LOOK_BACK_DAYS = max(trends.LOOK_BACK_DAYS)


def skill_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to all trend reports: job-skill rows with each job's latest listing time."""
    return Curated(spark, data_dir).mentions()


def trending_skills(
    spark: SparkSession, data_dir: str, days: int = 30, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank skill codes by mentions in the last `days`, including codes missing from `skills`."""
    counts = trends.count_recent_mentions(
        _load_recent_mentions(spark, data_dir, days, as_of), as_of, [days]
    )
    return with_row_number(
        trends.get_trending_skills(counts, days), _order_by_desc("mention_count")
    )


def skill_trend_windows(
    spark: SparkSession,
    data_dir: str,
    skill: str = "PYTHON",
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count mentions of one skill code in the last 7, 30 and 90 days."""
    return trends.count_skill_mentions(
        _load_recent_mentions(spark, data_dir, MAX_LOOK_BACK_DAYS, as_of), skill, as_of
    )


def emerging_skills(
    spark: SparkSession,
    data_dir: str,
    short_days: int = 7,
    long_days: int = 90,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Compute each skill's growth in the last `short_days` relative to the rest of `long_days`."""
    if not 0 < short_days < long_days:
        raise ValueError("short_days must be positive and less than long_days")
    mentions = _load_recent_mentions(spark, data_dir, long_days, as_of)
    counts = trends.count_recent_mentions(mentions, as_of, [short_days, long_days])
    return trends.get_emerging_skills(counts, short_days, long_days)


def dgim_mention_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days: int = 30,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate total mentions in the last `days` to within 50% using a few dozen DGIM buckets.

    Writes the `buckets` table, which `trends.estimate_total_mentions` can reuse for shorter
    windows.
    """
    buckets = trends.mention_buckets(
        _load_recent_mentions(spark, data_dir, days, as_of), as_of, days
    )
    stored_buckets = Output(spark, output_dir, "mention-buckets").table(
        "buckets", buckets
    )
    return trends.estimate_total_mentions(stored_buckets, as_of, days)


def dgim_skill_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Estimate mentions per skill in the last 7, 30 and 90 days from one compact DGIM summary.

    Writes the `skill_buckets` table, which `trends.estimate_skill_mentions` can reuse for other
    windows.
    """
    mentions = _load_recent_mentions(spark, data_dir, MAX_LOOK_BACK_DAYS, as_of)
    buckets = trends.mention_buckets(mentions, as_of, MAX_LOOK_BACK_DAYS, ["skill_abr"])
    stored_buckets = Output(spark, output_dir, "mention-buckets").table(
        "skill_buckets", buckets
    )
    return trends.estimate_skill_mentions(stored_buckets, as_of)


def skill_trend_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    top: int = 10,
) -> DataFrame:
    """Return each skill's 7-, 30- and 90-day mention counts and its 7-day growth ratio.

    Writes the `skill_trends` table and the reports `top_trending`, `top_emerging` and
    `estimated_mentions` (the approximate 30-day total).
    """
    output = Output(spark, output_dir, "skill-trends")
    week, month, quarter = trends.LOOK_BACK_DAYS
    mentions = _load_recent_mentions(spark, data_dir, quarter, as_of).where(
        trends.is_in_lookback(quarter, as_of)
    )
    mentions = checkpoint(mentions.drop("job_id"))
    counts = trends.count_recent_mentions(mentions, as_of).select(
        "*", trends.growth_ratio(week, quarter)
    )
    counts = output.table("skill_trends", counts)

    trending = get_top_rows(
        trends.get_trending_skills(counts, month), _order_by_desc("mention_count"), top
    )
    emerging = get_top_rows(
        trends.get_emerging_skills(counts, week, quarter),
        _order_by_desc("growth_ratio"),
        top,
    )
    estimate = trends.estimate_total_mentions(
        trends.mention_buckets(mentions, as_of, month), as_of, month
    )
    run_concurrently(
        spark,
        lambda: output.report("top_trending", trending),
        lambda: output.report("top_emerging", emerging),
        lambda: output.report("estimated_mentions", estimate),
    )
    return counts


def _load_recent_mentions(
    spark: SparkSession, data_dir: str, days: int, as_of: datetime
) -> DataFrame:
    return Curated(spark, data_dir).mentions(
        since=trends.get_lookback_start(days, as_of)
    )


def _order_by_desc(metric_col: str) -> list[Column]:
    return [desc(metric_col), asc_nulls_last("skill_abr")]
