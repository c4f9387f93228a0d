"""Skill demand over time.

Lookback windows end at `as_of`. Exact counts include both bounds; the sliding-window estimates
exclude mentions that fall exactly on the window start.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, unix_seconds, when

from jobtide.functions.dates import SECONDS_PER_DAY, epoch_seconds
from jobtide.operators import dgim
from jobtide.operators.cleaning import drop_incomplete, cast_postings
from jobtide.operators.joins import look_up
from jobtide.operators.profiling import aggregate_to_rows

LOOK_BACK_DAYS = (7, 30, 90)


def skill_mentions(
    postings: DataFrame, job_skills: DataFrame, since: int = 0, cleaned: bool = False
) -> DataFrame:
    """Return the skill links of cleaned jobs listed at or after `since`, with `listed_seconds`.

    A job's listing time comes from its latest version, so versions before `since` can be filtered
    out ahead of any shuffle. Set `cleaned` if `clean_postings` has already selected that version.
    """
    if not cleaned:
        postings = cast_postings(
            drop_incomplete(postings).select("job_id", "listed_time")
        )
    listing_times = postings.select(
        "job_id", unix_seconds("listed_time").alias("listed_seconds")
    )
    recent_jobs = listing_times.where(col("listed_seconds") >= since)
    if not cleaned:
        recent_jobs = recent_jobs.groupBy("job_id").agg(
            F.max("listed_seconds").alias("listed_seconds")
        )
    return look_up(job_skills, recent_jobs, "job_id", "inner")


def get_lookback_start(days: int, as_of: datetime) -> int:
    """Return the start of the lookback window in epoch seconds."""
    return epoch_seconds(as_of) - days * SECONDS_PER_DAY


def is_in_lookback(days: int, as_of: datetime) -> Column:
    """Return whether a mention falls within the lookback window."""
    return col("listed_seconds").between(
        get_lookback_start(days, as_of), epoch_seconds(as_of)
    )


def count_column_name(days: int) -> str:
    """Return the `count_recent_mentions` column name for a lookback window."""
    return f"count_{days}d"


def count_recent_mentions(
    mentions: DataFrame, as_of: datetime, lookback_days: Sequence[int] = LOOK_BACK_DAYS
) -> DataFrame:
    """Count mentions per lookback window in one pass, for each skill seen in the longest window."""
    count_exprs = [
        count_if(is_in_lookback(days, as_of)).alias(count_column_name(days))
        for days in lookback_days
    ]
    return (
        mentions.where(is_in_lookback(max(lookback_days), as_of))
        .groupBy("skill_abr")
        .agg(*count_exprs)
    )


def count_skill_mentions(
    mentions: DataFrame,
    skill: str,
    as_of: datetime,
    lookback_days: Sequence[int] = LOOK_BACK_DAYS,
) -> DataFrame:
    """Count one skill's mentions, returning a row per lookback window even if the count is zero."""
    row_structs = [
        struct(
            lit(days).alias("window_days"),
            lit(skill).alias("skill"),
            count_if(is_in_lookback(days, as_of)).alias("mention_count"),
        )
        for days in lookback_days
    ]
    filtered = mentions.where(
        (col("skill_abr") == skill) & is_in_lookback(max(lookback_days), as_of)
    )
    return aggregate_to_rows(filtered, row_structs)


def growth_ratio(short_days: int, long_days: int) -> Column:
    """Compute the ratio of recent mentions, scaled to the long window, to historical mentions.

    Reads the `count_recent_mentions` columns and is null unless both counts are positive. Historical
    mentions span only `long_days - short_days`, so steady demand scores slightly above 1.
    """
    recent = col(count_column_name(short_days))
    historical = col(count_column_name(long_days)) - recent
    ratio = when(
        (recent > 0) & (historical > 0), recent * (long_days / short_days) / historical
    )
    return ratio.alias("growth_ratio")


def get_trending_skills(counts: DataFrame, days: int) -> DataFrame:
    """Return the skills mentioned in one lookback window, with their `mention_count`.

    `counts` is the output of `count_recent_mentions`.
    """
    mention_count = col(count_column_name(days))
    return counts.where(mention_count > 0).select(
        "skill_abr", mention_count.alias("mention_count")
    )


def get_emerging_skills(
    counts: DataFrame, short_days: int, long_days: int
) -> DataFrame:
    """Return the growth ratio of each skill code with both recent and historical mentions.

    `counts` is the output of `count_recent_mentions`.
    """
    recent = col(count_column_name(short_days))
    return counts.select(
        "skill_abr",
        recent.alias("recent_count"),
        (col(count_column_name(long_days)) - recent).alias("historical_count"),
        growth_ratio(short_days, long_days),
    ).dropna()


def mention_buckets(
    mentions: DataFrame, as_of: datetime, days: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build DGIM buckets per group for estimating any window of up to `days` ending at `as_of`."""
    events = mentions.withColumns({"time": col("listed_seconds"), "size": lit(1)})
    return dgim.build_buckets(events, by, epoch_seconds(as_of), days * SECONDS_PER_DAY)


def estimate_total_mentions(
    buckets: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Return one row with `window_days` and `estimated_count` from ungrouped `mention_buckets`."""
    active_buckets = buckets.where(col("time") > get_lookback_start(days, as_of))
    return active_buckets.agg(lit(days).alias("window_days"), dgim.estimated_count())


def estimate_skill_mentions(
    buckets: DataFrame, as_of: datetime, lookback_days: Sequence[int] = LOOK_BACK_DAYS
) -> DataFrame:
    """Estimate mentions per skill and `window_days` from `mention_buckets` grouped by `skill_abr`."""
    window_seconds = {days: days * SECONDS_PER_DAY for days in lookback_days}
    return dgim.estimate_windows(
        buckets, ["skill_abr"], epoch_seconds(as_of), window_seconds, "window_days"
    )
