"""Streaming skill mentions: posting enrichment, windowed counts and posting-skill feed joins."""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    window,
)
from pyspark.sql.types import BooleanType

from jobtide.functions.dates import SECONDS_PER_DAY
from jobtide.operators import cleaning
from jobtide.operators.copies import COPIES, count_copies, expand_copies
from jobtide.operators.joins import skew_join
from jobtide.operators.sizing import fits_broadcast, estimate_input_bytes
from jobtide.schemas import BIGINT, FEED, TEXT, TIMESTAMP, columns
from jobtide.sources import feed, files
from jobtide.sources.buckets import bucket_count, read_bucketed, write_bucketed
from jobtide.sources.export import Export
from jobtide.streaming.repeats import run_deduplicated
from jobtide.streaming.runner import CATCH_UP, Intake, StreamRun
from jobtide.streaming.tables import DailyLog, StreamTable, Totals
from jobtide.workspace import run_concurrently, stage

MENTIONS_SCHEMA = columns(
    job_id=BIGINT,
    company_id=BIGINT,
    title=TEXT,
    remote_allowed=BooleanType(),
    skill_abr=TEXT,
    listed_seconds=BIGINT,
)
WINDOW_COUNTS_SCHEMA = columns(
    window_start=TIMESTAMP, window_end=TIMESTAMP, skill_abr=TEXT, mention_count=BIGINT
)
PAIRS_SCHEMA = columns(
    posting_record_id=BIGINT,
    skill_record_id=BIGINT,
    job_id=BIGINT,
    title=TEXT,
    skill_abr=TEXT,
)


def filter_dated_postings(postings: DataFrame) -> DataFrame:
    """Return complete postings with a valid listing time, keeping duplicates and all versions."""
    required_cols = ("job_id", "company_id", "title", "remote_allowed", "listed_time")
    typed_df = cleaning.cast_postings(
        cleaning.drop_incomplete(postings).select(*required_cols)
    )
    seconds = unix_seconds("listed_time")
    return typed_df.withColumn("listed_seconds", seconds).drop("listed_time").dropna()


def load_static_job_skills(run: StreamRun) -> DataFrame:
    """Load `job_skills` with a `links` count per row, so batches can join it without shuffling it.

    If too large to broadcast, it is copied to a bucketed table, rebuilt only when its files change.
    """
    job_skills = Export(run.spark, run.data_dir)["job_skills"]
    if fits_broadcast(job_skills):
        return broadcast(job_skills.withColumn("links", lit(1)))
    size_bytes = estimate_input_bytes(job_skills)
    counts_df = count_copies(job_skills, "links")
    version = hashlib.sha256(
        repr([size_bytes, *sorted(job_skills.inputFiles())]).encode()
    ).hexdigest()
    path = f"{run.output.path('job_skills')}/{version}"
    if not files.is_committed(run.spark, path):
        write_bucketed(counts_df, path, ["job_id"], bucket_count(size_bytes))
    return read_bucketed(
        run.spark, path, counts_df.schema, ["job_id"], bucket_count(size_bytes)
    )


def stream_clean_enrich(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Clean incoming postings and append one row per skill to the `mentions` table."""
    run = StreamRun(spark, "clean-enrich", data_dir, output_dir, checkpoint_dir, intake)
    mentions_table = StreamTable(spark, run.output.path("mentions"), MENTIONS_SCHEMA)

    def enrich_batch(postings: DataFrame, batch_id: int) -> None:
        joined_df = count_copies(postings).join(load_static_job_skills(run), "job_id")
        counts_df = stage(
            joined_df.withColumn(COPIES, col(COPIES) * col("links")), "mentions"
        )
        mentions_table.append(expand_copies(counts_df), batch_id)

    run.for_each_batch(filter_dated_postings(run.source("postings")), enrich_batch)
    return mentions_table.read()


def stream_skill_trends(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
    window_days: int = 7,
) -> DataFrame:
    """Maintain `window_counts`: mentions per skill in sliding windows that start each midnight.

    Counts are running totals rather than watermarked state, so late postings are always
    included.
    """
    run = StreamRun(
        spark, "skill-windows", data_dir, output_dir, checkpoint_dir, intake
    )
    counts_table = Totals(
        spark,
        run.output.path("window_counts"),
        WINDOW_COUNTS_SCHEMA,
        WINDOW_COUNTS_SCHEMA.names[:-1],
    )

    def update_counts(postings: DataFrame, batch_id: int) -> None:
        counts_table.merge(
            window_counts(postings, load_static_job_skills(run), window_days), batch_id
        )

    run.for_each_batch(
        filter_dated_postings(run.source("postings")).select(
            "job_id", "listed_seconds"
        ),
        update_counts,
    )
    return counts_table.read()


def window_counts(
    postings: DataFrame, job_skills: DataFrame, window_days: int
) -> DataFrame:
    """Count mentions per sliding window and skill, pre-aggregating by day before windowing."""
    midnight = col("listed_seconds") - col("listed_seconds") % SECONDS_PER_DAY
    listings = count_copies(
        postings.select("job_id", timestamp_seconds(midnight).alias("day")), "_rows"
    )
    mention_count = F.sum(col("_rows") * col("links")).alias("_mentions")
    daily_df = (
        listings.join(job_skills, "job_id")
        .groupBy("day", "skill_abr")
        .agg(mention_count)
    )
    return (
        daily_df.groupBy(window("day", f"{window_days} days", "1 day"), "skill_abr")
        .agg(F.sum("_mentions").alias("mention_count"))
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
        .select(*WINDOW_COUNTS_SCHEMA.names)
    )


def stream_posting_skill_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
    max_gap_seconds: int = 3600,
) -> DataFrame:
    """Join a job's posting and skill records received within `max_gap_seconds` of each other.

    Matches are appended to the `pairs` table. Either side may arrive first, in any batch. Join
    state is stored in the `records` table, and each batch reads only the days it could match.
    """
    run = StreamRun(
        spark, "posting-skill-pairs", data_dir, output_dir, checkpoint_dir, intake
    )
    messages = run.source(FEED)

    def parse_topic(topic: str, column: str) -> DataFrame:
        records = feed.parse_topic_records(messages, topic).dropna(subset="job_id")
        day = floor(unix_seconds("received_at") / SECONDS_PER_DAY).alias("day")
        return records.select(
            *feed.ENVELOPE_COLUMNS, lit(topic).alias("topic"), "job_id", column, day
        )

    source_df = parse_topic("postings", "title").unionByName(
        parse_topic("job_skills", "skill_abr"), True
    )
    state_table = DailyLog(spark, run.output.path("records"), source_df.schema)
    pairs_table = StreamTable(spark, run.output.path("pairs"), PAIRS_SCHEMA)
    max_gap_days = math.ceil(max_gap_seconds / SECONDS_PER_DAY)

    def join_batch(batch: DataFrame, batch_id: int) -> None:
        new_df = stage(batch, "arrived")
        batch_days = new_df.select("day").distinct().collect()
        days = {
            day + offset
            for (day,) in batch_days
            for offset in range(-max_gap_days, max_gap_days + 1)
        }
        history_df = stage(
            state_table.read(batch_id - 1).where(col("day").isin(days)), "nearby"
        )
        new_posting_pairs = _join_within_interval(
            new_df, new_df.unionByName(history_df), max_gap_seconds
        )
        pairs = new_posting_pairs.unionByName(
            _join_within_interval(history_df, new_df, max_gap_seconds)
        )
        run_concurrently(
            spark,
            lambda: pairs_table.append(pairs, batch_id),
            lambda: state_table.append(new_df, batch_id),
        )

    run_deduplicated(run, source_df, "record_id", join_batch)
    return pairs_table.read()


def _join_within_interval(
    left_df: DataFrame, right_df: DataFrame, max_gap_seconds: int
) -> DataFrame:
    """Join postings in `left_df` to skills in `right_df` on `job_id`, within `max_gap_seconds`."""
    max_gap_micros = max_gap_seconds * 1_000_000

    def prepare_join_side(
        records: DataFrame, topic: str, prefix: str, column: str
    ) -> DataFrame:
        return records.where(col("topic") == topic).select(
            "job_id",
            column,
            col("record_id").alias(f"{prefix}_record_id"),
            unix_micros("received_at").alias(f"{prefix}_time"),
            floor(unix_seconds("received_at") / max_gap_seconds).alias("slot"),
        )

    # Adding the time slot to the join key limits comparisons to the same and adjacent slots.
    # A burst of records for one job in one slot creates a hot key, which the skew join splits.
    candidate_slot = explode(sequence(col("slot") - 1, col("slot") + 1))
    postings = prepare_join_side(left_df, "postings", "posting", "title").withColumn(
        "slot", candidate_slot
    )
    job_skills = prepare_join_side(right_df, "job_skills", "skill", "skill_abr")
    joined_df = skew_join(job_skills, postings, ["job_id", "slot"], "inner")
    return joined_df.where(
        F.abs(col("posting_time") - col("skill_time")) <= max_gap_micros
    )
