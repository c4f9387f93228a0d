"""Streaming sketches: reservoir sampling and DGIM sliding-window counts.

Each micro-batch merges its rows into the previous sketch, using the batch operators, and writes
the result as the next snapshot. That snapshot is the only state.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unix_micros

from jobtide.functions.dates import SECONDS_PER_DAY
from jobtide.operators import dgim, sampling
from jobtide.operators.sampling import DEFAULT_SEED
from jobtide.schemas import BIGINT, FEED, INT, TEXT, columns
from jobtide.sources import feed
from jobtide.streaming.runner import CATCH_UP, Intake, StreamRun
from jobtide.streaming.tables import StreamTable
from jobtide.workspace import cached

log = logging.getLogger(__name__)

SAMPLE_SCHEMA = columns(job_id=BIGINT, title=TEXT, company_id=BIGINT)

# `time` is in epoch microseconds. A `lane` is a sketch of batches that arrived in event-time order.
BUCKETS = columns(skill_abr=TEXT, lane=INT, time=BIGINT, size=BIGINT)


def stream_reservoir(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
    size: int = 1000,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Maintain the `sample` table: a uniform sample of `size` jobs from all those seen so far."""
    run = StreamRun(spark, "reservoir", data_dir, output_dir, checkpoint_dir, intake)
    sample = StreamTable(spark, run.output.path("sample"), SAMPLE_SCHEMA)

    def update_sample(postings: DataFrame, batch_id: int) -> None:
        state = sample.read(after_batch=batch_id - 1)
        sample.replace(
            sampling.update_reservoir(state, postings, "job_id", size, seed), batch_id
        )

    run.for_each_batch(
        run.source("postings").select(*SAMPLE_SCHEMA.names), update_sample
    )
    return sample.read()


def stream_dgim(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
    days: int = 30,
) -> DataFrame:
    """Estimate feed mentions per skill over the `days` up to the latest mention, within 50%.

    Maintains the `buckets` table, with at most two rows per skill and power of two. Every batch
    expires old buckets for all skills, so inactive skills drop out. An out-of-order batch is
    sketched separately until it expires, so the error bound holds for any arrival order.
    """
    run = StreamRun(
        spark, "skill-buckets", data_dir, output_dir, checkpoint_dir, intake
    )
    buckets = StreamTable(spark, run.output.path("buckets"), BUCKETS)
    span = days * SECONDS_PER_DAY * 1_000_000

    def update_buckets(batch_df: DataFrame, batch_id: int) -> None:
        state = buckets.read(after_batch=batch_id - 1)
        lane_ends = dict(state.groupBy("lane").agg(F.max("time")).collect())
        with cached(batch_df):
            min_time, max_time = batch_df.agg(F.min("time"), F.max("time")).first()
            if min_time is None:
                return
            eligible_lanes = [
                lane for lane, time in sorted(lane_ends.items()) if time <= min_time
            ]
            if lane_ends and not eligible_lanes:
                log.warning(
                    "batch %d is out of time order and gets buckets of its own",
                    batch_id,
                )
            lane = max(
                eligible_lanes,
                key=lane_ends.get,
                default=max(lane_ends, default=-1) + 1,
            )
            events = state.unionByName(batch_df.withColumn("lane", lit(lane)))
            now = max([max_time, *lane_ends.values()])
            buckets.replace(
                dgim.build_buckets(events, ["skill_abr", "lane"], now, span), batch_id
            )

    skills = feed.parse_topic_records(run.source(FEED), "job_skills").dropna(
        subset="skill_abr"
    )
    mentions = skills.withColumns({"time": unix_micros("received_at"), "size": lit(1)})
    run.for_each_batch(mentions.select("skill_abr", "time", "size"), update_buckets)
    by_lane = buckets.read().groupBy("skill_abr", "lane").agg(dgim.estimated_count())
    return by_lane.groupBy("skill_abr").agg(
        F.sum("estimated_count").alias("estimated_count")
    )
