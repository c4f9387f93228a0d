"""Exactly-once ingestion of the broker feed into storage."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from jobtide.functions.hashing import digest
from jobtide.schemas import FEED
from jobtide.sources import feed
from jobtide.sources.outputs import Output
from jobtide.streaming.repeats import run_deduplicated
from jobtide.streaming.runner import CATCH_UP, Intake, StreamRun
from jobtide.streaming.tables import StreamTable
from jobtide.workspace import cached, map_concurrently

QUARANTINE = "quarantine"


def get_landing_table(output: Output, name: str) -> StreamTable:
    """Return the `stream_ingest` landing table for a topic, or the quarantine table."""
    schema = feed.REJECT_SCHEMA if name == QUARANTINE else feed.record_schema(name)
    return StreamTable(output.spark, output.path(name), schema)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Land each feed record exactly once, and return the landed postings.

    A well-formed record is appended to the typed table of its topic, and any other to `quarantine`
    with its raw body and the reason. Nothing is dropped for being late.
    """
    run = StreamRun(spark, "ingest", data_dir, output_dir, checkpoint_dir, intake)
    run_deduplicated(
        run, run.source(FEED), "record_id", partial(_append_batch, run.output)
    )
    return get_landing_table(run.output, "postings").read()


def stream_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Deduplicate messages by topic and body, and append them to the `messages` table.

    A 32-byte digest of every message is retained, so duplicates are dropped however late they are.
    """
    run = StreamRun(spark, "dedup", data_dir, output_dir, checkpoint_dir, intake)
    source_df = (
        run.source(FEED)
        .dropna(subset="body")
        .select("topic", "body", *feed.ENVELOPE_COLUMNS)
    )
    messages_table = StreamTable(spark, run.output.path("messages"), source_df.schema)
    run_deduplicated(
        run,
        source_df.withColumn("digest", digest("topic", "body")),
        "digest",
        messages_table.append,
    )
    return messages_table.read()


def _append_batch(output: Output, batch: DataFrame, batch_id: int) -> None:
    """Route a micro-batch to the twelve landing tables, skipping those with no rows to append."""
    validated_df = feed.validate_records(batch)

    def append_to_table(name: str) -> None:
        df = (
            feed.rejected(validated_df)
            if name == QUARANTINE
            else feed.select_valid_records(validated_df, name)
        )
        get_landing_table(output, name).append(df, batch_id)

    with cached(validated_df):
        targets = validated_df.select(
            when(isnull("reason"), col("topic")).otherwise(QUARANTINE)
        )
        map_concurrently(
            output.spark,
            append_to_table,
            [name for (name,) in targets.distinct().collect()],
        )
