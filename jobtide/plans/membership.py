"""Bloom filter membership tests for skill codes and job IDs."""

import logging
from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from jobtide.operators import bloom
from jobtide.operators.bloom import BlockedLayout, PortableLayout
from jobtide.schemas import BIGINT, INT, TEXT, columns
from jobtide.sources import feed
from jobtide.sources.export import Export
from jobtide.sources.inline import create_inline_table
from jobtide.sources.outputs import Output
from jobtide.workspace import run_concurrently, stage

log = logging.getLogger(__name__)

KNOWN_FLAG = "is_known_skill"
UNLISTED_CODE = "NONEXISTENT_SKILL"
LAYOUT_SCHEMA = columns(words=BIGINT, hashes=INT)


def bloom_build(
    spark: SparkSession, data_dir: str, size: int = 10_000, hashes: int = 5
) -> DataFrame:
    """Return the skill Bloom filter's set bit positions, in a layout other systems can probe."""
    skills = Export(spark, data_dir)["skills"]
    bloom_filter = bloom.build(skills, "skill_abr", PortableLayout(size, hashes))
    return bloom.get_set_bit_positions(bloom_filter).select(
        col("bit_position").cast("int")
    )


def bloom_probe(
    spark: SparkSession, data_dir: str, size: int = 10_000, hashes: int = 5
) -> DataFrame:
    """Flag each `job_skills` row as known or unknown using a Bloom filter of skill codes.

    The flag is always true for known codes. Unknown codes may occasionally be false positives.
    """
    export = Export(spark, data_dir)
    layout = PortableLayout(size, hashes)
    bloom_filter = stage(
        bloom.build(export["skills"], "skill_abr", layout), "skill-filter"
    )
    flagged_df, _ = run_concurrently(
        spark,
        lambda: bloom.probe(
            export["job_skills"], "skill_abr", bloom_filter, layout, KNOWN_FLAG
        ),
        lambda: _validate_filter(export["skills"], bloom_filter, layout),
    )
    return flagged_df


def bloom_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the feed's posting records for jobs that are not yet stored. The result is exact.

    Writes the Bloom filter of stored job IDs to `job_filter` and its layout to `job_filter_layout`.
    """
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "new-jobs")
    existing_ids = export["postings"].select("job_id")
    layout = BlockedLayout.for_values(existing_ids.count())
    bloom_filter = output.table(
        "job_filter", bloom.build(existing_ids, "job_id", layout)
    )
    output.report(
        "job_filter_layout",
        create_inline_table(spark, [astuple(layout)], LAYOUT_SCHEMA),
    )
    output_columns = ("record_id", "job_id", "company_id", "title")
    records = feed.parse_topic_records(export.feed, "postings").select(*output_columns)
    incoming_df = stage(records.distinct(), "delivered")
    return bloom.unseen(incoming_df, existing_ids, "job_id", bloom_filter, layout)


def _validate_filter(
    skills: DataFrame, bloom_filter: DataFrame, layout: PortableLayout
) -> None:
    """Smoke-test the filter: raise on a false negative or null match, warn on a false positive."""
    known_codes = [row.skill_abr for row in skills.select("skill_abr").dropna().take(1)]
    probe_rows = [(code,) for code in (*known_codes, UNLISTED_CODE, None)]
    probe_df = create_inline_table(
        skills.sparkSession, probe_rows, columns(skill_abr=TEXT)
    )
    results = dict(
        bloom.probe(probe_df, "skill_abr", bloom_filter, layout, KNOWN_FLAG).collect()
    )
    log.info("self-check of the skill filter: %s", results)
    if results[None] or not all(results[code] for code in known_codes):
        raise RuntimeError(f"the skill filter gives wrong answers: {results}")
    if results[UNLISTED_CODE]:
        log.warning("the skill filter passes %s; it may be too small", UNLISTED_CODE)
