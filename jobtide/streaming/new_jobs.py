"""Streaming deduplication that emits each new job's first record, using a Bloom filter."""

from pyspark.sql import DataFrame, SparkSession

from jobtide.operators import bloom
from jobtide.operators.bloom import BlockedLayout
from jobtide.operators.copies import min_row_per_key
from jobtide.schemas import BIGINT, FEED, TEXT, TIMESTAMP, columns
from jobtide.sources import feed
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.streaming.runner import CATCH_UP, Intake, StreamRun
from jobtide.streaming.tables import START, LatestRows, MergedTable, StreamTable
from jobtide.streaming.upserts import CHANGE_ORDER
from jobtide.workspace import run_concurrently, stage

NEW_JOBS_SCHEMA = columns(
    job_id=BIGINT,
    record_id=BIGINT,
    received_at=TIMESTAMP,
    company_id=BIGINT,
    title=TEXT,
)
JOB_IDS_SCHEMA = columns(job_id=BIGINT)
FILTER_WORDS_SCHEMA = columns(word=BIGINT, bits=BIGINT)


class _FilterWords(MergedTable):
    def combine(self, df: DataFrame) -> DataFrame:
        return bloom.merge(df)


class SeenJobs:
    """State tables for the job IDs seen so far (`job_ids`) and their Bloom filter (`filter`).

    The filter's capacity is the next power of two above the job count. It is rebuilt when full,
    so the false positive rate stays low however long the stream runs.
    """

    def __init__(self, output: Output):
        self.ids = LatestRows(
            output.spark, output.path("job_ids"), JOB_IDS_SCHEMA, ["job_id"]
        )
        self.words = _FilterWords(
            output.spark, output.path("filter"), FILTER_WORDS_SCHEMA, ["word"]
        )

    def layout(self, after_batch: int | None = None) -> BlockedLayout:
        """Return the layout that `bloom.probe` needs to read the filter's words."""
        return BlockedLayout.for_values(
            1 << self.ids.versions(after_batch).count().bit_length()
        )

    def start_with(self, postings: DataFrame) -> None:
        """Seed the state with the job IDs in `postings`, unless it is already initialized."""
        self.ids.start_with(postings.select("job_id").dropna().distinct())
        if not self.words.is_started():
            self._rebuild(START)

    def unseen(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return records of jobs not seen before this batch, looking up only Bloom filter hits."""
        ids = self.ids.versions(batch_id - 1)
        words = self.words.read(batch_id - 1)
        return bloom.unseen(records, ids, "job_id", words, self.layout(batch_id - 1))

    def add(self, new_df: DataFrame, batch_id: int) -> None:
        """Add a batch's new job IDs to the ID table and the Bloom filter."""
        self.ids.merge(new_df, batch_id)
        layout = self.layout(batch_id)
        if layout == self.layout(batch_id - 1):
            self.words.merge(bloom.build(new_df, "job_id", layout), batch_id)
        else:
            self._rebuild(batch_id)

    def _rebuild(self, batch_id: int) -> None:
        words = bloom.build(
            self.ids.versions(batch_id), "job_id", self.layout(batch_id)
        )
        self.words.replace(words, batch_id)


def stream_bloom_dedup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    checkpoint_dir: str | None = None,
    intake: Intake = CATCH_UP,
) -> DataFrame:
    """Append one feed record to the `new_jobs` table for each job not already in `postings`.

    The result is exact: Bloom filter hits are checked against the seen IDs to rule out false
    positives. Use `SeenJobs` to access the current filter.
    """
    run = StreamRun(spark, "new-jobs", data_dir, output_dir, checkpoint_dir, intake)
    seen_jobs = SeenJobs(run.output)
    new_jobs_table = StreamTable(spark, run.output.path("new_jobs"), NEW_JOBS_SCHEMA)
    seen_jobs.start_with(Export(spark, data_dir)["postings"])

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        first_records = stage(
            min_row_per_key(batch, ["job_id"], CHANGE_ORDER), "first-records"
        )
        new_df = stage(seen_jobs.unseen(first_records, batch_id), "new-jobs")
        run_concurrently(
            spark,
            lambda: new_jobs_table.append(new_df, batch_id),
            lambda: seen_jobs.add(new_df, batch_id),
        )

    records = feed.parse_topic_records(run.source(FEED), "postings").dropna(
        subset="job_id"
    )
    run.for_each_batch(records.select(*NEW_JOBS_SCHEMA.names), deduplicate_batch)
    return new_jobs_table.read()
