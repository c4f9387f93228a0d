"""Stream deduplication. Keys never expire, so duplicates are dropped however late they arrive."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from jobtide.streaming.runner import StreamRun
from jobtide.streaming.tables import LatestRows
from jobtide.workspace import cached, run_concurrently


def run_deduplicated(
    run: StreamRun,
    stream: DataFrame,
    key: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the stream through `process_batch` with one row per key, regardless of arrival order.

    Each task deduplicates locally before the batch is shuffled to the `seen` table's buckets.
    """
    seen_keys = LatestRows(
        run.spark, run.output.path("seen"), stream.select(key).schema, [key]
    )

    def deduplicate_batch(batch: DataFrame, batch_id: int) -> None:
        unseen_df = batch.dropDuplicates([key]).join(
            seen_keys.versions(batch_id - 1), key, "anti"
        )
        with cached(unseen_df) as new_df:
            run_concurrently(
                run.spark,
                lambda: process_batch(new_df, batch_id),
                lambda: seen_keys.merge(new_df, batch_id),
            )

    run.for_each_batch(stream, deduplicate_batch)
