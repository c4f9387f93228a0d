"""Reading a corpus, telling its rows apart, and keeping the tables between an operator's steps."""

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context
from functools import wraps
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, translate, xxhash64

from jobtide.operators.screening import bloom_filtered_join
from jobtide.sources import files
from jobtide.workspace import passing_stages, stage

# Decisions find their way back to a row by its id and text together, so ids may repeat or be null.
ROW_KEY = ["doc_order", "text_hash"]
ROW_KEY_SCHEMA = "doc_order long, text_hash long"
NULL_ID_ORDER = 2**63 - 1

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet file or folder `<name>.parquet` of a corpus."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def row_key() -> list[Column]:
    """The `ROW_KEY` of a document. Rows without an id come after all others."""
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_ORDER)).alias("doc_order"),
        xxhash64("text").alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """`ROW_KEY` and `text`."""
    return docs.select(*row_key(), "text")


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """`ROW_KEY` and the whole row as the struct `document`, where no column's name can clash."""
    return docs.select(*row_key(), struct("*").alias("document"))


def drop_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of `docs` whose `ROW_KEY` is not among `keys`."""
    unwanted = settle(keys.select(*ROW_KEY), "unwanted")
    return bloom_filtered_join(
        select_keyed_rows(docs), unwanted, ROW_KEY, "anti"
    ).select("document.*")


def in_fold(fold: int, folds: int) -> Column:
    """Whether the CRC-32 of `doc_id` as text leaves the remainder `fold`. False without an id."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def ascii_lower(text: Column) -> Column:
    """A to Z in lower case, and every other sign as it is."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def settle(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to the shared folder, and free the shuffle files that it took to compute them.

    Settling the small side of a join also gives Spark its true size. It is then broadcast if it is
    within the session's limit. Otherwise both sides come straight from a shuffle, which lets
    adaptive execution split the partitions of hot keys.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return stage(rows, label)


def settled(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step settle its result, and then remove the tables that it settled on the way."""

    @wraps(step)
    def run(rows: DataFrame, *arguments, **options) -> DataFrame:
        caller = copy_context()
        with passing_stages(rows.sparkSession):
            return caller.run(
                settle, step(rows, *arguments, **options), step.__name__.strip("_")
            )

    return run


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """The table that a finished attempt wrote below `folder`, computed now if there is none.

    Each attempt has a folder of its own, so what a failed one left is neither read nor removed.
    """
    for attempt in count(1):
        path = f"{folder}/attempt-{attempt}"
        if files.is_committed(spark, path):
            break
        if not files.exists(spark, path):
            with passing_stages(spark):
                rows = compute()
                with _shuffle_cleanup_enabled(spark):
                    rows.write.options(**files.COMMIT_MARKER_OPTIONS).parquet(path)
            break
    return spark.read.parquet(path)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
