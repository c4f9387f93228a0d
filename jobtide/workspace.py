"""Materialize intermediate results to survive executor loss; run independent steps concurrently."""

import math
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from jobtide.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 12
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000
MAX_BYTES_PER_TASK = 2**26

Result = TypeVar("Result")

_temporary_stages: ContextVar[list[str]] = ContextVar("passing_stages")


@cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return tempfile.TemporaryDirectory(prefix="jobtide-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a session that runs on one machine may leave the setting out.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = _get_local_temp_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, preserving partitions and truncating lineage.

    Inside `passing_stages` the rows are staged instead, so they are cleaned up when it exits.
    """
    if _temporary_stages.get(None) is not None:
        return stage(rows, "checkpoint")
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """Materialize `rows` as a Parquet table in the shared folder.

    Costs more than `checkpoint`, but gives downstream steps column pruning and size statistics.
    """
    path = new_staging_path(rows.sparkSession, label)
    rows.write.parquet(path, partitionBy=partition_by)
    _temporary_stages.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """Delete tables staged within the block on exit, so a stream doesn't accumulate them."""
    staged_paths: list[str] = []
    token = _temporary_stages.set(staged_paths)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        for path in staged_paths:
            fs, hadoop_path = files.get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` for reuse within the block. Lineage is preserved."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def repartition_for_training(
    rows: DataFrame, count: int, row_bytes: int = 0
) -> DataFrame:
    """Repartition `count` rows evenly for iterative training.

    Uses all cores unless partitions would be too small to justify a task. An estimator that expands
    its rows can pass its per-row memory footprint as `row_bytes` to get smaller partitions.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    preferred = min(cores, math.ceil(count / MIN_ROWS_PER_TASK))
    required = math.ceil(
        max(count / MAX_ROWS_PER_TASK, count * row_bytes / MAX_BYTES_PER_TASK)
    )
    return rows.repartition(max(1, preferred, required))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently, so that small ones don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(step)) for step in steps
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, step: Callable[[str], Result], names: Collection[str]
) -> dict[str, Result]:
    """Run `step` concurrently for each table name and return the results by name."""
    results = run_concurrently(spark, *[partial(step, name) for name in names])
    return dict(zip(names, results, strict=True))
