"""Running numpy and Arrow code over texts in batches of bounded size."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts reach Python in batches, and numpy works on slices of these that fit a processor's cache.
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
SLICE_BYTES = 2**20

Columns = Mapping[str, object]


def configure_workers(spark: SparkSession) -> None:
    """Give Python workers small batches, unless the session says otherwise, and the library's path.

    With the path, workers on this machine can import the library also where it is not installed.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    environment = spark.sparkContext.environment
    folders = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(filter(None, dict.fromkeys(folders)))


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of whole texts with about `size` bytes together. A longer text is not cut."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(np.diff((np.cumsum(lengths) - lengths) // size, prepend=-1))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_batches(
    rows: DataFrame, work: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """The rows that `work` yields, as columns by name, for each batch of `rows`."""
    as_table = _make_arrow_converter(rows.sparkSession, schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in work(batch):
                yield from as_table(columns).to_batches()

    run.__name__ = work.__name__
    return rows.mapInArrow(run, schema)


def map_texts(
    rows: DataFrame,
    work: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """The rows that `work` returns for each run of `rows` with about `size` bytes of `text`."""

    def run(batch: pa.RecordBatch) -> Iterator[Columns]:
        return (work(batch[part]) for part in slice_by_bytes(batch["text"], size))

    run.__name__ = work.__name__
    return map_batches(rows, run, schema)


def map_groups(
    rows: DataFrame, key: list[str], work: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """The rows that `work` returns for each group. The caller bounds the groups' size."""
    as_table = _make_arrow_converter(rows.sparkSession, schema)
    return rows.groupBy(*key).applyInArrow(lambda group: as_table(work(group)), schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    work: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """As `map_groups`, for the rows that two tables have of each key."""
    as_table = _make_arrow_converter(left.sparkSession, schema)
    groups = left.groupBy(key).cogroup(right.groupBy(key))
    return groups.applyInArrow(
        lambda ours, theirs: as_table(work(ours, theirs)), schema
    )


def passthrough_columns(
    batch: pa.RecordBatch, names: Iterable[str], rows: np.ndarray | None = None
) -> dict:
    """Columns of `batch` to pass on, once for each entry of `rows` if that is given."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def _make_arrow_converter(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.Table]:
    configure_workers(spark)
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.Table.from_pydict(dict(columns), fields)
