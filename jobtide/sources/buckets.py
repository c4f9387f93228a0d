"""Read and write Parquet files bucketed by a join key, so joins on that key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each read and write temporarily registers
an external table. Dropping that table leaves the files intact.
"""

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from jobtide.sources import files

BYTES_PER_BUCKET = 2**27
MIN_BUCKETS = 8
MAX_BUCKETS = 2**16


def bucket_count(table_bytes: int) -> int:
    """Choose a bucket count for the largest table, using a power of two so counts divide evenly."""
    required_buckets = max(MIN_BUCKETS, math.ceil(table_bytes / BYTES_PER_BUCKET))
    return min(MAX_BUCKETS, 1 << (required_buckets - 1).bit_length())


def write_bucketed(
    df: DataFrame, path: str, bucket_cols: Sequence[str], num_buckets: int
) -> None:
    """Overwrite `path` with `df`, writing one file per bucket."""
    spark = df.sparkSession
    writer = df.repartition(num_buckets, *bucket_cols).write.bucketBy(
        num_buckets, *bucket_cols
    )
    writer.options(**files.COMMIT_MARKER_OPTIONS, path=files.qualify_path(spark, path))
    with _temporary_table(spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", mode="overwrite")


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    bucket_cols: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read `write_bucketed` output from a path or glob. The bucket spec must match the write."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({', '.join(bucket_cols)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {quote_sql_string(files.qualify_path(spark, path))}"
        )
        return spark.table(table_name)


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"jobtide_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
