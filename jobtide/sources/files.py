"""File and path utilities for any file system that Spark can read."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_SUCCESS"

# Writer option that enables the commit marker, even on clusters that disable it by default.
COMMIT_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Zstandard compresses text-heavy tables much better than Snappy, the Parquet default.
LONG_TEXT_COMPRESSION = "zstd"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` from the JVM, as PySpark has no API for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified URI, so that it resolves the same way everywhere."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether the directory at `path` has the commit marker of a completed write."""
    return exists(spark, f"{path}/{COMMIT_MARKER}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first `count` bytes of a file, or of a directory's first non-empty data file."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.isFile(hadoop_path):
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readNBytes(count))
    names = sorted(
        name for name in children(spark, path) if not name.startswith(("_", "."))
    )
    return next(
        filter(
            None, (read_first_bytes(spark, f"{path}/{name}", count) for name in names)
        ),
        b"",
    )


def read_or_create_text(spark: SparkSession, path: str, default: str) -> str:
    """Return the contents of a small text file, creating it with `default` if it doesn't exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(default.encode())
    return default
