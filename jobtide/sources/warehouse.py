"""Typed catalog tables, bucketed to avoid shuffles in joins on the job or company key."""

import hashlib
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull, lit
from pyspark.sql.types import StructType

from jobtide.schemas import TABLES
from jobtide.sources import csv_files, files
from jobtide.sources.buckets import quote_sql_string
from jobtide.sources.csv_files import RAW_RECORD, SOURCE_FILE
from jobtide.workspace import checkpoint


class LoadResult(NamedTuple):
    """Result of a bulk load. `rejected` has `table_name`, `source_file` and `raw_record`."""

    row_count: int
    rejected_rows: int
    rejected: DataFrame


class Warehouse:
    """A database in the session catalog, with table data stored under `folder`.

    The tables are external: dropping one keeps its files, and a session with a separate catalog
    can access the data by recreating the table. The initial `buckets` count is therefore persisted
    in the directory and reused whenever it is reopened.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int,
        database: str | None = None,
    ):
        self.spark = spark
        self.folder = files.qualify_path(spark, folder)
        self.buckets = int(
            files.read_or_create_text(spark, f"{self.folder}/_buckets", str(buckets))
        )
        folder_digest = hashlib.sha256(self.folder.encode()).hexdigest()
        self.database = database or f"jobtide_{folder_digest[:12]}"
        if not self.database.isidentifier():
            raise ValueError(f"not a database name: {self.database!r}")
        location = quote_sql_string(self.folder)
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {location}")
        # Tables are overwritten and dropped by name, so the database must point to this directory.
        actual_location = files.qualify_path(
            spark, unquote(spark.catalog.getDatabase(self.database).locationUri)
        )
        if actual_location != self.folder:
            raise ValueError(
                f"the database {self.database} already exists at {actual_location}"
            )

    def create(self, name: str, schema: StructType, drop_first: bool = False) -> None:
        """Create a table if it doesn't exist, bucketed and sorted as declared in `TABLES`."""
        table, bucket_clause = TABLES[name], ""
        if table.distributed_by:
            sort_clause = f"SORTED BY ({table.sorted_by})" if table.sorted_by else ""
            bucket_clause = f"CLUSTERED BY ({table.distributed_by}) {sort_clause} INTO {self.buckets} BUCKETS"
        if drop_first:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
        options = files.COMMIT_MARKER_OPTIONS | {
            "compression": files.LONG_TEXT_COMPRESSION
        }
        options_sql = ", ".join(
            f"'{key}' = '{value}'" for key, value in options.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._qualified(name)} ({schema.toNullable().toDDL()}) "
            f"USING parquet OPTIONS ({options_sql}) {bucket_clause} LOCATION {quote_sql_string(self._location(name))}"
        )

    def read(self, name: str) -> DataFrame:
        """Read a table from the catalog."""
        return self.spark.table(self._qualified(name))

    def read_files(self, name: str) -> DataFrame:
        """Read a table's files directly in evenly sized splits, ignoring bucketing."""
        return self.spark.read.schema(self.read(name).schema).parquet(
            self._location(name)
        )

    def is_filled(self, name: str) -> bool:
        """Return whether any insert into the table has been committed."""
        return files.is_committed(self.spark, self._location(name))

    def insert(self, name: str, df: DataFrame, replace: bool) -> None:
        """Append `df` to a table, or overwrite it if `replace`. Columns are matched by position."""
        bucket_key = TABLES[name].distributed_by
        if bucket_key:
            # One partition per bucket limits the file count; skewed ones are split across tasks.
            df = df.hint("rebalance", self.buckets, bucket_key)
        df.write.insertInto(self._qualified(name), overwrite=replace)

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace the named table from `df`, and read it back."""
        self.create(name, df.schema, drop_first=True)
        self.insert(name, df, replace=True)
        return self.read(name)

    def load_csv(self, name: str, path: str, records_sent: int) -> LoadResult:
        """Overwrite a table with the headerless CSV files at `path`, so reruns are idempotent.

        Raises:
            RuntimeError: If the loaded and rejected counts don't add up to `records_sent`.
        """
        schema = self.read(name).schema
        records = csv_files.read_by_position(self.spark, path, schema)
        self.insert(
            name, records.where(isnull(RAW_RECORD)).select(*schema.names), replace=True
        )
        loaded_count = self.read(name).count()

        # Parse the files again only if the count mismatch indicates rejected records.
        rejected_df = records.where(isnotnull(RAW_RECORD))
        all_loaded = loaded_count == records_sent
        rejected_df = rejected_df.limit(0) if all_loaded else checkpoint(rejected_df)
        reject_report_df = rejected_df.select(
            lit(name).alias("table_name"), SOURCE_FILE, RAW_RECORD
        )
        result = LoadResult(
            loaded_count, 0 if all_loaded else rejected_df.count(), reject_report_df
        )
        if result.row_count + result.rejected_rows != records_sent:
            raise RuntimeError(
                f"{name}: of {records_sent} records, {result.row_count} were loaded and "
                f"{result.rejected_rows} rejected"
            )
        return result

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _location(self, name: str) -> str:
        return f"{self.folder}/{name}"
