"""Reader for a job board export: a directory with one Parquet or CSV (with header) per table."""

from collections.abc import Iterable, Iterator, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    struct,
    to_csv,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from jobtide.functions.parsing import to_declared_type
from jobtide.schemas import FEED, SCHEMAS, TABLES, TEXT, columns
from jobtide.sources import csv_files, files
from jobtide.sources.csv_files import RAW_RECORD
from jobtide.sources.inline import create_inline_table

Reader = DataFrameReader | DataStreamReader


class Export(Mapping[str, DataFrame]):
    """Mapping of the eleven tables under `folder` by name, each read with its declared schema.

    Each table is read from the file or directory `<name>.parquet`, falling back to `<name>.csv`.
    A malformed CSV row fails the job unless the table is read through `with_raw_records`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    def __getitem__(self, name: str) -> DataFrame:
        # List each table's files only once, so that every step of a job sees the same rows.
        if name not in self._opened:
            self._opened[name] = _assert_well_formed(self.with_raw_records(name), name)
        return self._opened[name]

    @property
    def feed(self) -> DataFrame:
        """The broker messages as a batch DataFrame."""
        return self[FEED]

    def with_raw_records(self, name: str) -> DataFrame:
        """Read a table with a `raw_record` column: the row's text if malformed, otherwise null.

        Malformed rows are retained, with null for any field that is missing or fails to cast.
        """
        return self._read(name, self.spark.read)

    def stream(self, name: str, **options: int) -> DataFrame:
        """Read a table or the feed as a file stream."""
        # By default, Spark skips files that are more than a week older than the newest file.
        reader = self.spark.readStream.options(maxFileAge="36500d", **options)
        return _assert_well_formed(self._read(name, reader), name)

    def load_tolerantly(self, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        """Read each table through `with_raw_records`, treating missing inputs as empty tables."""
        tables = {}
        for name in names:
            try:
                tables[name] = self.with_raw_records(name)
            except FileNotFoundError:
                empty_df = create_inline_table(self.spark, [], SCHEMAS[name])
                tables[name] = empty_df.withColumn(RAW_RECORD, lit(None).cast(TEXT))
        return tables

    def _read(self, name: str, reader: Reader) -> DataFrame:
        schema = SCHEMAS[name]
        stem = f"{self.folder}/{name}"
        # Streaming readers treat a plain path as a directory, but a glob can match a single file.
        pattern = (
            f"{self.folder}/{{{name}}}"
            if isinstance(reader, DataStreamReader)
            else stem
        )
        if files.exists(self.spark, f"{stem}.parquet"):
            df = reader.schema(schema).parquet(f"{pattern}.parquet")
            return df.withColumn(RAW_RECORD, lit(None).cast(TEXT))
        if files.exists(self.spark, f"{stem}.csv"):
            reader.options(**csv_files.detect_csv_options(self.spark, f"{stem}.csv"))
            return _read_csv(reader, f"{pattern}.csv", schema)
        raise FileNotFoundError(f"found neither {stem}.parquet nor {stem}.csv")


def _assert_well_formed(df: DataFrame, name: str) -> DataFrame:
    error_msg = concat(lit(f"malformed row in {name}: "), RAW_RECORD)
    return df.where(assert_true(isnull(RAW_RECORD), error_msg).isNull()).drop(
        RAW_RECORD
    )


def _read_csv(reader: Reader, path: str, schema: StructType) -> DataFrame:
    # Read fields as strings and cast them here, because Spark's reader rejects IDs like `4217.0`.
    string_schema = columns(**dict.fromkeys([*schema.names, RAW_RECORD], TEXT))
    raw_df = reader.schema(string_schema).csv(
        path, columnNameOfCorruptRecord=RAW_RECORD
    )
    typed_cols = {
        field.name: to_declared_type(col(field.name), field.dataType)
        for field in schema
    }
    cast_failures = [
        (col(name) != "") & value.isNull() for name, value in typed_cols.items()
    ]
    malformed_csv = when(
        reduce(or_, cast_failures), to_csv(struct(*schema.names), csv_files.DIALECT)
    )
    return raw_df.withColumns(
        typed_cols | {RAW_RECORD: coalesce(RAW_RECORD, malformed_csv)}
    )
