"""Cleaned and joined input tables for most jobs, either materialised or computed on demand."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.types import DateType

from jobtide.functions.dates import utc_month
from jobtide.functions.pay import PAY_COLUMNS
from jobtide.operators import cleaning, merging, trends
from jobtide.schemas import BIGINT, TEXT, columns
from jobtide.sources import files
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output
from jobtide.workspace import map_concurrently, run_concurrently

JOBS = "clean_postings"
MENTIONS = "skill_mentions"
WIDE = "wide_postings_build"
FEATURES = "feature_table"
STORED_MENTIONS_SCHEMA = columns(
    job_id=BIGINT, skill_abr=TEXT, listed_seconds=BIGINT, month=DateType()
)

# Functions that build each curated table from the export. The dashboards also read the last two.
TABLE_BUILDERS = {
    JOBS: lambda export: cleaning.clean_postings(export["postings"]),
    MENTIONS: lambda export: trends.skill_mentions(
        export["postings"], export["job_skills"]
    ),
    WIDE: merging.wide_postings,
    FEATURES: merging.feature_table,
    "job_industries.parquet": lambda export: export["job_industries"],
    "industries.parquet": lambda export: export["industries"],
}


def epoch_to_month(seconds: Column | str) -> Column:
    """Convert epoch seconds to the corresponding UTC month."""
    return utc_month(timestamp_seconds(seconds))


def write_store(
    export: Export, output: Output, table_names: Collection[str] = tuple(TABLE_BUILDERS)
) -> "Curated":
    """Write the given curated tables in overwrite mode, partitioning mentions by month."""
    store = Curated(export.spark, output.folder)
    if JOBS in table_names and MENTIONS in table_names:
        # Write the jobs table first, since mentions read their timestamps from it.
        other_names = [name for name in table_names if name not in (JOBS, MENTIONS)]
        tables, _ = run_concurrently(
            export.spark,
            lambda: _plan_tables(export, other_names),
            lambda: _write_tables(output, _plan_tables(export, [JOBS])),
        )
        jobs = store.jobs(["listed_time"])
        tables[MENTIONS] = trends.skill_mentions(
            jobs, export["job_skills"], cleaned=True
        )
    else:
        tables = _plan_tables(export, table_names)
    _write_tables(output, tables)
    return store


def _plan_tables(export: Export, table_names: Collection[str]) -> dict[str, DataFrame]:
    """Build the table plans sequentially so they reuse the results of earlier hot-key scans."""
    return {name: TABLE_BUILDERS[name](export) for name in table_names}


def _write_tables(output: Output, tables: Mapping[str, DataFrame]) -> None:
    def write_table(name: str) -> None:
        df, partition_cols = tables[name], []
        if name == MENTIONS:
            df = df.withColumn("month", epoch_to_month("listed_seconds")).hint(
                "rebalance", "month"
            )
            partition_cols = ["month"]
        writer = df.write.options(
            **files.COMMIT_MARKER_OPTIONS, partitionOverwriteMode="static"
        )
        writer.parquet(
            output.path(name), "overwrite", partition_cols, files.LONG_TEXT_COMPRESSION
        )

    map_concurrently(output.spark, write_table, tables)


class Curated:
    """Reader for tables written by `write_store`. Missing tables are computed from the export."""

    def __init__(self, spark: SparkSession, folder: str):
        self.export = Export(spark, folder)

    def has(self, name: str) -> bool:
        """Return whether the table has been written and committed."""
        return files.is_committed(self.export.spark, self._path(name))

    def jobs(self, keep_cols: Sequence[str] = cleaning.POSTING_COLUMNS) -> DataFrame:
        """Return the cleaned postings. See `cleaning.clean_postings`."""
        if self.has(JOBS):
            return self._read(JOBS).select(*dict.fromkeys(["job_id", *keep_cols]))
        return cleaning.clean_postings(self.export["postings"], keep_cols)

    def jobs_with_pay(self, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return the cleaned postings with annual pay. See `cleaning.jobs_with_pay`."""
        return cleaning.with_annual_pay(self.jobs([*keep_cols, *PAY_COLUMNS]))

    def mentions(self, since: int = 0) -> DataFrame:
        """Return `trends.skill_mentions` rows, pruning stored month partitions before `since`."""
        if not self.has(MENTIONS):
            return trends.skill_mentions(
                self.export["postings"], self.export["job_skills"], since
            )
        stored_df = self.export.spark.read.schema(STORED_MENTIONS_SCHEMA).parquet(
            self._path(MENTIONS)
        )
        is_recent = (col("month") >= epoch_to_month(lit(since))) & (
            col("listed_seconds") >= since
        )
        return stored_df.where(is_recent).drop("month")

    def wide(self, abridged: bool = False) -> DataFrame:
        """Return the wide postings table. See `merging.wide_postings`.

        `abridged` is ignored for a stored table, which is read without a shuffle.
        """
        return (
            self._read(WIDE)
            if self.has(WIDE)
            else merging.wide_postings(self.export, abridged)
        )

    def wide_measures(self) -> DataFrame:
        """Return the wide table's ID and measure columns. See `merging.wide_measures`."""
        if self.has(WIDE):
            return self._read(WIDE).select(
                "job_id", "company_id", *merging.MEASURE_COLUMNS
            )
        return merging.wide_measures(self.export)

    def features(self) -> DataFrame:
        """Return the feature table. See `merging.feature_table`."""
        return (
            self._read(FEATURES)
            if self.has(FEATURES)
            else merging.feature_table(self.export)
        )

    def _read(self, name: str) -> DataFrame:
        return self.export.spark.read.parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.export.folder}/{name}"
