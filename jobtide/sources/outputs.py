"""The output directory for a job's tables, files and reports."""

import logging

from pyspark.sql import DataFrame, SparkSession

from jobtide import workspace
from jobtide.sources import csv_files, files

log = logging.getLogger(__name__)

REPORT_ROWS_LOGGED = 20

# Subdirectory with one marker file for each output that a job has written.
WRITE_MARKERS = "_written"


class Output:
    """Writer for named outputs in one directory. Reusing a name overwrites only that output.

    If no `folder` is given, outputs go to a new directory under the cluster's shared staging path.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.job = job
        self.folder = (
            str(folder).rstrip("/")
            if folder
            else workspace.new_staging_path(spark, job)
        )
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output, creating its write marker if needed.

        Raises:
            FileExistsError: If the path holds data that no job wrote, to avoid overwriting it.
        """
        path = f"{self.folder}/{name}"
        marker_path = f"{self.folder}/{WRITE_MARKERS}/{name}"
        if files.exists(self.spark, path) and not files.exists(self.spark, marker_path):
            raise FileExistsError(
                f"{path} was not written by jobtide; choose another output folder"
            )
        files.read_or_create_text(self.spark, marker_path, self.job)
        return path

    def table(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> DataFrame:
        """Write `df` as Parquet and read it back. `compression` defaults to the session's codec."""
        path = self.path(name)
        writer = df.write.options(**files.COMMIT_MARKER_OPTIONS)
        writer.parquet(path, mode="overwrite", compression=compression)
        return self.spark.read.schema(df.schema).parquet(path)

    def csv(
        self,
        name: str,
        df: DataFrame,
        gzip: bool = False,
        like: DataFrame | None = None,
        usually_short: bool = False,
    ) -> str:
        """Write `df` as headerless CSV files using `write_csv`, and return their directory."""
        path = self.path(name)
        csv_files.write_csv(
            df,
            path,
            mode="overwrite",
            gzip=gzip,
            like=like,
            usually_short=usually_short,
        )
        return path

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small summary table and log its first rows."""
        report_df = self.table(name, df)
        if log.isEnabledFor(logging.INFO):
            for row in report_df.take(REPORT_ROWS_LOGGED):
                log.info("%s: %s", name, row.asDict())
        return report_df
