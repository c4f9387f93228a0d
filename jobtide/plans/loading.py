"""Load CSV files and feed records, profile their contents and report load errors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtide.operators import audits, profiling
from jobtide.operators.copies import union_all
from jobtide.schemas import INT, TABLES, TEXT, columns
from jobtide.sources import csv_files, feed
from jobtide.sources.export import Export
from jobtide.sources.inline import create_inline_table
from jobtide.sources.outputs import Output
from jobtide.workspace import map_concurrently, stage

COLUMN_TYPES_SCHEMA = columns(
    table_name=TEXT, column_name=TEXT, position=INT, kind=TEXT
)
TYPE_LABELS = {
    "bigint": "integer",
    "double": "number",
    "timestamp": "timestamp",
    "boolean": "boolean",
    "string": "text",
}


def csv_text_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the eleven `<table>.csv` inputs as strings and profile each column.

    The data provider can reconcile these metrics against its source tables to verify that no
    multi-line record was split and no characters were lost in transit.
    """

    def profile_table(name: str) -> DataFrame:
        raw_df = csv_files.read_as_text(spark, f"{data_dir}/{name}.csv")
        text_columns = [
            field.name for field in TABLES[name].schema if field.dataType == TEXT
        ]
        return profiling.profile_text_columns(raw_df, text_columns).select(
            lit(name).alias("table_name"), "*"
        )

    return union_all(map_concurrently(spark, profile_table, TABLES).values())


def csv_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of the eleven `<table>.csv` inputs and report each column's type."""
    tables = map_concurrently(
        spark,
        lambda name: csv_files.read_inferred(spark, f"{data_dir}/{name}.csv"),
        TABLES,
    )
    column_types = [
        (name, column, position, TYPE_LABELS[data_type])
        for name, df in tables.items()
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return create_inline_table(spark, column_types, COLUMN_TYPES_SCHEMA)


def csv_load_tolerant(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each feed topic's CSV records into its table, retaining malformed records.

    Writes all eleven tables, storing the original text of malformed rows in `raw_record`. A table
    with no records is reported as `missing` and does not block the other loads.
    """
    # Partition by topic once so that each table scans only its own records.
    messages = Export(spark, data_dir).feed.where(col("topic").isin(*TABLES))
    messages = stage(messages.select("body", "topic"), "topics", partition_by="topic")
    output = Output(spark, output_dir, "tolerant-load")

    def load_table(name: str) -> DataFrame:
        return output.table(
            name,
            feed.select_records_permissive(feed.validate_topic(messages, name), name),
        )

    return audits.build_load_report(map_concurrently(spark, load_table, TABLES))


def load_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct feed records that fail validation to `load_errors`, with the reason."""
    errors = feed.rejected(
        feed.validate_records(Export(spark, data_dir).feed)
    ).distinct()
    return Output(spark, output_dir, "load-errors").table("load_errors", errors)
