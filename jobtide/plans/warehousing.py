"""Warehouse loading: cleaned CSV exports, bulk loads, incremental appends and co-located joins."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from jobtide.operators import audits, companies, salaries
from jobtide.operators.cleaning import clean_table
from jobtide.operators.copies import union_all
from jobtide.operators.sizing import find_hot_keys, estimate_input_bytes
from jobtide.schemas import BIGINT, DOUBLE, TABLES, TEXT, columns, with_types
from jobtide.sources import feed, files
from jobtide.sources.buckets import MIN_BUCKETS, bucket_count
from jobtide.sources.export import Export
from jobtide.sources.inline import create_inline_table
from jobtide.sources.outputs import Output
from jobtide.sources.warehouse import LoadResult, Warehouse
from jobtide.workspace import map_concurrently

EXPORT_REPORT_SCHEMA = columns(
    table_name=TEXT, rows_read=BIGINT, rows_written=BIGINT, null_cells=BIGINT
)
LOAD_REPORT_SCHEMA = columns(table_name=TEXT, row_count=BIGINT, rejected_rows=BIGINT)
LOOKUP_RESULTS_SCHEMA = columns(
    lookup=TEXT,
    job_id=BIGINT,
    company_name=TEXT,
    speciality=TEXT,
    max_salary=DOUBLE,
    med_salary=DOUBLE,
    min_salary=DOUBLE,
)

# Tables with free-text descriptions. The others contain only IDs, amounts, codes and short labels.
LONG_TEXT_TABLES = ("postings", "companies")


class CleanedFiles(NamedTuple):
    """Path, schema and write metrics for one cleaned table's CSV files."""

    path: str
    schema: StructType
    row_count: int
    null_cells: int


def cleaned_files_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean all eleven tables and write the CSV files that the warehouse loads.

    Writes headerless CSV to `cleaned/<table>`. Returns the number of rows read, rows written and
    remaining null values per table.
    """
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "cleaned-files")

    def export_table(name: str) -> tuple:
        cleaned_files = _write_cleaned(export, output, name)
        return (
            name,
            export[name].count(),
            cleaned_files.row_count,
            cleaned_files.null_cells,
        )

    return create_inline_table(
        spark,
        map_concurrently(spark, export_table, TABLES).values(),
        EXPORT_REPORT_SCHEMA,
    )


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    drop_first: bool = False,
    plain_files: bool = False,
) -> DataFrame:
    """Create the eleven warehouse tables, bulk-load the cleaned files and verify the row counts.

    Writes `cleaned/<table>`, `warehouse/<table>` and the `rejected_records` table. Each load
    overwrites its table, so the job is safe to rerun after an interruption. The CSV files are
    gzipped unless `plain_files` is set; multiline CSV is not splittable even when uncompressed.

    Raises:
        RuntimeError: If a table's loaded and rejected rows don't add up to the rows written.
    """
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "warehouse-load")
    warehouse = _open_warehouse(output, "warehouse", export["postings"], database)

    def load_table(name: str) -> LoadResult:
        cleaned_files = _write_cleaned(export, output, name, gzip=not plain_files)
        warehouse.create(name, cleaned_files.schema, drop_first)
        return warehouse.load_csv(
            name, cleaned_files.path, records_sent=cleaned_files.row_count
        )

    results = map_concurrently(spark, load_table, sorted(TABLES))
    output.table(
        "rejected_records", union_all(result.rejected for result in results.values())
    )
    counts = [
        (name, result.row_count, result.rejected_rows)
        for name, result in results.items()
    ]
    return create_inline_table(spark, counts, LOAD_REPORT_SCHEMA)


def warehouse_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
    threshold: float = 100_000.0,
    speciality: str = "Artificial Intelligence",
    company_name: str = "Quorvane Staffing",
) -> DataFrame:
    """Query the warehouse for high salaries, companies by speciality and one company's salaries.

    The `lookup` column identifies the query that produced each row. Runs `warehouse_load` first
    unless it has already completed in `output_dir`, in which case the export is not read.
    """
    output = Output(spark, output_dir, "warehouse-load")
    # This table is written last, so its commit marks a completed load.
    if not files.is_committed(spark, output.path("rejected_records")):
        warehouse_load(spark, data_dir, output.folder, database)
    warehouse = Warehouse(spark, output.path("warehouse"), MIN_BUCKETS, database)

    def get_or_create_table(name: str) -> DataFrame:
        empty_tables = {name: create_inline_table(spark, [], TABLES[name].schema)}
        warehouse.create(name, clean_table(empty_tables, name).schema)
        return warehouse.read(name)

    offers = get_or_create_table("salaries")
    matching_companies = companies.companies_with_speciality(
        get_or_create_table("companies"),
        get_or_create_table("company_specialities"),
        speciality,
    )
    results = {
        "high_salary_jobs": salaries.filter_offers_above(offers, threshold),
        "companies_by_speciality": matching_companies.withColumnRenamed(
            "name", "company_name"
        ),
        "company_salaries": salaries.get_company_offers(
            get_or_create_table("postings"), offers, company_name
        ),
    }
    labelled_dfs = (df.withColumn("lookup", lit(name)) for name, df in results.items())
    return union_all(labelled_dfs, fill_missing=True).to(LOOKUP_RESULTS_SCHEMA)


def salaries_bulk_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Append the feed's valid salary records to the stored salaries and return the table.

    The first run loads the export's salaries into `appended/salaries`. Appended rows keep their
    message's `record_id`, which is used to deduplicate reruns and overlapping batches. Malformed
    records are written to `rejected_salaries`.
    """
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "salaries-append")
    warehouse = _open_warehouse(output, "appended", export["salaries"], database)
    schema = with_types(TABLES["salaries"].schema, record_id=BIGINT)
    warehouse.create("salaries", schema)
    if not warehouse.is_filled("salaries"):
        initial_df = export["salaries"].withColumn("record_id", lit(None).cast(BIGINT))
        warehouse.insert("salaries", initial_df, replace=True)

    validated_df = feed.validate_topic(export.feed, "salaries")
    output.table("rejected_salaries", feed.rejected(validated_df).distinct())
    batch_df = feed.select_valid_records(validated_df, "salaries").distinct()
    new_df = batch_df.join(
        warehouse.read("salaries").dropna(subset="record_id"), "record_id", "anti"
    )
    warehouse.insert("salaries", new_df.select(*schema.names), replace=False)
    return warehouse.read("salaries").drop("record_id")


def colocated_salary_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Store postings and salaries bucketed by `job_id` and compute each company's pay range.

    Writes `colocated/postings` and `colocated/salaries`, which can be joined without a shuffle.
    """
    export = Export(spark, data_dir)
    output = Output(spark, output_dir, "colocated-join")
    warehouse = _open_warehouse(output, "colocated", export["postings"], database)

    def store_table(name: str) -> DataFrame:
        bucketed_df = warehouse.store(name, export[name]).where(
            col("job_id").isNotNull()
        )
        # One task reads a whole bucket, so read evenly sized splits instead if `job_id` is skewed.
        return (
            warehouse.read_files(name)
            if find_hot_keys(bucketed_df, ["job_id"])
            else bucketed_df
        )

    tables = map_concurrently(spark, store_table, ["postings", "salaries"])
    return salaries.compute_company_pay_ranges(tables["postings"], tables["salaries"])


def _write_cleaned(
    export: Export, output: Output, name: str, gzip: bool = False
) -> CleanedFiles:
    """Clean a table and write it as CSV, observing counts on write to avoid a second pass."""
    cleaned_df = clean_table(export, name)
    observation = Observation()
    metrics = count("*").alias("row_count"), audits.null_cells(cleaned_df).alias(
        "null_cells"
    )
    path = output.csv(
        f"cleaned/{name}",
        cleaned_df.observe(observation, *metrics),
        gzip,
        like=export[name],
        usually_short=name not in LONG_TEXT_TABLES,
    )
    return CleanedFiles(path, cleaned_df.schema, **observation.get)


def _open_warehouse(
    output: Output, name: str, largest_df: DataFrame, database: str | None
) -> Warehouse:
    num_buckets = bucket_count(estimate_input_bytes(largest_df))
    return Warehouse(output.spark, output.path(name), num_buckets, database)
