"""Audit raw tables for key and referential integrity, which the source does not enforce."""

from collections.abc import Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct, when

from jobtide.functions.aggregates import total
from jobtide.functions.hashing import fingerprint
from jobtide.operators.copies import COPIES, count_copies, union_all
from jobtide.operators.joins import split_hot_keys
from jobtide.operators.profiling import aggregate_to_rows
from jobtide.operators.sizing import fits_broadcast, estimate_task_count
from jobtide.schemas import TABLES, TEXT, columns
from jobtide.sources.csv_files import RAW_RECORD
from jobtide.sources.inline import create_inline_table

# Counting versions keeps all of a task's rows in hash tables, at a few hundred bytes per row.
AUDITED_ROWS_PER_TASK = 250_000

# Foreign keys: maps (target table, column) to the tables that reference it by the same column name.
LINKS = {
    ("postings", "job_id"): ("salaries", "job_skills", "job_industries", "benefits"),
    ("companies", "company_id"): (
        "postings",
        "company_industries",
        "company_specialities",
        "employee_counts",
    ),
    ("skills", "skill_abr"): ("job_skills",),
    ("industries", "industry_id"): ("job_industries",),
}


def row_counts(tables: Mapping[str, DataFrame], *extra_aggs: Column) -> DataFrame:
    """Return `table_name`, `row_count` and any `extra_aggs` for each table, ordered by name."""
    counts = [
        df.agg(
            lit(name).alias("table_name"), count("*").alias("row_count"), *extra_aggs
        )
        for name, df in tables.items()
    ]
    return union_all(counts).orderBy("table_name").limit(len(counts))


def load_status() -> Column:
    """Return a `status` column: `missing` for an empty table, otherwise `loaded`."""
    return when(col("row_count") == 0, "missing").otherwise("loaded").alias("status")


def build_load_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report status and total and malformed row counts for tables loaded with `raw_record`."""
    counts = row_counts(tables, count(RAW_RECORD).alias("malformed_rows"))
    return counts.select("table_name", load_status(), "row_count", "malformed_rows")


def null_cells(df: DataFrame) -> Column:
    """Return an aggregate expression that counts nulls across all columns of `df`."""
    non_null_count = reduce(add, [count(name) for name in df.columns])
    return count("*") * len(df.columns) - non_null_count


def count_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, exact duplicates, null-key rows and keys with conflicting rows per table."""
    df = union_all(
        (_to_key_and_fingerprint(name, table) for name, table in tables.items()),
        fill_missing=True,
    )
    key_counts = _count_versions(
        df, [name for name in df.columns if not name.startswith("rest")]
    )
    # Add a placeholder row for each table so that empty tables are also reported.
    placeholders = create_inline_table(
        key_counts.sparkSession, [(name,) for name in tables], columns(table_name=TEXT)
    )
    return (
        union_all([key_counts, placeholders], fill_missing=True)
        .groupBy("table_name")
        .agg(
            total("rows").alias("row_count"),
            total(col("rows") - col("versions")).alias("repeated_rows"),
            total(when(col("null_key"), col("rows"))).alias("null_key_rows"),
            count_if(~col("null_key") & (col("versions") > 1)).alias(
                "conflicting_keys"
            ),
        )
    )


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, nulls, orphan rows and distinct orphan values per foreign key in `LINKS`."""
    return union_all(
        _count_orphans_for_target(tables, target, column, sources)
        for (target, column), sources in LINKS.items()
    )


def _count_versions(df: DataFrame, key: list[str]) -> DataFrame:
    """Count the `rows` and distinct `versions` of each key.

    Nearly all keys are unique, so map-side aggregation would only waste memory. Rows are shuffled
    once, with the partition count based on the row count. Only hot keys are pre-aggregated.
    """

    def count_per_key(subset_df: DataFrame) -> DataFrame:
        counts = F.sum(COPIES).alias("rows"), count("*").alias("versions")
        return count_copies(subset_df).groupBy(*key).agg(*counts)

    if fits_broadcast(df):
        return count_per_key(df)
    regular_df, hot_df = split_hot_keys(df, key)
    num_partitions = estimate_task_count(
        df.sparkSession, df.count(), AUDITED_ROWS_PER_TASK
    )
    return count_per_key(regular_df.repartition(num_partitions, *key)).unionByName(
        count_per_key(hot_df)
    )


def _to_key_and_fingerprint(name: str, df: DataFrame) -> DataFrame:
    """Project each row to its key and a fingerprint of its non-key columns.

    Key columns are named by position and type, so all tables can be unioned and audited in one pass.
    """
    key, types = TABLES[name].key, dict(df.dtypes)
    projection = {"table_name": lit(name), "null_key": reduce(or_, map(isnull, key))}
    projection |= {
        f"key_{index}_{types[column]}": col(column) for index, column in enumerate(key)
    }
    projection |= fingerprint(
        "rest", *[column for column in types if column not in key]
    )
    return df.withColumns(projection).select(*projection)


def _count_orphans_for_target(
    tables: Mapping[str, DataFrame], target: str, column: str, sources: tuple[str, ...]
) -> DataFrame:
    """Audit all foreign keys to `target` with one shuffle of partial counts and no join."""
    table_names = (target, *sources)
    values = union_all(
        tables[name].select(column, lit(index).alias("_origin"))
        for index, name in enumerate(table_names)
    )
    value_counts = values.groupBy(column).agg(
        *[
            count_if(col("_origin") == index).alias(name)
            for index, name in enumerate(table_names)
        ]
    )
    is_orphan = col(column).isNotNull() & (col(target) == 0)
    source_metrics = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            total(name).alias("row_count"),
            total(when(isnull(column), col(name))).alias("null_rows"),
            total(when(is_orphan, col(name))).alias("orphan_rows"),
            count_if(is_orphan & (col(name) > 0)).alias("orphan_values"),
        )
        for name in sources
    ]
    return aggregate_to_rows(value_counts, source_metrics)
