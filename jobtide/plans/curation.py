"""Clean the export once into a curated store that downstream jobs read instead of the export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, count_distinct, lit

from jobtide.functions.dates import utc_month
from jobtide.operators import audits
from jobtide.operators.copies import count_copies, union_all
from jobtide.sources.curated import (
    FEATURES,
    JOBS,
    MENTIONS,
    WIDE,
    Curated,
    epoch_to_month,
    write_store,
)
from jobtide.sources.export import Export
from jobtide.sources.outputs import Output


def curated_store_build(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write the cleaned jobs, skill mentions, wide table and feature table to the curated store.

    The trend, dashboard, profile, forest and privacy jobs can then use `store_dir` as their data
    directory. Rerunning overwrites the store. Returns row, job and null counts per table and month.
    """
    store = write_store(
        Export(spark, data_dir), Output(spark, store_dir, "curated-store")
    )
    tables_with_month = {
        JOBS: (store.jobs(), utc_month("listed_time")),
        MENTIONS: (store.mentions(), epoch_to_month("listed_seconds")),
        WIDE: (store.wide(), utc_month("listed_time")),
        FEATURES: (store.features(), lit(None).cast("date")),
    }
    return union_all(
        df.groupBy(lit(name).alias("table_name"), month.alias("month")).agg(
            count("*").alias("row_count"),
            count_distinct("job_id").alias("job_count"),
            audits.null_cells(df).alias("null_cells"),
        )
        for name, (df, month) in tables_with_month.items()
    )


def curated_skill_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute each skill's monthly mentions, job count, share of all jobs and mean annual salary.

    Reads the curated store. The export is read only to backfill missing cleaned jobs or mentions.
    """
    output = Output(spark, store_dir, "curated-store")
    store = Curated(spark, output.folder)
    if not (store.has(JOBS) and store.has(MENTIONS)):
        write_store(Export(spark, data_dir), output, [JOBS, MENTIONS])

    jobs = store.jobs_with_pay(["listed_time"]).withColumn(
        "month", utc_month("listed_time")
    )
    mention_counts = count_copies(
        store.mentions().select("job_id", "skill_abr"), "_mentions"
    )
    history = (
        mention_counts.join(jobs, "job_id")
        .groupBy("skill_abr", "month")
        .agg(
            F.sum("_mentions").alias("mention_count"),
            count("*").alias("job_count"),
            count("annual_salary").alias("salaried_jobs"),
            avg("annual_salary").alias("mean_salary"),
        )
    )
    # One row per month, so this is always small enough to broadcast.
    monthly_totals = broadcast(count_copies(jobs.select("month"), "_listed"))
    share = (col("job_count") / col("_listed")).alias("demand_share")
    return history.join(monthly_totals, "month").select(
        "skill_abr",
        "month",
        "mention_count",
        "job_count",
        share,
        "salaried_jobs",
        "mean_salary",
    )
