"""Test bucketed tables, bulk loads and reruns."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, md5, when

from jobtide.operators import salaries
from jobtide.operators.cleaning import clean_table
from jobtide.plans import warehousing
from jobtide.plans.warehousing_sql import SALARIES_BULK_APPEND_SQL, WAREHOUSE_LOAD_SQL
from jobtide.schemas import TABLES
from jobtide.sources import csv_files
from jobtide.sources.buckets import MAX_BUCKETS, bucket_count
from jobtide.sources.export import Export
from jobtide.sources.warehouse import Warehouse
from tests import made_up
from tests.compare import assert_matches_sql, rows
from tests.made_up import make_feed_record
from tests.plans import get_physical_plan


def test_reload_overwrites_tables_and_preserves_source_values(
    spark, odd_dir, tiny_dir, tmp_path
):
    warehousing.warehouse_load(spark, tiny_dir, tmp_path, database="reloaded")
    report_df = warehousing.warehouse_load(
        spark, odd_dir, tmp_path, database="reloaded"
    )
    assert_matches_sql(report_df, odd_dir, WAREHOUSE_LOAD_SQL)
    for name in ("postings", "companies"):
        assert rows(spark.table(f"reloaded.{name}")) == rows(
            clean_table(Export(spark, odd_dir), name)
        )
    for part in (tmp_path / "warehouse" / "employee_counts").glob("part-*"):
        timestamps = pq.read_table(part)["time_recorded"].to_pylist()
        assert timestamps == sorted(timestamps)


def test_rejected_records_include_source_file(spark, tmp_path):
    # Intentionally malformed records.
    (tmp_path / "links.csv").write_text("1,SQL\nx,SQL\n2,SQL,extra\n")
    warehouse = Warehouse(spark, f"{tmp_path}/it's here", buckets=4)
    warehouse.create("job_skills", TABLES["job_skills"].schema)
    result = warehouse.load_csv("job_skills", f"{tmp_path}/links.csv", records_sent=3)
    assert (result.row_count, result.rejected_rows) == (1, 2)
    assert [row[2] for row in rows(result.rejected)] == ["2,SQL,extra", "x,SQL"]
    assert all(row[1].endswith("links.csv") for row in rows(result.rejected))
    with pytest.raises(RuntimeError, match="of 4 records"):
        warehouse.load_csv("job_skills", f"{tmp_path}/links.csv", records_sent=4)


def test_bulk_append_is_idempotent_for_overlapping_batches(spark, tmp_path):
    salary = (1, 10, 30.0, None, 20.0, "HOURLY", "USD", None)
    input_dir = made_up.write_tables(
        tmp_path / "in",
        salaries=[salary, salary],
        feed_records=[make_feed_record(1, "salaries", salary)],
    )
    assert (
        warehousing.salaries_bulk_append(spark, input_dir, tmp_path / "out").count()
        == 3
    )
    next_batch = [
        make_feed_record(1, "salaries", salary),
        make_feed_record(2, "salaries", salary),
        make_feed_record(3, "salaries", "?"),
    ]
    made_up.append_file(input_dir, "feed_records", next_batch)
    for _ in range(2):
        stored_df = warehousing.salaries_bulk_append(spark, input_dir, tmp_path / "out")
        assert_matches_sql(stored_df, input_dir, SALARIES_BULK_APPEND_SQL)
    assert (
        spark.read.parquet(f"{tmp_path}/out/rejected_salaries").first().record_id == 3
    )


def test_table_preserves_bucketing_in_another_catalog(spark, data_dir, tmp_path):
    job_skills_df = Export(spark, data_dir)["job_skills"]
    Warehouse(spark, str(tmp_path), buckets=4, database="first_session").store(
        "job_skills", job_skills_df
    )
    reopened = Warehouse(spark, str(tmp_path), buckets=16, database="second_session")
    reopened.create("job_skills", job_skills_df.schema)
    for (job_id,) in job_skills_df.select("job_id").distinct().take(5):
        predicate = f"job_id = {job_id}"
        counts_df = (
            reopened.read("job_skills").where(predicate).groupBy("job_id").count()
        )
        assert rows(counts_df) == [(job_id, job_skills_df.where(predicate).count())]


def test_rejects_existing_database_with_different_location(spark, tmp_path):
    Warehouse(spark, f"{tmp_path}/first", buckets=4, database="taken")
    with pytest.raises(ValueError, match="already exists"):
        Warehouse(spark, f"{tmp_path}/second", buckets=4, database="taken")


def test_bucketed_tables_join_without_a_shuffle(
    spark, data_dir, tmp_path, no_broadcast
):
    export = Export(spark, data_dir)
    warehouse = Warehouse(spark, str(tmp_path), buckets=4)
    bucketed_dfs = [
        warehouse.store(name, export[name]) for name in ("postings", "salaries")
    ]
    plan = get_physical_plan(salaries.compute_company_pay_ranges(*bucketed_dfs))
    assert plan.count("Exchange ") == 1
    assert "Exchange hashpartitioning(company_name" in plan


def test_only_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "300k")
    job_id = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("job_id")
    skill_code = md5(col("id").cast("string")).alias("skill_abr")
    job_skills_df = spark.range(48_000, numPartitions=8).select(job_id, skill_code)
    Warehouse(spark, str(tmp_path), buckets=8).store("job_skills", job_skills_df)
    part_files = (tmp_path / "job_skills").glob("part-*")
    *other_counts, skewed_count = sorted(
        Counter(part.name.split("_")[-1] for part in part_files).values()
    )
    assert other_counts == [1] * 7 and skewed_count > 1


def test_bucket_count_scales_with_data_size():
    assert [bucket_count(size) for size in (0, 2**32 + 1, 2**60)] == [
        8,
        64,
        MAX_BUCKETS,
    ]


def test_lookups_work_without_original_export_or_catalog(spark, odd_dir, tmp_path):
    initial_df = warehousing.warehouse_lookups(
        spark, odd_dir, tmp_path, database="loaded"
    )
    reopened_df = warehousing.warehouse_lookups(
        spark, "no such export", tmp_path, database="reopened"
    )
    assert rows(initial_df) == rows(reopened_df) != []
    no_match_filters = {"threshold": 1e12, "speciality": "?", "company_name": "?"}
    assert not rows(
        warehousing.warehouse_lookups(spark, odd_dir, tmp_path, **no_match_filters)
    )


def test_load_measures_row_width_only_for_free_text_tables(
    spark, odd_dir, empty_dir, monkeypatch
):
    measured_dfs = []
    measure_width = csv_files._measured_width
    monkeypatch.setattr(
        csv_files,
        "_measured_width",
        lambda df: measured_dfs.append(df) or measure_width(df),
    )
    for input_dir in (odd_dir, empty_dir):
        measured_dfs.clear()
        assert_matches_sql(
            warehousing.warehouse_load(spark, input_dir), input_dir, WAREHOUSE_LOAD_SQL
        )
        assert ["description" in df.columns for df in measured_dfs] == [True, True]


def test_load_deduplicates_long_labels_and_limits_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 2**16)
    # Synthetic test data.
    labels = [(company_id, 'Rolls,\n"fresh" ' * 300) for company_id in range(100)]
    labels += [(1, None), (1, ""), (None, "Rolls")]
    input_dir = made_up.write_tables(tmp_path / "in", company_industries=labels * 2)
    report_df = warehousing.warehouse_load(
        spark, input_dir, tmp_path / "out", "labels", plain_files=True
    )
    assert_matches_sql(report_df, input_dir, WAREHOUSE_LOAD_SQL)
    assert Counter(rows(spark.table("labels.company_industries"))) == Counter(labels)
    part_files = tmp_path.glob("out/cleaned/company_industries/part-*")
    assert max(part.stat().st_size for part in part_files) < 1.25 * 2**16
