"""Scalability tests: task sizes stay bounded and shuffle and I/O volume stay low as tables grow."""

import gzip
import re
from itertools import combinations, cycle

import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat, spark_partition_id, when

from jobtide import workspace
from jobtide.models.forest import SalaryForest
from jobtide.operators import audits, cleaning, merging, neighbours
from jobtide.plans import curation, prediction, preparation, quality, warehousing
from jobtide.plans.curation_sql import CURATED_STORE_BUILD_SQL
from jobtide.plans.preparation_sql import CLEAN_POSTINGS_SQL, WIDE_POSTINGS_BUILD_SQL
from jobtide.plans.quality_sql import DESCRIBE_WIDE_COLUMNS_SQL, TABLE_KEY_AUDIT_SQL
from jobtide.plans.warehousing_sql import WAREHOUSE_LOAD_SQL, WAREHOUSE_LOOKUPS_SQL
from jobtide.sources import csv_files
from jobtide.sources.export import Export
from tests import made_up
from tests.compare import assert_matches_sql, rows
from tests.plans import get_physical_plan, measure_shuffle_bytes


def get_partition_sizes(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


@pytest.fixture
def training_shares(monkeypatch):
    """Stub out random forest training and record the row count of each input partition."""
    partition_sizes = []
    monkeypatch.setattr(
        RandomForestRegressor,
        "fit",
        lambda _, df: partition_sizes.extend(get_partition_sizes(df)),
    )
    return partition_sizes


def test_forest_with_more_trees_trains_on_smaller_partitions(spark, training_shares):
    numeric_cols = dict.fromkeys(
        [merging.LABEL, *merging.COUNT_FEATURES], col("id") * 1.0
    )
    categorical_cols = dict.fromkeys(merging.CATEGORY_FEATURES, lit("any"))
    SalaryForest.fit(
        spark.range(20_000).withColumns(numeric_cols | categorical_cols), trees=10_000
    )
    assert sum(training_shares) == 20_000
    assert max(training_shares) * 10_000 * 4 <= 2**26


def test_neighbour_search_ranks_only_close_id_pairs_in_bounded_partitions(
    spark, monkeypatch
):
    skill_sets = [
        (job_id, list(skills))
        for job_id, skills in enumerate(combinations("ABCDEFGHIJ", 3))
    ]
    jobs_df = made_up.create_df(
        spark, skill_sets, "job_id bigint, skills array<string>"
    )
    candidates_by_key = {}
    original_top_rows = neighbours.top_rows_per_group

    def spy_top_rows(candidates_df, by, *args, **kwargs):
        candidates_by_key[by[0]] = candidates_df
        return original_top_rows(candidates_df, by, *args, **kwargs)

    monkeypatch.setattr(neighbours, "top_rows_per_group", spy_top_rows)
    monkeypatch.setattr(neighbours, "PAIRS_PER_TASK", 300, raising=False)
    neighbours_df = neighbours.find_all_nearest_neighbours(jobs_df)
    assert rows(neighbours_df.groupBy("distance").count()) == [
        (0.5, 5 * len(skill_sets))
    ]
    pairs_df = candidates_by_key["set_id"]
    assert pairs_df.columns == ["set_id", "partner_id", "distance"]
    assert pairs_df.agg(F.max("distance")).first()[0] == 0.5
    assert max(get_partition_sizes(pairs_df)) <= 300


def test_forest_receives_all_training_rows_in_bounded_partitions(
    spark, tiny_dir, training_shares, monkeypatch
):
    monkeypatch.setattr(workspace, "MAX_BYTES_PER_TASK", 2**16, raising=False)
    predictions_df = prediction.salary_forest(spark, tiny_dir)
    assert sum(training_shares) == predictions_df.where("split = 'train'").count()
    assert max(training_shares) * 100 * 4 <= 2**16


def test_cleaning_shuffles_only_jobs_with_multiple_versions(
    spark, data_dir, no_broadcast, monkeypatch
):
    input_counts = []
    original_greatest_per_key = cleaning.greatest_per_key

    def spy_greatest_per_key(versions_df, *args):
        input_counts.append(versions_df.count())
        return original_greatest_per_key(versions_df, *args)

    monkeypatch.setattr(cleaning, "greatest_per_key", spy_greatest_per_key)
    postings_df = Export(spark, data_dir)["postings"]
    assert_matches_sql(
        cleaning.clean_postings(postings_df), data_dir, CLEAN_POSTINGS_SQL
    )
    assert 0 < sum(input_counts) < postings_df.count() / 5


def test_curated_store_matches_reference_sql_without_broadcast(
    spark, odd_dir, empty_dir, no_broadcast
):
    for input_dir in (odd_dir, empty_dir):
        inventory_df = curation.curated_store_build(spark, input_dir)
        assert_matches_sql(inventory_df, input_dir, CURATED_STORE_BUILD_SQL)


@pytest.mark.parametrize("partitions", [1, 64])
def test_key_audit_partition_count_scales_with_row_count(
    spark, odd_dir, no_broadcast, configure, monkeypatch, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    monkeypatch.setattr(audits, "AUDITED_ROWS_PER_TASK", 50, raising=False)
    audit_df = quality.table_key_audit(spark, odd_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(.*key_0.*, (\d+)\)", get_physical_plan(audit_df)
    )
    row_count = sum(df.count() for df in Export(spark, odd_dir).values())
    assert max(map(int, partition_counts)) >= row_count / 50
    assert_matches_sql(audit_df, odd_dir, TABLE_KEY_AUDIT_SQL)


@pytest.fixture(scope="module")
def wide_csv(spark, tmp_path_factory):
    """Write 80,000 rows with 30 string columns from one task. Only the last `code` is non-numeric."""
    code = when(col("id") < 79_999, col("id").cast("string")).otherwise('two\n"lines"')
    text_cols = [lit("").alias(f"text_{index}") for index in range(29)]
    csv_dir = f"{tmp_path_factory.mktemp('wide')}/records.csv"
    df = spark.range(80_000, numPartitions=1).select(
        "id", code.alias("code"), *text_cols
    )
    csv_files.write_csv(df, csv_dir, header=True)
    return csv_dir


def test_schema_is_inferred_from_all_files_of_wide_csv(spark, wide_csv):
    inferred_df = csv_files.read_inferred(spark, wide_csv)
    assert len(inferred_df.inputFiles()) == 3
    assert inferred_df.dtypes[:2] == [("id", "bigint"), ("code", "string")]


def test_wide_csv_from_one_task_is_read_intact_into_multiple_partitions(
    spark, wide_csv
):
    raw_df = csv_files.read_as_text(spark, wide_csv)
    partition_sizes = get_partition_sizes(raw_df)
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) < 40_000
    assert rows(raw_df.where("id = '79999'").select("code")) == [('two\n"lines"',)]


def test_warehouse_load_uses_gzipped_export(spark, odd_dir, tmp_path, configure):
    warehousing.cleaned_files_export(spark, odd_dir, tmp_path / "plain")
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    report_df = warehousing.warehouse_load(spark, odd_dir, tmp_path / "packed")
    assert_matches_sql(report_df, odd_dir, WAREHOUSE_LOAD_SQL)
    uncompressed, compressed = (
        b"".join(
            part.read_bytes() for part in tmp_path.glob(f"{name}/cleaned/*/part-*")
        )
        for name in ("plain", "packed")
    )
    assert len(compressed) < len(uncompressed) / 2
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )


def test_warehouse_lookups_deduplicate_only_postings_with_repeated_job_ids(
    spark, data_dir, no_broadcast, monkeypatch
):
    postings_df = Export(spark, data_dir)["postings"]
    input_counts = []
    original_distinct = type(postings_df).distinct

    def spy_distinct(df):
        if "skills_desc" in df.columns:
            input_counts.append(df.count())
        return original_distinct(df)

    monkeypatch.setattr(type(postings_df), "distinct", spy_distinct)
    lookups_df = warehousing.warehouse_lookups(spark, data_dir)
    assert_matches_sql(lookups_df, data_dir, WAREHOUSE_LOOKUPS_SQL)
    assert 0 < sum(input_counts) < postings_df.count() / 5


def count_text_shuffles(df):
    exchanges = re.findall(r"\) Exchange\nInput .*", get_physical_plan(df, "formatted"))
    return sum("skills_desc" in exchange for exchange in exchanges)


@pytest.mark.parametrize(("offers_of_one_job", "moves"), [(2, 1), (100, 3)])
def test_wide_table_shuffles_text_once_unless_join_key_is_skewed(
    spark, tmp_path, no_broadcast, configure, offers_of_one_job, moves
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    join_keys = [(job_id, 1 if job_id % 2 else job_id) for job_id in range(100)]
    join_keys += [
        (1, 1),
        (1, 2),
        (1, None),
        (None, 1),
        (None, 1),
        (None, 2),
        (None, None),
    ]
    versions = [made_up.posting(3, max_salary=amount) for amount in ("0", "n/a")]
    salaries = [(None, 1.0), (3, 2.5), (3, 2.6), *[(1, 9.0)] * offers_of_one_job]
    input_dir = made_up.write_tables(
        tmp_path,
        postings=[
            made_up.posting(job, company_id=company) for job, company in join_keys
        ]
        + versions,
        salaries=[
            (salary_id, job, pay, *[None] * 5)
            for salary_id, (job, pay) in enumerate(salaries)
        ]
        * 2,
        job_skills=[(1, "A"), (1, "A"), (1, "B"), (2, "unlisted")],
        skills=[("A", "Baking"), ("B", None)],
        benefits=[(1, 0, "Bread"), (4, 1, None)],
        job_industries=[(1, 8), (1, 9), (2, None)],
        industries=[(9, "Food")],
        companies=[(company, "Bakery", *[None] * 8) for company in (1, 1, 2)],
        company_industries=[(1, "Food")],
        company_specialities=[(2, "Rolls"), (2, None)],
        employee_counts=[(1, 10, 1, 100), (1, None, 2, 200)],
    )
    wide_df = merging.wide_postings(Export(spark, input_dir))
    assert count_text_shuffles(wide_df) == moves
    assert_matches_sql(wide_df, input_dir, WIDE_POSTINGS_BUILD_SQL)


def test_describe_shuffles_text_once(spark, data_dir, no_broadcast, configure):
    configure("spark.sql.debug.maxToStringFields", 1000)
    summary_df = quality.describe_wide_columns(spark, data_dir)
    assert count_text_shuffles(summary_df) == 1
    assert_matches_sql(summary_df, data_dir, DESCRIBE_WIDE_COLUMNS_SQL)


def test_export_limits_file_size_for_long_text(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 2**18)
    # Synthetic test data.
    text = 'Bakes "Brötchen",\nthen sells them. ' * 500
    postings = [made_up.posting(job_id, description=text) for job_id in range(100)]
    input_dir = made_up.write_tables(tmp_path / "in", postings=postings)
    report_df = warehousing.cleaned_files_export(spark, input_dir, tmp_path / "out")
    assert report_df.where("table_name = 'postings'").first().rows_written == 100
    file_sizes = [
        part.stat().st_size for part in tmp_path.glob("out/cleaned/postings/part-*")
    ]
    assert max(file_sizes) < 1.25 * 2**18


def test_csv_with_skewed_row_sizes_round_trips_through_small_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "BYTES_PER_FILE", 2**16)
    text = repeat(lit("two\nlines"), when(col("id") < 100, 500).otherwise(1))
    df = spark.range(800, numPartitions=8).select(
        col("id").cast("string"), text.alias("of")
    )
    csv_files.write_csv(df, f"{tmp_path}/records.csv", header=True, like=df)
    assert (
        max(part.stat().st_size for part in tmp_path.glob("records.csv/part-*"))
        < 1.25 * 2**16
    )
    assert rows(csv_files.read_as_text(spark, f"{tmp_path}/records.csv")) == rows(df)


def get_compression_codecs(paths):
    footers = [pq.read_metadata(path) for path in paths]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_warehouse_lookup_tables_use_zstd_compression(spark, odd_dir, tmp_path):
    lookups_df = warehousing.warehouse_lookups(spark, odd_dir, tmp_path)
    assert_matches_sql(lookups_df, odd_dir, WAREHOUSE_LOOKUPS_SQL)
    assert get_compression_codecs(tmp_path.glob("warehouse/*/part-*")) == {"ZSTD"}


def test_wide_table_uses_zstd_compression(spark, odd_dir, tmp_path, no_broadcast):
    wide_df = preparation.wide_postings_build(spark, odd_dir, tmp_path)
    assert_matches_sql(wide_df, odd_dir, WIDE_POSTINGS_BUILD_SQL)
    assert get_compression_codecs(tmp_path.glob("wide_postings/part-*")) == {"ZSTD"}


def test_describe_does_not_shuffle_unused_array_columns(
    spark, tmp_path, no_broadcast, configure
):
    configure("spark.sql.debug.maxToStringFields", 1000)
    input_dir = made_up.write_tables(
        tmp_path,
        postings=[
            made_up.posting(job_id, company_id=job_id)
            for job_id in [1, None, *range(100)]
        ],
        salaries=[(1, 1, 9.5, *[None] * 5), (2, 1, 20.0, *[None] * 5)],
        job_skills=[(1, "A"), (2, "A")],
        skills=[("A", "Baking")],
        benefits=[(1, 0, "Bread")],
        employee_counts=[(1, 10, 1, 100), (1, None, 2, 200)],
    )
    summary_df = quality.describe_wide_columns(spark, input_dir)
    exchanges = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(summary_df, "formatted")
    )
    assert count_text_shuffles(summary_df) == 1
    assert not re.search(r"\b(skill_abr|skills|inferred|benefits)#", "".join(exchanges))
    assert_matches_sql(summary_df, input_dir, DESCRIBE_WIDE_COLUMNS_SQL)


def test_describe_does_not_shuffle_long_text(spark, tmp_path, no_broadcast, configure):
    configure("spark.sql.adaptive.enabled", False)
    # Synthetic test data.
    text = "Bakes bread, then sells it. " * 500
    postings = [
        made_up.posting(job_id, company_id=job_id, description=f"{text}{job_id}")
        for job_id in range(100)
    ]
    input_dir = made_up.write_tables(tmp_path, postings=postings)
    summary_df = quality.describe_wide_columns(spark, input_dir)
    assert 0 < measure_shuffle_bytes(summary_df) < len(postings) * len(text) / 5
    assert_matches_sql(summary_df, input_dir, DESCRIBE_WIDE_COLUMNS_SQL)


@pytest.mark.parametrize("offers_of_one_job", [2, 100])
def test_describe_counts_edge_case_strings_once_per_wide_table_row(
    spark, tmp_path, no_broadcast, offers_of_one_job
):
    # Synthetic test data: job versions that differ in one text column, each included twice.
    texts = [
        None,
        "",
        " ",
        "7",
        " 7.0 ",
        "1.2E5",
        "1e999",
        "NaN",
        "7 loaves",
        "Bakes",
        "🌱",
    ]
    join_keys = [(1, 1), (2, None), (None, 1), (None, None), (3, 2), (4, 1), (5, 99)]
    versions = [
        made_up.posting(job_id, company_id=company_id, **{col_name: text})
        for (job_id, company_id), col_name in zip(
            cycle(join_keys), merging.VERBATIM_COLUMNS
        )
        for text in texts
    ]
    filler_postings = [
        made_up.posting(job_id, company_id=job_id, title="3")
        for job_id in range(10, 1500)
    ]
    salary_job_ids = [None, 3, 3, 3, *[1] * offers_of_one_job]
    input_dir = made_up.write_tables(
        tmp_path,
        postings=versions * 2 + filler_postings,
        salaries=[
            (i, job_id, 9.5 * i, *[None] * 5) for i, job_id in enumerate(salary_job_ids)
        ],
        job_industries=[(1, 8), (1, 9), (1, 9), (2, None)],
        companies=[(company_id, "Bakery", *[None] * 8) for company_id in (1, 1, 2)],
        employee_counts=[(1, 10, 1, 100), (1, None, 2, 200)],
    )
    summary_df = quality.describe_wide_columns(spark, input_dir)
    assert_matches_sql(summary_df, input_dir, DESCRIBE_WIDE_COLUMNS_SQL)
