"""Test lossless parsing and validation of CSV files and feed records."""

import csv
import io
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from jobtide.plans import loading, lookups, preparation, quality, skills
from jobtide.plans.preparation_sql import WIDE_POSTINGS_BUILD_SQL
from jobtide.schemas import FEED_SCHEMA, TABLES
from jobtide.sources import csv_files, feed
from jobtide.sources.export import Export
from jobtide.sources.inline import create_inline_table
from jobtide.workspace import map_concurrently
from tests import made_up
from tests.compare import assert_matches_sql, rows
from tests.made_up import create_df, make_feed_record

special_char_text = st.text(alphabet='ab ,"\\\n\r\t#é🌱', max_size=12)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module")
def odd_csv_dir(spark, odd_dir, tmp_path_factory):
    csv_dir = tmp_path_factory.mktemp("odd-csv")
    export = Export(spark, odd_dir)
    map_concurrently(
        spark,
        lambda name: csv_files.write_csv(export[name], f"{csv_dir}/{name}.csv", True),
        TABLES,
    )
    return str(csv_dir)


@few_examples
@given(
    values=st.lists(
        st.tuples(*[st.none() | special_char_text] * 2), min_size=60, max_size=60
    )
)
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, values):
    df = create_df(spark, values, "a string, b string")
    path = str(tmp_path_factory.mktemp("csv"))
    csv_files.write_csv(df, f"{path}/plain")
    csv_files.write_csv(df, f"{path}/headed", header=True)
    positional_df = csv_files.read_by_position(spark, f"{path}/plain", df.schema)
    assert rows(positional_df.select("a", "b")) == rows(df)
    assert rows(csv_files.read_as_text(spark, f"{path}/headed")) == rows(df)
    assert sorted(read_exported_csv(Path(path, "plain"))) == sorted(
        [a or "", b or ""] for a, b in values
    )


@few_examples
@given(
    bodies=st.lists(st.text(alphabet='ab ,"\\é', min_size=1, max_size=10), min_size=80)
)
def test_split_record_matches_stdlib_csv_reader(spark, bodies):
    bodies_df = create_df(spark, [(body,) for body in bodies], "body string")
    for body, fields in bodies_df.select(
        "body", feed.split_record(col("body"))
    ).collect():
        assert fields == [
            field or None for field in next(csv.reader(io.StringIO(body)))
        ], body


def test_split_record_preserves_long_field_with_quotes_and_newlines(spark):
    fields = ("1", 'a "b",\r\n' * 20_000, " end ")
    record_df = create_df(spark, [(made_up.to_csv_record(fields),)], "body string")
    assert record_df.select(feed.split_record(col("body"))).first()[0] == list(fields)


def test_validate_records_reports_first_rejection_reason(spark):
    # Intentionally malformed records.
    expected = {
        ("Skills", None): ("unknown_table", None),
        ("skills", None): ("empty", None),
        ("skills", ""): ("empty", None),
        ("job_skills", "x,SQL,"): ("field_count", None),
        ("job_skills", '"1,SQL'): ("field_count", None),
        ("employee_counts", "1,2147483648,x,1"): ("bad_number", "employee_count"),
        ("salaries", "1,2,3,NaN,,,,"): ("bad_number", "med_salary"),
        ("salaries", "1.0,, 3e2 ,,,junk,,"): (None, None),
        ("job_skills", '1,"left open'): (None, None),
    }
    feed_df = create_inline_table(
        spark, [make_feed_record(1, *message) for message in expected], FEED_SCHEMA
    )
    validated = feed.validate_records(feed_df).collect()
    assert {
        (row.topic, row.body): (row.reason, row.column_name) for row in validated
    } == expected


def test_from_kafka_converts_messages_to_feed_records(spark):
    metadata_ddl = "topic string, partition int, offset long"
    schema = f"key binary, value binary, {metadata_ddl}, timestamp timestamp"
    messages = [
        (key, "1,é".encode(), "skills", 0, 5, made_up.NOON) for key in (b"42", None)
    ]
    feed_df = feed.from_kafka(create_df(spark, messages, schema))
    assert feed_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in FEED_SCHEMA
    ]
    unkeyed_row, keyed_row = rows(feed_df)
    assert keyed_row == (42, "skills", made_up.NOON.replace(tzinfo=None), "1,é")
    assert unkeyed_row[0] < 0


def test_schema_inference_uses_all_records(spark, tmp_path):
    path = tmp_path / "mixed.csv"
    path.write_text(
        "id,big,pay,day,flag,blank,junk\n"
        "1,9223372036854775808,1.5,2024-01-01,TRUE,,1\n"
        '-2,1, 2 ,2024-01-02T03:04:05Z,false,"",NaN\n'
    )
    inferred_df = csv_files.read_inferred(spark, str(path))
    expected = [
        "bigint",
        "double",
        "double",
        "timestamp",
        "boolean",
        "string",
        "string",
    ]
    assert [data_type for _, data_type in inferred_df.dtypes] == expected
    assert rows(inferred_df)[0] == (
        -2,
        1.0,
        2.0,
        datetime(2024, 1, 2, 3, 4, 5),
        False,
        "",
        "NaN",
    )


def test_wide_table_from_csv_export_matches_reference_sql(spark, odd_dir, odd_csv_dir):
    wide_df = preparation.wide_postings_build(spark, odd_csv_dir)
    assert_matches_sql(wide_df, odd_dir, WIDE_POSTINGS_BUILD_SQL)


def test_csv_profiles_match_source_data(spark, odd_dir, odd_csv_dir):
    predicate = (col("table_name") == "postings") & (
        col("column_name") == "description"
    )
    descriptions = [
        row.description for row in Export(spark, odd_dir)["postings"].collect()
    ]
    non_empty = [text for text in descriptions if text]
    profile = loading.csv_text_profile(spark, odd_csv_dir).where(predicate).first()
    assert profile[2:] == (len(descriptions), len(non_empty), sum(map(len, non_empty)))
    assert loading.csv_column_kinds(spark, odd_csv_dir).where(predicate).first()[
        2:
    ] == (4, "text")


@pytest.fixture
def damaged_dir(tmp_path):
    # Intentionally malformed: a float-formatted ID, an invalid ID, an extra field, missing tables.
    job_skills_csv = "job_id,skill_abr\r\n7.0,SQL\r\nseven,SQL\r\n8,SQL,extra\r\n"
    (tmp_path / "job_skills.csv").write_bytes(job_skills_csv.encode())
    (tmp_path / "skills.csv").write_text('skill_abr,skill_name\nSQL,"Two\nlines"\n')
    return str(tmp_path)


def test_tolerant_load_keeps_malformed_rows_and_reports_missing_inputs(
    spark, damaged_dir
):
    job_skills_df = Export(spark, damaged_dir).with_raw_records("job_skills")
    assert rows(job_skills_df) == [
        (None, "SQL", "seven,SQL"),
        (7, "SQL", None),
        (8, "SQL", "8,SQL,extra"),
    ]
    counts = {
        row[0]: row[1:]
        for row in quality.table_row_counts(spark, damaged_dir).collect()
    }
    assert list(counts) == sorted(TABLES)
    assert counts["job_skills"] == ("loaded", 3, 2)
    assert counts["skills"] == ("loaded", 1, 0)
    assert counts["postings"] == ("missing", 0, 0)


def test_strict_jobs_fail_on_missing_input(spark, damaged_dir):
    with pytest.raises(FileNotFoundError, match="postings"):
        preparation.clean_postings(spark, damaged_dir)


def test_strict_jobs_fail_on_shifted_fields(spark, tmp_path):
    # Intentionally malformed: an extra comma shifts the job ID into a salary column.
    header = ",".join(TABLES["salaries"].schema.names)
    (tmp_path / "salaries.csv").write_text(
        f"{header}\n1,,3900000123,5,,,YEARLY,USD,BASE_SALARY\n"
    )
    with pytest.raises(
        SparkRuntimeException, match="malformed row in salaries: 1,,3900000123"
    ):
        lookups.high_salary_jobs(spark, tmp_path).collect()


def test_crlf_file_preserves_newlines_in_quoted_fields(spark, tmp_path):
    content = b'skill_abr,skill_name\r\nA,"x\r\ny"\r\n"B\n",z\r\nC,\r\n'
    (tmp_path / "skills.csv").write_bytes(content)
    expected = [("A", "x\r\ny"), ("B\n", "z"), ("C", None)]
    assert rows(csv_files.read_as_text(spark, f"{tmp_path}/skills.csv")) == expected
    assert rows(Export(spark, tmp_path)["skills"]) == expected


def test_header_schema_mismatch_raises(spark, tmp_path):
    (tmp_path / "skills.csv").write_text("skill_name,skill_abr\nBaking,BAKE\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        Export(spark, tmp_path)["skills"].collect()


def test_skill_reports_tolerate_malformed_and_missing_inputs(
    spark, damaged_dir, tmp_path
):
    assert (
        skills.skill_reports_export(spark, damaged_dir, tmp_path / "out").count() == 0
    )
    assert read_exported_csv(tmp_path / "out" / "skill_demand") == [
        ["SQL", "Two\nlines", "3", "1"]
    ]


def test_exported_reports_are_sorted_by_count_descending(
    spark, odd_dir, tiny_dir, tmp_path
):
    skills.skill_reports_export(spark, odd_dir, tmp_path)
    report_df = skills.skill_reports_export(spark, tiny_dir, tmp_path)
    for name in ("skill_demand", "skills_by_title"):
        counts = [int(record[2]) for record in read_exported_csv(tmp_path / name)]
        assert counts == sorted(counts, reverse=True)
    assert rows(report_df) == rows(skills.skills_by_title(spark, tiny_dir))


def test_job_refuses_to_overwrite_unmanaged_file(spark, odd_dir, tmp_path):
    (tmp_path / "load_errors").write_text("someone's own file")
    with pytest.raises(FileExistsError, match="load_errors"):
        loading.load_errors(spark, odd_dir, tmp_path)
    assert (tmp_path / "load_errors").read_text() == "someone's own file"


def test_tolerant_load_preserves_raw_text_of_malformed_records(spark, tmp_path):
    bodies = ["1,SQL", "x,SQL", "2", "", None]
    messages = [
        make_feed_record(index, "job_skills", body) for index, body in enumerate(bodies)
    ]
    input_dir = made_up.write_tables(tmp_path / "in", feed_records=messages)
    loading.csv_load_tolerant(spark, input_dir, tmp_path / "out")
    loaded_df = spark.read.parquet(f"{tmp_path}/out/job_skills")
    assert rows(loaded_df) == [(None, "SQL", "x,SQL"), (1, "SQL", None), (2, None, "2")]


def read_exported_csv(csv_dir: Path) -> list[list[str]]:
    text = "".join(
        part.read_bytes().decode() for part in sorted(csv_dir.glob("part-*"))
    )
    return list(csv.reader(io.StringIO(text, newline="")))
