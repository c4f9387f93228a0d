"""Tests for the command-line interface."""

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException

from jobtide import cli
from jobtide.plans import lookups
from tests.compare import rows


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args([str(arg) for arg in args]))


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for args in [["--help"], *[[name, "--help"] for name in cli.jobs()]]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(args)
    assert "Land each feed record exactly once" in capsys.readouterr().out


def test_option_types_are_inferred_from_defaults():
    parse = cli.build_parser().parse_args
    assert parse(["trending_skills", "in", "--as-of", "2024-01-31"]).as_of == datetime(
        2024, 1, 31
    )
    assert parse(["similar_jobs_exact", "in", "--wanted", "Baking", "SQL"]).wanted == [
        "Baking",
        "SQL",
    ]
    assert parse(["warehouse_load", "in", "--drop-first"]).drop_first is True


def test_saves_result_without_overwriting_existing_files(spark, tiny_dir, tmp_path):
    args = [
        "high_salary_jobs",
        tiny_dir,
        "--threshold",
        "150000",
        "--save",
        tmp_path / "out",
    ]
    run(spark, *args)
    expected_df = lookups.high_salary_jobs(spark, tiny_dir, 150_000)
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == rows(expected_df)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        run(spark, *args, "--format", "csv")
