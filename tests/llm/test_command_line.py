"""Tests for running the corpus jobs as CLI subcommands."""

import pytest

from jobtide import cli
from jobtide.llm import jobs
from jobtide.llm.__main__ import build_parser
from jobtide.llm.corpus import read_table
from tests.compare import rows


def run(spark, *args):
    cli.run(spark, build_parser().parse_args([*map(str, args)]))


def test_help_lists_jobs_but_not_helpers(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["--help"])
    help_words = set(capsys.readouterr().out.split())
    assert {
        "pipeline",
        "near_duplicate_components",
        "formatted_conversations",
    } <= help_words
    assert not {"read_table", "quality_model"} & help_words


def test_trained_model_scores_unlabeled_corpus(spark, tiny_dir, tmp_path):
    read_table(spark, tiny_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    model_dir = tmp_path / "model"
    scores_dir = tmp_path / "scores"
    run(spark, "quality_training", tiny_dir, "--model-dir", model_dir)
    run(
        spark,
        "quality_scores",
        tmp_path,
        "--model-dir",
        model_dir,
        "--save",
        scores_dir,
    )
    assert rows(spark.read.parquet(str(scores_dir))) == rows(
        jobs.quality_scores(spark, tiny_dir)
    )
