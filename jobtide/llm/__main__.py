"""Entry point for `python -m jobtide.llm`, with subcommands for corpus jobs and the pipeline."""

import argparse

import corpus_pipeline
from jobtide import cli
from jobtide.llm import jobs


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the corpus subcommands."""
    jobs_by_name = cli.discover_jobs(jobs) | {"pipeline": corpus_pipeline.run}
    return cli.build_jobs_parser(
        jobs_by_name, "jobtide.llm", "Preparing text for language models on Spark."
    )


if __name__ == "__main__":
    cli.run_in_new_session(build_parser().parse_args())
