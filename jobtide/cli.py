"""Command-line interface with one subcommand per job and the job's parameters as options."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from jobtide import plans, streaming
from jobtide.sources import csv_files
from jobtide.streaming.runner import Intake

Job = Callable[..., DataFrame]

COMMON_JOB_PARAMETERS = ["spark", "data_dir"]
SHOW_NUM_ROWS = 20

# Library functions work in any session; these settings do not affect results.
SESSION_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Find a module's public functions with the signature `(spark, data_dir, ...) -> DataFrame`."""
    jobs_by_name = {}
    for name, job in inspect.getmembers(module, inspect.isfunction):
        if job.__module__ == module.__name__ and not name.startswith("_"):
            signature = inspect.signature(job)
            leading_params = list(signature.parameters)[: len(COMMON_JOB_PARAMETERS)]
            if (
                leading_params == COMMON_JOB_PARAMETERS
                and signature.return_annotation is DataFrame
            ):
                jobs_by_name[name] = job
    return jobs_by_name


def jobs() -> dict[str, Job]:
    """Return all jobs in the `plans` and `streaming` packages, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs_by_name |= discover_jobs(import_module(module.name))
    return jobs_by_name


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for the job-market subcommands."""
    return build_jobs_parser(jobs(), "jobtide", "Job-market analytics on Spark.")


def build_jobs_parser(
    jobs_by_name: Mapping[str, Job], prog: str, summary: str
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog=prog, description=summary)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted(jobs_by_name.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(function=job)
        subparser.add_argument("data_dir", help="folder with the input tables")
        for parameter in _get_option_parameters(job):
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job, then save its result or show the first rows."""
    job = args.function
    job_kwargs = {
        parameter.name: (
            Intake(args.files_per_batch, args.every, args.brokers)
            if isinstance(parameter.default, Intake)
            else getattr(args, parameter.name)
        )
        for parameter in _get_option_parameters(job)
    }
    result = job(spark, args.data_dir, **job_kwargs)
    if not args.save:
        result.show(SHOW_NUM_ROWS, truncate=40)
    elif args.format == "csv":
        csv_files.write_csv(result, args.save, header=True)
    else:
        result.write.parquet(args.save)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    run_in_new_session(build_parser().parse_args(argv))


def run_in_new_session(args: argparse.Namespace) -> None:
    """Run the selected job in its own Spark session."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobtide").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"jobtide {args.job}").config(
        map=SESSION_SETTINGS
    )
    with builder.getOrCreate() as spark:
        run(spark, args)


def _get_option_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[
        len(COMMON_JOB_PARAMETERS) :
    ]


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    default = parameter.default
    option_kwargs = {"default": default, "help": "default: %(default)s"}
    match default:
        case Intake():
            parser.add_argument(
                "--files-per-batch", type=int, help="the most in one micro-batch"
            )
            parser.add_argument(
                "--every", help="keep running at this interval, such as '1 minute'"
            )
            parser.add_argument(
                "--brokers", help="read the feed from these Kafka servers"
            )
        case None:
            parser.add_argument(flag)
        case bool():
            parser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **option_kwargs
            )
        case tuple():
            parser.add_argument(flag, nargs="+", type=type(default[0]), **option_kwargs)
        case datetime():
            parser.add_argument(flag, type=datetime.fromisoformat, **option_kwargs)
        case _:
            parser.add_argument(flag, type=type(default), **option_kwargs)
