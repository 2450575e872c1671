"""Run any job from the command line: ``python -m wearline JOB DATA_DIR [--output-dir DIR] [options]``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wearline.plans import (
    condition,
    exploration,
    forests,
    ingestion,
    live,
    logged_draws,
    model_quality,
    preparation,
    reliability,
    scoring,
    sequence_models,
)
from wearline.sources.reports import ReportWriter

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(
    ingestion,
    exploration,
    condition,
    preparation,
    reliability,
    forests,
    sequence_models,
    scoring,
    model_quality,
    logged_draws,
    live,
)


def _get_keyword_params(job: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(
    parser: argparse.ArgumentParser, name: str, default: object, annotation: str = ""
) -> None:
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, int | float):
        kwargs = {"type": type(default)}
    elif default is None:
        kwargs = {"type": int if annotation.startswith("int") else str}
    elif not default:
        kwargs = {"nargs": "+"}
    elif isinstance(default[0], int | float | str):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        return
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help="default: %(default)s",
        **kwargs,
    )


def _build_parser(jobs: Jobs) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and one option per keyword-only parameter or dataclass field."""
    parser = argparse.ArgumentParser(
        "wearline", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.split("\n")[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "data_dir", help="folder of Parquet tables or delivered text files"
        )
        subparser.add_argument(
            "--output-dir", help="folder for the reports and for result.parquet"
        )
        for param in _get_keyword_params(job):
            options = (
                asdict(param.default)
                if is_dataclass(param.default)
                else {param.name: param.default}
            )
            for option, default in options.items():
                _add_option(subparser, option, default, param.annotation)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, save its result if an output directory is set, and show the first rows."""
    args = vars(_build_parser(jobs).parse_args(argv))
    job = jobs[args["job"]]
    output_dir = args["output_dir"]
    job_kwargs = {
        param.name: (
            replace(
                param.default, **{field: args[field] for field in asdict(param.default)}
            )
            if is_dataclass(param.default)
            else args.get(param.name, param.default)
        )
        for param in _get_keyword_params(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        job_kwargs["output_dir"] = output_dir

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wearline").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"wearline {args['job']}").getOrCreate()
    result_df = job(spark, args["data_dir"], **job_kwargs)
    if output_dir:
        result_df = ReportWriter(spark, output_dir, args["job"]).table(
            "result", result_df
        )
    result_df.show()
