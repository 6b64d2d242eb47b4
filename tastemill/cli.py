"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tastemill import plans, streaming
from tastemill.session import build_session, local_settings

Job = Callable[..., DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    return {
        name: getattr(package, name)
        for package in (plans, streaming)
        for name in package.__all__
    }


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tastemill", description="Run a job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in (jobs or all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, source_param, *option_params = inspect.signature(job).parameters.values()
        subparser.add_argument("source", metavar=source_param.name.upper())
        for param in option_params:
            _add_job_argument(subparser, param)
        subparser.add_argument(
            "--result",
            metavar="DIR",
            help="write the result here as Parquet instead of showing it",
        )
        subparser.add_argument(
            "--local",
            action="store_true",
            help="run on this machine, with settings to suit",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Parse the arguments and run the selected job. ``jobs`` defaults to the recommendation jobs."""
    jobs = jobs or all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, source, result_dir, is_local = (
        args.pop(key) for key in ("job", "source", "result", "local")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    spark = build_session(
        f"tastemill {job_name}", local_settings() if is_local else None
    )
    result_df = jobs[job_name](spark, source, **args)
    if result_dir is None:
        result_df.show(truncate=100)
    else:
        result_df.write.parquet(result_dir)


def _add_job_argument(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    is_list = typing.get_origin(param.annotation) is Sequence
    arg_type = typing.get_args(param.annotation)[0] if is_list else param.annotation
    parser.add_argument(
        f"--{param.name.replace('_', '-')}",
        type=arg_type if arg_type in (int, float) else str,
        nargs="+" if is_list else None,
        default=param.default,
        help=None if param.default is None else "default: %(default)s",
    )
