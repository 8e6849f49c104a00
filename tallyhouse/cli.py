"""Command-line interface for running a single job, manually or from a scheduler."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from tallyhouse.plans.catalog import all_jobs
from tallyhouse.runtime import build_session

PREVIEW_ROWS = 20

# Option parsers, keyed by the type of the default value. Parameters of other types can only be set from Python.
_ARG_PARSERS = {
    type(None): str,
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Callable
) -> None:
    description = inspect.getdoc(job) or ""
    subparser = subparsers.add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    subparser.add_argument("data_dir", help="the folder that holds the input tables")
    subparser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to this new Parquet folder instead of showing it",
    )
    for param in inspect.signature(job).parameters.values():
        default = (
            datetime.now().replace(microsecond=0)
            if param.name == "as_of"
            else param.default
        )
        is_list = isinstance(default, tuple)
        if arg_type := _ARG_PARSERS.get(type(default[0] if is_list else default)):
            flag = "--" + param.name.replace("_", "-")
            subparser.add_argument(
                flag,
                type=arg_type,
                nargs="+" if is_list else None,
                default=default,
                help="default: %(default)s",
            )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    """Run the named job. Parameters of supported types are exposed as options, and ``--as-of`` defaults to now."""
    jobs = jobs or all_jobs()
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a job over a folder of Parquet tables."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")

    result = job(build_session(), **options)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(PREVIEW_ROWS, truncate=40)
