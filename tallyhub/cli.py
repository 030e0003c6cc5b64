"""Command-line interface: one subcommand per job, with the job's parameters as options."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from tallyhub.jobs import JOBS
from tallyhub.model import NotFoundError
from tallyhub.session import build_session, materialization_scope

# argparse settings by type annotation. Parameters of other types are only available from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
    "datetime": {"type": datetime.fromisoformat},
    "Sequence[str]": {"nargs": "*"},
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhub", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
        for parameter in inspect.signature(job).parameters.values():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(
                parameter.annotation.removesuffix(" | None")
            )
            if kwargs is not None:
                required = parameter.default is parameter.empty
                option = f"--{parameter.name.replace('_', '-')}"
                subparser.add_argument(
                    option, required=required, default=argparse.SUPPRESS, **kwargs
                )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    """Run the job named in the arguments. Return exit code 1 if it raises ``NotFoundError``."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("output")
    n_rows = options.pop("show")
    spark = build_session()
    try:
        with materialization_scope(spark):
            result = job(spark, **options)
            if output_path:
                result.write.parquet(output_path)
            else:
                result.show(n_rows, truncate=False)
    except NotFoundError as error:
        print(f"not found: {error.args[0]}", file=sys.stderr)
        return 1
    return 0
