"""Command-line interface for listing jobs, or running one and showing or saving its result."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from matchmill.jobs import discover_jobs
from matchmill.session import build_session
from matchmill.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from matchmill.sources.warehouse import MissingTablesError, Warehouse


def _get_job_summary(job: Callable[..., DataFrame]) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _parse_optional_str(text: str) -> str | None:
    return text or None


def _parse_json_arg(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        raise argparse.ArgumentTypeError(
            f"expected a number or other JSON value, not {text!r}"
        ) from None


def _add_job_subcommand(
    subparsers: argparse._SubParsersAction, name: str, job: Callable[..., DataFrame]
) -> None:
    """Add a subcommand that exposes the job's keyword arguments as options. Non-string options are parsed as JSON."""
    subparser = subparsers.add_parser(name, description=inspect.getdoc(job))
    subparser.add_argument("data_dir", help="folder that holds the input tables")
    for param in list(inspect.signature(job).parameters.values())[2:]:
        converter = {str: str, str | None: _parse_optional_str}.get(
            param.annotation, _parse_json_arg
        )
        flag = "--" + param.name.replace("_", "-")
        subparser.add_argument(
            flag, type=converter, default=param.default, help="default: %(default).60r"
        )
    subparser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print (default: 20)",
    )
    subparser.add_argument(
        "--save-to",
        metavar="DIR",
        help="also write the result there, under the job's name",
    )
    subparser.add_argument(
        "--save-as",
        choices=list(WRITE_OPTIONS),
        default="parquet",
        help="format for --save-to",
    )


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Run the CLI with the given jobs, defaulting to those found by `discover_jobs`."""
    jobs = jobs or discover_jobs()
    parser = argparse.ArgumentParser(
        prog="matchmill", description="Run a job, or 'list' to see them all."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    subparsers.add_parser("list", description="List the jobs.")
    for name, job in jobs.items():
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))

    name = options.pop("job")
    if name == "list":
        print(
            "\n".join(
                f"{name:<30}{_get_job_summary(job)}" for name, job in jobs.items()
            )
        )
        return
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("matchmill").setLevel(logging.INFO)
    num_rows = options.pop("show")
    output_dir = options.pop("save_to")
    output_format = options.pop("save_as")
    spark = build_session()
    try:
        result = jobs[name](spark, **options)
    except MissingTablesError as error:
        parser.exit(1, f"{error}\n")
    if output_dir:
        warehouse = Warehouse(spark, output_dir)
        warehouse.replace({name: result}, file_format=output_format)
        output_path = warehouse.folder.child(f"{name}.{output_format}")
        result = spark.read.load(
            output_path, output_format, result.schema, **READ_OPTIONS[output_format]
        )
    result.show(num_rows, truncate=40)
