"""Command-line interface; see ``python -m skyledger --help``."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame

from skyledger.jobs import get_all_jobs
from skyledger.session import build_session
from skyledger.sources.database import register_views
from skyledger.streaming.inbox import ingest_inbox_exports


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyledger", description="Load, match and analyse infrared sky sources."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(
        name: str, action: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list)
    add_command("describe", _describe).add_argument("job", type=_job)

    run_parser = add_command("run", _run)
    run_parser.add_argument("job", type=_job)
    run_parser.add_argument(
        "data_dir", help="the folder of input tables or delivered files"
    )
    run_parser.add_argument(
        "options", nargs="*", metavar="OPTION=VALUE", help="such as radius_arcsec=2"
    )

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("data_dir", help="the folder of the tables")
    sql_parser.add_argument("statement")

    gather_parser = add_command("gather", _gather)
    gather_parser.add_argument(
        "inbox_dir", help="the folder in which export files arrive"
    )
    gather_parser.add_argument("data_dir", help="the folder of the line tables")

    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--result",
            metavar="DIR",
            help="write the result to this new folder as Parquet",
        )
    for subparser in (run_parser, sql_parser, gather_parser):
        subparser.add_argument(
            "--master", help="the Spark master; leave it out under spark-submit"
        )
    return parser


def _list(_: argparse.Namespace) -> None:
    """List the jobs."""
    for topic, jobs in groupby(
        get_all_jobs().values(), key=lambda job: job.__module__.split(".")[-2]
    ):
        print(
            topic,
            *(
                f"  {job.__name__:32}{inspect.getdoc(job).splitlines()[0]}"
                for job in jobs
            ),
            sep="\n",
        )


def _describe(arguments: argparse.Namespace) -> None:
    """Show what a job does and which options it takes."""
    options = (
        f"  {name}={default}"
        for name, default in _get_job_options(arguments.job).items()
    )
    print(inspect.getdoc(arguments.job), "", *options, sep="\n")


def _run(arguments: argparse.Namespace) -> None:
    """Run a job."""
    try:
        options = parse_options(arguments.job, arguments.options)
    except ValueError as error:
        raise SystemExit(str(error)) from None
    _write_or_show(
        arguments.job(build_session(arguments.master), arguments.data_dir, **options),
        arguments.result,
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Run a Spark SQL statement over the tables of a folder."""
    spark = build_session(arguments.master)
    register_views(spark, arguments.data_dir)
    _write_or_show(spark.sql(arguments.statement), arguments.result)


def _gather(arguments: argparse.Namespace) -> None:
    """Add newly arrived JSON export files to the line tables that the streams read."""
    ingest_inbox_exports(
        build_session(arguments.master), arguments.inbox_dir, arguments.data_dir
    )


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=40)


def _job(name: str) -> Callable[..., DataFrame]:
    if job := get_all_jobs().get(name):
        return job
    raise argparse.ArgumentTypeError(f"there is no job {name}; see 'skyledger list'")


def parse_options(job: Callable, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``OPTION=VALUE`` strings into keyword arguments for a job.

    Values are Python literals or unquoted strings. The key ``a.b`` sets field ``b`` of dataclass option ``a``.
    """
    valid_options = _get_job_options(job)
    parameters = inspect.signature(job).parameters
    options = {}
    for assignment in assignments:
        key, separator, raw_value = assignment.partition("=")
        if key not in valid_options or not separator:
            raise ValueError(
                f"cannot use '{assignment}'; the options are: {', '.join(valid_options) or 'none'}"
            )
        name, _, field = key.partition(".")
        value = raw_value if key.endswith("_dir") else _parse_literal(raw_value)
        options[name] = (
            dataclasses.replace(
                options.get(name, parameters[name].default), **{field: value}
            )
            if field
            else value
        )
    return options


def _get_job_options(job: Callable) -> dict[str, str]:
    """Return a job's options and their defaults, flattening dataclass fields into dotted keys."""
    options = {}
    for name, default in (inspect.getfullargspec(job).kwonlydefaults or {}).items():
        if dataclasses.is_dataclass(default):
            options |= {
                f"{name}.{field}": repr(value)
                for field, value in dataclasses.asdict(default).items()
            }
        else:
            options[name] = repr(default)
    return options


def _parse_literal(text: str) -> Any:
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text
