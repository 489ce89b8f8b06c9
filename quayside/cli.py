"""Command-line interface with one subcommand per job, so that any scheduler can run them.

Each subcommand takes its arguments from the job function's signature and its help text from the docstring.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayside.commands import COMMANDS
from quayside.session import build_session


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` pair."""
    key, value = text.split("=", 1)
    return key, value


_ARGUMENT_PARSERS = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    datetime: datetime.fromisoformat,
    timedelta: seconds,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="quayside", description="Load, publish, search and check data with Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write a result to this new folder as Parquet instead",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job, eval_str=True).parameters.values():
            if parameter.annotation is not SparkSession:
                _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command to completion. Job failures propagate, so the process exits with a non-zero status."""
    options = vars(build_parser().parse_args(argv))
    command, master, conf, num_rows, output_dir = (
        options.pop(name) for name in ("command", "master", "conf", "rows", "save")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)

    spark = spark or build_session(f"quayside {command}", master, dict(conf or []))
    match COMMANDS[command](spark, **options):
        case DataFrame() as result_df if output_dir:
            result_df.write.parquet(output_dir)
        case DataFrame() as result_df:
            result_df.show(num_rows, truncate=False)
        case StreamingQuery() as query:
            query.awaitTermination()
        case report if report is not None:
            print(report)


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.annotation is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif parameter.default is parameter.empty:
        parser.add_argument(
            parameter.name, type=_ARGUMENT_PARSERS[parameter.annotation]
        )
    else:
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS[parameter.annotation],
            default=parameter.default,
            metavar="SECONDS" if parameter.annotation is timedelta else None,
            help="default: %(default)s",
        )
