"""Run a corpus query over a folder of tables: ``python -m quayside.llm QUERY TABLES OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quayside.llm import queries
from quayside.plans.catalog import get_module_queries
from quayside.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and write its result to a new directory as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m quayside.llm", description="Report on every row of a corpus."
    )
    subparsers = parser.add_subparsers(dest="name", metavar="QUERY", required=True)
    for name, query in get_module_queries(queries).items():
        subparser = subparsers.add_parser(name, help=query.__doc__.replace("%", "%%"))
        subparser.add_argument(
            "tables",
            help="folder with the tables that the query reads, each as <name>.parquet",
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(
        spark or build_session(f"quayside {options.name}"), options.tables
    ).write.parquet(options.output)


if __name__ == "__main__":
    main()
