"""Command-line interface to run the weekly job, or to list and run the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from ticketmill.functions.times import utc_now
from ticketmill.plans.config import load_job_from_file
from ticketmill.plans.weekly import STAGES
from ticketmill.session import build_session

_QUERY_PACKAGES = (
    "plans",
    "sources",
    "operators",
    "quality",
    "reports",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in each package's ``queries`` module, keyed by name."""
    modules = (
        import_module(f"ticketmill.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate so that the process exits with a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketmill").setLevel(logging.INFO)
    options.command(options)


def _run_job(options: argparse.Namespace) -> None:
    job = load_job_from_file(
        build_session(), options.config, options.clock or utc_now()
    )
    job.run(options.stage or STAGES)
    job.table_counts().show(truncate=False)


def _list_queries(_options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:<33}{inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    result_df = discover_queries()[options.name](build_session(), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ticketmill", description="Service-request analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser("run", help="run the weekly job")
    run_parser.add_argument("config", help="the job's TOML file; see conf/weekly.toml")
    run_parser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; may be repeated",
    )
    run_parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the run's time, such as 2026-12-15T00:00 (UTC)",
    )
    run_parser.set_defaults(command=_run_job)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="run one query over a folder of Parquet tables"
    )
    query_parser.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="a name that the list command shows",
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; otherwise its first rows are shown",
    )
    query_parser.set_defaults(command=_run_query)
    return parser
