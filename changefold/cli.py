"""Command-line interface: list queries and jobs, run a query, or run a streaming job from a configuration file."""

from __future__ import annotations

import argparse
import inspect
import json
import signal
import threading
from collections.abc import Sequence
from datetime import timedelta
from pathlib import Path

from changefold.catalog import JOBS, QUERIES, job_from_settings
from changefold.plans.errors import DefinitionError
from changefold.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the subcommand. Spark settings come from ``spark-submit`` or its configuration files."""
    parser = argparse.ArgumentParser(prog="changefold", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show all queries and jobs").set_defaults(
        run=_list_catalog
    )

    query_parser = subparsers.add_parser(
        "query", help="run a query on a folder of tables"
    )
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    query_parser.set_defaults(run=_run_query)

    job_parser = subparsers.add_parser(
        "job", help="run a streaming job over all that has arrived"
    )
    job_parser.add_argument(
        "configuration",
        type=Path,
        help="a JSON file that names the job and gives its settings",
    )
    job_parser.add_argument(
        "--follow",
        action="store_true",
        help="keep running until interrupted or terminated",
    )
    job_parser.add_argument(
        "--interval",
        type=float,
        default=1.0,
        help="seconds between batches when following",
    )
    job_parser.set_defaults(run=_run_job)

    arguments = parser.parse_args(argv)
    try:
        arguments.run(arguments)
    except DefinitionError as error:
        parser.error(str(error))


def _list_catalog(_: argparse.Namespace) -> None:
    for title, entries in (("Queries", QUERIES), ("Jobs", JOBS)):
        print(f"{title}:")
        for name, entry in entries.items():
            print(f"  {name}: {inspect.getdoc(entry).splitlines()[0]}")


def _run_query(arguments: argparse.Namespace) -> None:
    result = QUERIES[arguments.name](build_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)


def _run_job(arguments: argparse.Namespace) -> None:
    job = job_from_settings(
        build_session(), json.loads(arguments.configuration.read_text())
    )
    if not arguments.follow:
        job.catch_up()
        return
    stop_event = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    job.run(stop_event, timedelta(seconds=arguments.interval))
