"""The commands and their options."""

from argparse import ArgumentParser
from collections.abc import Callable
from datetime import UTC, date, datetime

from skyledger.cli import commands
from skyledger.plans.catalog import discover_queries
from skyledger.plans.learning.queries import SAVED_MODELS
from skyledger.schemas import VARIABLES
from skyledger.settings import (
    BACKFILL_DATES,
    DAILY_CALL_QUOTA,
    RequestSettings,
    RetryPolicy,
)
from skyledger.sources.http import Endpoint
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.catalog import STREAMS


def _data(parser: ArgumentParser) -> None:
    parser.add_argument("--data", default=".", help="the folder of input tables")


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="the folder of stored tables"
    )
    parser.add_argument(
        "--namespace", default=Warehouse.namespace, help="their catalog database"
    )


def _variables(parser: ArgumentParser) -> None:
    usual = RequestSettings().variables
    parser.add_argument(
        "--variables", nargs="+", choices=VARIABLES, default=usual, metavar="NAME"
    )


def _request(parser: ArgumentParser) -> None:
    defaults = RequestSettings()
    _variables(parser)
    parser.add_argument("--past-days", type=int, default=defaults.past_days)
    parser.add_argument("--forecast-days", type=int, default=defaults.forecast_days)
    parser.add_argument("--timezone", default=defaults.timezone)


def _calls(parser: ArgumentParser) -> None:
    defaults = RetryPolicy()
    parser.add_argument("--retries", type=int, default=defaults.retries)
    parser.add_argument(
        "--timeout", type=float, default=defaults.timeout_seconds, help="seconds"
    )
    parser.add_argument(
        "--backoff", type=float, default=defaults.backoff_factor, help="seconds"
    )
    parser.add_argument("--parallel-calls", type=int, default=Endpoint.parallel_calls)
    parser.add_argument("--daily-allowance", type=int, default=DAILY_CALL_QUOTA)


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant.astimezone(UTC) if instant.tzinfo else instant.replace(tzinfo=UTC)


def _period(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--first", type=date.fromisoformat, help="the first date to report on"
    )
    parser.add_argument(
        "--last", type=date.fromisoformat, help="the last date to report on"
    )
    parser.add_argument(
        "--as-of", type=_instant, default=datetime.now(UTC), help="by default now"
    )


def _destination(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="a folder for the result, outside the warehouse"
    )
    parser.add_argument(
        "--format", default="parquet", help="a Spark file format or connector"
    )
    parser.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )


def _output(parser: ArgumentParser) -> None:
    _destination(parser)
    parser.add_argument(
        "--rows", type=int, default=20, help="how many to show, if none are saved"
    )
    modes = parser.add_mutually_exclusive_group()
    modes.add_argument(
        "--append", action="store_true", help="add to an existing output"
    )
    modes.add_argument(
        "--replace", action="store_true", help="publish a new version of a table"
    )


def build_parser() -> ArgumentParser:
    """Return a parser whose result holds the function to run as ``command``."""
    parser = ArgumentParser(prog="skyledger")
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        added = choices.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        for add_options in option_groups:
            add_options(added)
        return added

    ingest = add(commands.ingest, _data, _warehouse, _request, _calls, _destination)
    ingest.add_argument(
        "--endpoint", help="the service's URL; without it a recording is replayed"
    )

    check = add(commands.check, _data, _warehouse, _request)
    check.add_argument(
        "--history", action="store_true", help="watch what extend stores"
    )

    extend = add(commands.extend, _data, _warehouse, _request, _calls)
    extend.add_argument("--endpoint", required=True, help="the service's URL")

    fill = add(commands.fill, _data, _warehouse, _request, _calls)
    fill.add_argument("--endpoint", required=True, help="the archive's URL")
    fill.add_argument(
        "--dates", type=int, default=BACKFILL_DATES, help="how far to look back"
    )

    add(commands.transform, _data, _warehouse, _variables).add_argument("folder")
    add(commands.job, _data, _warehouse).add_argument(
        "name", choices=commands.MAINTENANCE_JOBS
    )

    stream = add(commands.stream, _data, _warehouse)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument("folder")
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--interval", help="such as '1 minute'; without it, stop once caught up"
    )

    add(commands.train, _data, _warehouse).add_argument("name", choices=SAVED_MODELS)
    add(commands.query, _data, _period, _output).add_argument(
        "name", choices=discover_queries()
    )
    add(commands.sql, _warehouse, _output).add_argument("statement")
    add(commands.unreferenced, _warehouse)
    return parser
