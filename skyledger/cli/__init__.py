"""CLI for running jobs and streams against a warehouse, or a named query on a data directory."""

import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skyledger.cli.arguments import build_parser
from skyledger.session import build_session
from skyledger.storage.table import LoadError

log = logging.getLogger(__name__)


def _configure_logging() -> None:
    """Log in UTC with fields separated by two spaces, the format the log queries parse."""
    formatter = logging.Formatter(
        "{asctime}  {levelname}  {name}  {message}", "%F %T", "{"
    )
    formatter.converter = time.gmtime
    handler = logging.StreamHandler()
    handler.setFormatter(formatter)
    logging.basicConfig(handlers=[handler])
    logging.getLogger("skyledger").setLevel(logging.INFO)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if a load was rejected or a check failed."""
    options = build_parser().parse_args(argv)
    _configure_logging()
    try:
        return (
            options.command(SparkSession.getActiveSession() or build_session(), options)
            or 0
        )
    except LoadError as error:
        log.error("%s", error)
        return 1
