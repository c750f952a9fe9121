"""List a run's per-location errors and warnings, and convert them to and from log messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.monitoring import parse_log_lines
from skyledger.schemas import BIGINT, INT, STRING, VARIABLES, struct

_PROBLEM_SCHEMA = struct(
    city_name=STRING,
    reason=STRING,
    variable_name=STRING,
    response_id=BIGINT,
    http_status=INT,
)
_LOG_PREFIX = "location problem: "


def list_problems(
    locations: DataFrame,
    responses: DataFrame,
    variables: Sequence[str],
    unattempted_reason: str,
) -> DataFrame:
    """Return one row per location with no hourly data, and one per variable a location is missing.

    ``level`` is WARNING for an empty series or a missing variable, and ERROR otherwise.
    """
    failure_reason = F.when(F.isnull("status"), unattempted_reason).otherwise(
        F.col("reason")
    )
    null_checks = [
        F.when(F.isnull(name), name) for name in VARIABLES if name in variables
    ]
    missing = F.array_compact(F.array(null_checks))
    names = F.when(failure_reason.isNull(), missing).otherwise(
        F.array(F.lit(None).cast(STRING))
    )
    level = F.when(failure_reason != "empty_time", "ERROR").otherwise("WARNING")
    return (
        locations.select("city_name")
        .join(responses, "city_name", "left")
        .select(
            "city_name",
            F.explode(names).alias("variable_name"),
            level.alias("level"),
            F.coalesce(failure_reason, F.lit("absent_variable")).alias("reason"),
            "response_id",
            "http_status",
        )
    )


def format_problem_message() -> Column:
    """Format a problem as a log message. JSON escapes newlines in names, keeping it on one line."""
    return F.concat(F.lit(_LOG_PREFIX), F.to_json(F.struct(*_PROBLEM_SCHEMA.names)))


def parse_logged_problems(logs: DataFrame) -> DataFrame:
    """Parse per-location problems from log lines."""
    details = F.from_json(
        F.substr("message", F.lit(len(_LOG_PREFIX) + 1)), _PROBLEM_SCHEMA
    )
    columns = [
        "city_name",
        "variable_name",
        "level",
        "reason",
        "response_id",
        "http_status",
    ]
    return (
        parse_log_lines(logs)
        .filter(F.col("message").startswith(_LOG_PREFIX))
        .select("level", "message", F.inline(F.array(details)))
        .select(*columns, "message")
    )
