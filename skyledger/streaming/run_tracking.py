"""Track runs from their logs to detect those that fail or never finish.

The table has one row per run and log month. Late data never moves a row to another month, so
micro-batches and compaction skip the monthly partitions that have no new log records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import utc_month_start
from skyledger.operators.monitoring import parse_log_lines
from skyledger.schemas import BIGINT, BOOLEAN, DATE, INT, TIMESTAMP, struct
from skyledger.storage.table import TableSpec
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.live_table import LiveTable
from skyledger.streaming.runner import start_foreach_batch

_MARKER_SCHEMA = struct(line_no=INT, logged_at=TIMESTAMP, is_ok=BOOLEAN)
_RUN_MONTH_SCHEMA = struct(
    run_id=BIGINT,
    opening=_MARKER_SCHEMA,
    closing=_MARKER_SCHEMA,
    errors=BIGINT,
    warnings=BIGINT,
    month=DATE,
)
RUNS = LiveTable.last_write_wins(
    TableSpec("live_runs", _RUN_MONTH_SCHEMA, "month"), ["run_id", "month"]
)


def _extract_marker(prefix: str) -> Column:
    is_ok = (F.col("message") == "run closed: ok").alias("is_ok")
    return F.when(
        F.col("message").startswith(prefix), F.struct("line_no", "logged_at", is_ok)
    )


def start(
    logs: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track each run's first opening and last closing record, regardless of arrival order."""
    records = parse_log_lines(logs).filter(F.col("logged_at").isNotNull())
    # Only counted records need deduplication state. Duplicates do not affect a min or max.
    is_error_or_warning = F.col("level").isin("ERROR", "WARNING")
    runs = (
        records.filter(is_error_or_warning)
        .dropDuplicates(["run_id", "line_no"])
        .union(records.filter(~is_error_or_warning))
        .groupBy("run_id", utc_month_start("logged_at").alias("month"))
        .agg(
            F.min(_extract_marker("run opened")).alias("opening"),
            F.max(_extract_marker("run closed")).alias("closing"),
            F.count_if(F.col("level") == "ERROR").alias("errors"),
            F.count_if(F.col("level") == "WARNING").alias("warnings"),
        )
    )
    return start_foreach_batch(runs, warehouse, RUNS.name, RUNS.upsert, interval)


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per run with at least one log record."""
    opened_at = F.min("opening")["logged_at"]
    closing = F.max("closing")
    closed_at = closing["logged_at"]
    state = (
        F.when(closing.isNull(), "unfinished")
        .when(closing["is_ok"], "ok")
        .otherwise("failed")
    )
    return (
        RUNS.read(warehouse)
        .groupBy("run_id")
        .agg(
            opened_at.alias("opened_at"),
            closed_at.alias("closed_at"),
            state.alias("state"),
            (F.unix_seconds(closed_at) - F.unix_seconds(opened_at)).alias(
                "duration_seconds"
            ),
            F.sum("errors").alias("errors"),
            F.sum("warnings").alias("warnings"),
        )
    )
