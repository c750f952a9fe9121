"""Persist an audit record and log lines for every run, whether it succeeds or fails."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.jobs.together import run_concurrently
from skyledger.operators.problems import format_problem_message
from skyledger.schemas import REQUEST_KEY
from skyledger.settings import Run
from skyledger.sources.service import DEFERRED
from skyledger.storage import layout
from skyledger.storage.scratch import materialize
from skyledger.storage.table import LoadError, literal_row
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# Per-location log lines are hashed into this many buckets so they can be numbered in parallel.
# Line numbers are interleaved across buckets.
_LINE_SERIES = 1_024
_MAX_LINE_NO = 2**31 - 1


@dataclass
class RunReport:
    """The outcome and metrics of a run. Metrics for steps it did not reach keep their defaults."""

    run: Run
    error: str | None = None
    seconds: float = 0.0
    locations: int = 0
    failed_locations: int = 0
    deferred_locations: int = 0
    rows_expected: int | None = None
    rows_sent: int = 0
    rows_stored: int = 0
    null_counts: dict[str, int] = field(default_factory=dict)
    preview: list[dict] = field(default_factory=list)
    problems: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the run's load was committed, even if some locations failed."""
        return self.error is None

    def raise_on_failure(self) -> None:
        """Raise ``LoadError`` unless the run succeeded."""
        if self.error is not None:
            raise LoadError(self.error)


def record_problems(
    problems: DataFrame, warehouse: Warehouse, report: RunReport
) -> None:
    """Store the failed locations from ``list_problems`` and log the count for each reason."""
    problems = report.problems = materialize(problems, "problems")
    problem_counts = problems.groupBy("level", "reason", "variable_name").count()
    for level, reason, variable, count in problem_counts.collect():
        label = f"{reason} {variable}" if variable else reason
        log.log(logging.getLevelNamesMapping()[level], "%s: %d locations", label, count)
        report.failed_locations += 0 if variable else count
        report.deferred_locations += count if reason == DEFERRED else 0
    if report.failed_locations:
        failed = problems.filter(F.isnull("variable_name"))
        warehouse.table(layout.FAILED_LOCATIONS).append_missing(
            failed.withColumn("run_id", F.lit(report.run.run_id)),
            [*REQUEST_KEY, "reason"],
        )


def _build_log_lines(
    report: RunReport, started_at: datetime, warehouse: Warehouse
) -> DataFrame:
    """Return log lines for the run's start, each problem, the error (if any) and the run's end."""
    start_time, end_time = (
        f"{timestamp:%F %T}" for timestamp in (started_at, datetime.now(UTC))
    )
    records = [(1, start_time, "INFO", f"run opened: {report.run.job_name}")]
    if not report.succeeded:
        records.append(
            (_MAX_LINE_NO - 1, end_time, "ERROR", " ".join(report.error.split()))
        )
    records.append((_MAX_LINE_NO, end_time, "INFO", _format_closing_message(report)))
    structs = (F.struct(*map(F.lit, record)) for record in records)
    lines = warehouse.spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))
    if report.problems is not None:
        bucket = F.pmod(F.hash("city_name"), F.lit(_LINE_SERIES))
        bucket_window = Window.partitionBy(bucket).orderBy("city_name", "variable_name")
        row_number = F.row_number().over(bucket_window)
        columns = (
            row_number * _LINE_SERIES + bucket,
            F.lit(end_time),
            "level",
            format_problem_message(),
        )
        lines = lines.union(report.problems.select(*columns))
    line = F.concat_ws("  ", "time", "level", F.lit(log.name), "message")
    return lines.toDF("line_no", "time", "level", "message").withColumns(
        {"run_id": F.lit(report.run.run_id), "line": line}
    )


def _format_closing_message(report: RunReport) -> str:
    return f"run closed: {'ok' if report.succeeded else 'failed'}"


def _save_run(report: RunReport, started_at: datetime, warehouse: Warehouse) -> None:
    run_record = literal_row(
        warehouse.spark,
        layout.RUNS.schema,
        run_id=report.run.run_id,
        job_name=report.run.job_name,
        started_at=started_at,
        fetched_at=report.run.fetched_at if report.rows_sent else None,
        run_seconds=report.seconds,
        locations=report.locations,
        failed_locations=report.failed_locations,
        rows_loaded=report.rows_stored,
        succeeded=report.succeeded,
    )
    log_lines = _build_log_lines(report, started_at, warehouse)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(layout.RUNS).append(run_record),
        lambda: warehouse.table(layout.RUN_LOGS).append_missing(
            log_lines, ["run_id", "line_no"]
        ),
    )


@contextmanager
def recorded(run: Run, warehouse: Warehouse) -> Iterator[RunReport]:
    """Yield a ``RunReport`` and persist it on exit. Exceptions are recorded and re-raised."""
    log.info("run opened: %s", run)
    report = RunReport(run)
    started_at = datetime.now(UTC)
    timer_start = time.monotonic()
    try:
        yield report
    except BaseException as error:
        report.error = str(error) or type(error).__name__
        raise
    finally:
        report.seconds = time.monotonic() - timer_start
        log.info("%d rows sent, %d rows stored", report.rows_sent, report.rows_stored)
        if report.rows_expected not in (None, report.rows_stored):
            log.warning(
                "complete answers would have given %d rows", report.rows_expected
            )
        if not report.succeeded:
            log.error("%s", report.error)
        log.info("%s", _format_closing_message(report))
        _save_run(report, started_at, warehouse)


def find_resumable_run_id(job_name: str, warehouse: Warehouse) -> int | None:
    """Return the run ID to resume: the job's first deferred run since its last non-deferred run."""
    runs = warehouse.table(layout.RUNS).read().filter(F.col("job_name") == job_name)
    deferrals = (
        warehouse.table(layout.FAILED_LOCATIONS)
        .read()
        .filter(F.col("reason") == DEFERRED)
    )
    last_completed_start = (
        runs.join(deferrals, "run_id", "left_anti").select(F.max("started_at")).scalar()
    )
    deferred_runs = runs.filter(
        F.coalesce(F.col("started_at") > last_completed_start, F.lit(True))
    )
    return deferred_runs.select(F.min_by("run_id", "started_at")).first()[0]
