"""Registry of streaming jobs, keyed by output table name."""

from types import ModuleType
from typing import NamedTuple

from skyledger.streaming import (
    alerts,
    conditions,
    daily_summary,
    fetch_health,
    incidents,
    ingest,
    run_tracking,
)


class StreamSpec(NamedTuple):
    """A streaming job's module and the name of its source table."""

    job: ModuleType
    source: str


STREAMS = {
    ingest.HOURS.name: StreamSpec(ingest, "api_responses"),
    conditions.CONDITIONS.name: StreamSpec(conditions, "hourly_history"),
    daily_summary.SUMMARY.name: StreamSpec(daily_summary, "hourly_history"),
    alerts.ALERTS.name: StreamSpec(alerts, "hourly_history"),
    incidents.INCIDENTS.name: StreamSpec(incidents, "hourly_history"),
    fetch_health.HEALTH.name: StreamSpec(fetch_health, "api_responses"),
    run_tracking.RUNS.name: StreamSpec(run_tracking, "run_logs"),
}
