"""Queries that replay a full input table through a streaming job and return its stored output."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.tables import read_table, replay_table
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import (
    alerts,
    conditions,
    daily_summary,
    fetch_health,
    incidents,
    ingest,
    run_tracking,
)


def stream_ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly table built by validating, flattening and upserting responses as they arrive."""
    warehouse = Warehouse.trial(spark)
    locations = read_table(spark, data_dir, "locations")
    responses = replay_table(spark, data_dir, "api_responses")
    ingest.start(responses, warehouse, locations=locations).awaitTermination()
    return ingest.read(warehouse)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live table of the latest known conditions per city."""
    warehouse = Warehouse.trial(spark)
    readings = replay_table(spark, data_dir, "hourly_history")
    conditions.start(readings, warehouse).awaitTermination()
    return conditions.read(warehouse)


def stream_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily report, updated incrementally as late and revised readings arrive."""
    warehouse = Warehouse.trial(spark)
    readings = replay_table(spark, data_dir, "hourly_history")
    daily_summary.start(readings, warehouse).awaitTermination()
    return daily_summary.read(warehouse)


def stream_severe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert per city-hour that was reported as severe, and whether it was withdrawn."""
    warehouse = Warehouse.trial(spark)
    readings = replay_table(spark, data_dir, "hourly_history")
    alerts.start(readings, warehouse).awaitTermination()
    return alerts.read(warehouse)


def stream_extreme_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's extreme hours, sessionised into incidents as they arrive."""
    warehouse = Warehouse.trial(spark)
    readings = replay_table(spark, data_dir, "hourly_history")
    incidents.start(readings, warehouse).awaitTermination()
    return incidents.read(warehouse)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """API call volume, throttling, errors and latency over sliding windows."""
    warehouse = Warehouse.trial(spark)
    attempts = replay_table(spark, data_dir, "api_responses")
    fetch_health.start(attempts, warehouse).awaitTermination()
    return fetch_health.read(warehouse)


def stream_run_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The start time, end time and status of every run, derived from its log."""
    warehouse = Warehouse.trial(spark)
    logs = replay_table(spark, data_dir, "run_logs")
    run_tracking.start(logs, warehouse).awaitTermination()
    return run_tracking.read(warehouse)
