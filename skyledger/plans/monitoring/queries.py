"""Queries that monitor ingestion for outages, delays and errors."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audits, monitoring, revisions
from skyledger.plans.inputs import DEFAULT_AS_OF, Inputs


def freshness_check(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether each location, and the table as a whole, was loaded in the last 25 hours."""
    inputs = Inputs(spark, data_dir)
    return audits.check_freshness(
        inputs.table("locations"), inputs.table("hourly_history"), as_of
    )


def verify_loaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's reported row count against the stored rows with its timestamp."""
    inputs = Inputs(spark, data_dir)
    return audits.verify_loads(
        inputs.table("ingest_runs"), inputs.table("hourly_history")
    )


def load_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion latency per date, to help determine when a report is final."""
    return revisions.measure_load_delays(
        Inputs(spark, data_dir).table("hourly_history")
    )


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise run durations, row counts and failure rates by day."""
    return monitoring.summarise_runs(Inputs(spark, data_dir).table("ingest_runs"))


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than 25 hours without a successful run of a job, and their causes."""
    return monitoring.find_outages(Inputs(spark, data_dir).table("ingest_runs"))


def log_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per error in the run logs, with its job and stack trace length."""
    inputs = Inputs(spark, data_dir)
    return monitoring.alert_on_errors(
        inputs.table("run_logs"), inputs.table("ingest_runs")
    )
