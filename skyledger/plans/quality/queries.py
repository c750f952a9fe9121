"""Checks for missing data, invalid values and drift in API responses and stored readings."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import audits, baselines, drift, gaps, revisions
from skyledger.operators.readings import (
    current_readings,
    enrich,
    filter_latest_dates,
    newest_deliveries,
)
from skyledger.plans.inputs import Inputs
from skyledger.schemas import HOUR_KEY


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of the enriched table."""
    # The deviation is null exactly when the temperature is, so skip the shuffle for daily means.
    return audits.audit_nulls(
        enrich(Inputs(spark, data_dir).current_readings(), day=HOUR_KEY)
    )


def required_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of each of the seven required columns in the incoming hourly records."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_required_columns(
        inputs.rated_responses(), inputs.table("locations")
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report out-of-range stored values and affected cities for each rule."""
    inputs = Inputs(spark, data_dir)
    return audits.audit_ranges(inputs.table("hourly_history"), inputs.rules())


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each location's row count in the daily snapshot against the expected 168 hours."""
    inputs = Inputs(spark, data_dir)
    return audits.reconcile_locations(
        inputs.table("locations"), inputs.snapshot_hours()
    )


def snapshot_replacement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the next snapshot against the latest week to find added, removed and changed hours."""
    inputs = Inputs(spark, data_dir)
    existing_df = current_readings(
        filter_latest_dates(inputs.table("hourly_history"), 7)
    )
    return audits.diff_snapshots(
        existing_df, newest_deliveries(inputs.snapshot_hours())
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when the API dropped a variable, added an unknown one or changed a unit."""
    return drift.find_schema_drift(Inputs(spark, data_dir).rated_responses())


def coercion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each variable's nulls by cause: missing from source, null at source or failed cast."""
    inputs = Inputs(spark, data_dir)
    return drift.count_nulls_by_cause(
        inputs.rated_responses(), inputs.table("locations")
    )


def revision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each variable changes between a reading's first and last fetch."""
    return revisions.audit_revisions(Inputs(spark, data_dir).table("hourly_history"))


def missing_hour_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each city's hourly time series."""
    return gaps.find_gaps(Inputs(spark, data_dir).table("hourly_history"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate temperature, humidity and pressure across gaps of up to six hours."""
    return gaps.interpolate_gaps(
        Inputs(spark, data_dir).plausible_readings(*gaps.INTERPOLATION_VARIABLES)
    )


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperature, wind or pressure values that stay constant for six hours or more."""
    readings = Inputs(spark, data_dir).current_readings(*gaps.STUCK_CHECK_VARIABLES)
    return gaps.find_stuck_values(readings)


def robust_city_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature, gust and pressure baselines per city after removing all outliers."""
    readings = Inputs(spark, data_dir).current_readings(*baselines.BASELINE_VARIABLES)
    return baselines.clip_outliers(readings)
