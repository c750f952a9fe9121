"""Maintenance jobs for stored readings, each starting from a copy of the input history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import backfill, history, incremental, upsert
from skyledger.operators.audits import check_freshness
from skyledger.operators.readings import enrich, with_date
from skyledger.operators.revisions import build_versions
from skyledger.plans.inputs import DEFAULT_AS_OF, Inputs
from skyledger.settings import RetryPolicy, Run
from skyledger.storage import layout
from skyledger.storage.tiers import TieredHistory
from skyledger.storage.warehouse import Warehouse


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the history, keeping the latest reading per city and hour."""
    table = Warehouse.trial(spark).table(layout.HISTORY)
    history.write_compacted(Inputs(spark, data_dir).table("hourly_history"), table)
    return table.read().drop("date")


def derive_hourly_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich current readings with date, hour, heat index, deviation and a severe weather flag."""
    return enrich(Inputs(spark, data_dir).current_readings(by_day=True))


def reading_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the point-in-time version history of each hourly reading."""
    table = Warehouse.trial(spark).table(layout.READING_VERSIONS)
    table.replace(build_versions(Inputs(spark, data_dir).table("hourly_history")))
    return table.read()


def partitioned_history_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history in bounded chunks and return row and file counts per date partition."""
    warehouse = Warehouse.trial(spark)
    history.write_history(Inputs(spark, data_dir).table("hourly_history"), warehouse)
    return history.describe_dates(warehouse.table(layout.HISTORY))


def validated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load with range validation and return the quarantined rows with the rules they violate."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    history.load_validated(inputs.table("hourly_history"), inputs.rules(), warehouse)
    quarantined_df = warehouse.table(layout.QUARANTINED_READINGS).read()
    return quarantined_df.select("city_name", "timestamp", "fetched_at", "broken_rules")


def retain_latest_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all but the latest week and summarise each storage tier by city."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    warehouse.table(layout.HISTORY).replace(with_date(inputs.table("hourly_history")))
    history.archive_old_dates(warehouse)
    return history.describe_tiers(warehouse)


def incremental_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the hourly response rows newer than their city's high-water mark."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    warehouse.table(layout.HISTORY).replace(with_date(inputs.table("hourly_history")))
    responses = inputs.table("api_responses")
    locations = inputs.table("locations")
    return incremental.append_new_hours(responses, locations, warehouse).drop("date")


def monitored_incremental_run(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the scheduled incremental job and return each location's fetch outcome and freshness.

    This run is never resumed, so its quota covers every attempt of every request.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    warehouse.table(layout.HISTORY).replace(with_date(inputs.table("hourly_history")))
    locations = inputs.table("locations")
    run = Run.stamped(as_of, "extend")
    policy = RetryPolicy()
    # The plan has at most one forecast request for each location.
    service = inputs.rehearsed_service(
        warehouse, run, locations.count() * policy.max_attempts
    )
    outcomes = incremental.fetch_new_hours(
        locations, service, warehouse, run, policy=policy
    )
    freshness = check_freshness(locations, TieredHistory(warehouse).read(), as_of)
    return outcomes.join(freshness, "city_name").select(
        *outcomes.columns,
        "last_timestamp",
        "last_fetched_at",
        "is_stale",
        "table_stale"
    )


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses into the enriched table and return its contents."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    table = warehouse.table(layout.ENRICHED_READINGS)
    table.replace(enrich(inputs.current_readings(by_day=True)), arranged=True)
    upsert.upsert_responses(
        inputs.table("api_responses"), inputs.table("locations"), warehouse
    )
    return table.read()


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the responses and return the affected daily summary rows and how each changed."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    upsert.initialize_tables(
        inputs.current_readings(by_day=True), warehouse, arranged=True
    )
    responses = inputs.table("api_responses")
    locations = inputs.table("locations")
    return upsert.upsert_and_refresh_summary(responses, locations, warehouse)


def archive_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived months into the current readings and return the backfilled table."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    table = warehouse.table(layout.HISTORY)
    table.replace(inputs.current_readings(by_day=True), arranged=True)
    archive_responses = inputs.table("archive_responses")
    locations = inputs.table("locations")
    backfill.backfill_months(archive_responses, locations, warehouse)
    return table.read()


def warehouse_maintenance_cycle(
    spark: SparkSession, data_dir: str, passes: int = 2
) -> DataFrame:
    """Repeat load, append, backfill, compaction and archival, then return both storage tiers."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    locations = inputs.table("locations")
    for _ in range(passes):
        history.write_history(inputs.table("hourly_history"), warehouse)
        incremental.append_new_hours(
            inputs.table("api_responses"), locations, warehouse
        )
        backfill.backfill_months(
            inputs.table("archive_responses"), locations, warehouse
        )
        history.compact_history(warehouse)
        history.archive_old_dates(warehouse)
    return history.read_tiers(warehouse)
