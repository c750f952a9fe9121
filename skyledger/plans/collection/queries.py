"""Ingestion queries, from locations to typed hourly rows, using recorded API responses."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs import fetch, rebuild, snapshot
from skyledger.operators import audits, problems, requests, responses
from skyledger.plans.inputs import DEFAULT_AS_OF, Inputs
from skyledger.schemas import DAY_KEY, REQUEST_KEY
from skyledger.settings import RequestSettings, Run
from skyledger.sources.raw_files import save_raw_files
from skyledger.storage import layout
from skyledger.storage.outside import ExternalTable
from skyledger.storage.scratch import scratch_path
from skyledger.storage.warehouse import Warehouse

# Variables required by the derived fields and the extreme hours report.
CORE_VARIABLES = (
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "wind_gusts_10m",
    "weather_code",
)


def request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request that the daily job sends for each location."""
    return requests.plan_requests(Inputs(spark, data_dir).table("locations"))


def incremental_request_plan(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Plan forecast and archive requests for the days after each location's high-water mark."""
    inputs = Inputs(spark, data_dir)
    high_water_marks = requests.get_high_water_marks(inputs.history())
    locations = inputs.table("locations").join(high_water_marks, "city_name", "left")
    return requests.plan_catch_up(locations, as_of.date())


def backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan archive requests to backfill the last 90 days, scheduled within the daily quota."""
    inputs = Inputs(spark, data_dir)
    return requests.plan_backfill(
        inputs.table("locations"), inputs.table("hourly_history")
    )


def fetch_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay recorded requests with retries, save bodies and failures, and return the outcomes."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    recorded_requests = inputs.table("api_responses").select(REQUEST_KEY).distinct()
    fetch.fetch_requests(recorded_requests, inputs.service(), warehouse)
    return fetch.get_request_outcomes(warehouse)


def live_service_fetch(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return each location's fetch outcome, subject to timeouts, retries and the daily quota."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    run = Run.stamped(as_of)
    planned_requests = requests.plan_requests(inputs.table("locations"))
    fetch.fetch_requests(
        planned_requests, inputs.rehearsed_service(warehouse, run), warehouse
    )
    return fetch.get_run_progress(planned_requests, run, warehouse)


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and hourly record count of each response."""
    statuses = responses.list_statuses(Inputs(spark, data_dir).table("api_responses"))
    return statuses.select("response_id", "run_id", "city_name", "status", "records")


def fetch_tally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requested, fetched and failed locations and the resulting rows per run."""
    statuses = responses.list_statuses(Inputs(spark, data_dir).table("api_responses"))
    return requests.count_fetch_outcomes(requests.get_final_attempts(statuses))


def location_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's success rate and latest request outcome."""
    inputs = Inputs(spark, data_dir)
    outcomes = requests.get_final_attempts(
        responses.list_statuses(inputs.table("api_responses"))
    )
    return requests.compute_location_reliability(inputs.table("locations"), outcomes)


def call_allowance_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily API quota usage and the number of calls made outside the retry policy."""
    return requests.summarise_quota_usage(
        Inputs(spark, data_dir).table("api_responses")
    )


def batch_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily job and summarise the responses, rows and time range it would load."""
    inputs = Inputs(spark, data_dir)
    return audits.summarize_batch(
        snapshot.fetch_locations(inputs.table("locations"), inputs.service())
    )


def flatten_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the parallel arrays of each valid response into typed rows with location columns."""
    inputs = Inputs(spark, data_dir)
    screened = responses.screen_responses(
        inputs.table("api_responses"), inputs.table("locations")
    )
    return responses.flatten_accepted_responses(screened)


def ingest_hourly_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly snapshot the daily job publishes from each location's latest request."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    snapshot.ingest_snapshot(
        inputs.table("locations"), inputs.service(), warehouse, inputs.replayed_run()
    ).raise_on_failure()
    return warehouse.table(layout.SNAPSHOT).read()


def ingest_problem_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed locations and missing variables the daily job logs, even if it fails."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    snapshot.ingest_snapshot(
        inputs.table("locations"), inputs.service(), warehouse, inputs.replayed_run()
    )
    return problems.parse_logged_problems(warehouse.table(layout.RUN_LOGS).read())


def external_store_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all variables into CSV and ORC sinks, overwrite with the core five, and return both."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    sinks = {
        fmt: ExternalTable(spark, scratch_path(spark, fmt), layout.SNAPSHOT, fmt)
        for fmt in ("csv", "orc")
    }
    args = (
        inputs.table("locations"),
        inputs.service(),
        warehouse,
        inputs.replayed_run(),
    )
    for settings in (RequestSettings(), RequestSettings(CORE_VARIABLES)):
        snapshot.ingest_snapshot(
            *args, settings, destinations=[*sinks.values()]
        ).raise_on_failure()
    sink_dfs = [
        sinks[fmt].read().select(F.lit(fmt).alias("format"), "*") for fmt in sinks
    ]
    return reduce(DataFrame.union, sink_dfs)


def raw_to_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline (ingest, publish, write both reports) and return the daily report."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    snapshot.ingest_and_report(
        inputs.table("locations"), inputs.service(), warehouse, inputs.replayed_run()
    ).raise_on_failure()
    return warehouse.table(layout.SNAPSHOT_DAYS).read().orderBy(DAY_KEY)


def rebuild_from_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the responses as JSON Lines and rebuild the enriched table from those files."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.trial(spark)
    raw_dir = scratch_path(spark, "raw-responses")
    save_raw_files(inputs.table("api_responses"), raw_dir)
    rebuild.rebuild_hours(raw_dir, inputs.table("locations"), warehouse)
    return warehouse.table(layout.REBUILT_HOURS).read()
