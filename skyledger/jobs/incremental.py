"""Load the history incrementally by appending readings after each city's high-water mark.

The high-water mark is the city's latest stored hour and is derived from the history itself, so
lagging cities catch up and a restart needs no additional state.
"""

from datetime import UTC

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, period_index
from skyledger.jobs.fetch import fetch_responses
from skyledger.jobs.intake import (
    record_location_counts,
    extract_hourly_rows,
    screen_and_record_rejects,
)
from skyledger.jobs.runs import RunReport, record_problems, recorded
from skyledger.jobs.together import run_concurrently
from skyledger.operators.audits import total
from skyledger.operators.problems import list_problems
from skyledger.operators.readings import repartition_by_city_day, newest_deliveries
from skyledger.operators.requests import (
    build_forecast_requests,
    get_high_water_marks,
    plan_catch_up,
)
from skyledger.settings import RequestSettings, RetryPolicy, Run
from skyledger.sources.service import WeatherService
from skyledger.storage.layout import BACKLOG, REJECTED_RESPONSES
from skyledger.storage.scratch import materialize
from skyledger.storage.tiers import TieredHistory
from skyledger.storage.warehouse import Warehouse


def _with_watermarks(locations: DataFrame, warehouse: Warehouse) -> DataFrame:
    return locations.join(
        get_high_water_marks(TieredHistory(warehouse).read()), "city_name", "left"
    )


def _append_screened_hours(
    screened: DataFrame, warehouse: Warehouse, report: RunReport
) -> DataFrame:
    is_new = F.col("mark").isNull() | (F.col("timestamp") > F.col("mark"))
    new_hours = newest_deliveries(
        repartition_by_city_day(extract_hourly_rows(screened).filter(is_new))
    )
    appended = TieredHistory(warehouse).served.append(new_hours, arranged=True)
    report.rows_sent = report.rows_stored = appended.count()
    return appended


def append_new_hours(
    responses: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append new readings from already fetched responses and return them as read from storage."""
    with recorded(Run.stamped(job_name="append"), warehouse) as report:
        location_watermarks = _with_watermarks(locations, warehouse)
        screened = screen_and_record_rejects(
            responses, location_watermarks, warehouse.table(REJECTED_RESPONSES)
        )
        appended, _ = run_concurrently(
            warehouse.spark,
            lambda: _append_screened_hours(screened, warehouse, report),
            lambda: record_location_counts(screened, report),
        )
        return appended


def _compute_expected_counts(
    location_watermarks: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return the expected number of new rows and the days left to backfill for each location."""
    is_forecast = F.col("kind") == "forecast"
    first_hour = F.greatest(
        24 * F.unix_date("start_date"), period_index("mark", HOUR) + 1
    )
    expected_hours = 24 * (F.unix_date("end_date") + 1) - first_hour
    return (
        location_watermarks.select("city_name", "mark")
        .join(plan, "city_name", "left")
        .groupBy("city_name")
        .agg(
            (F.count_if(is_forecast) > 0).alias("is_asked"),
            total(F.when(is_forecast, expected_hours)).alias("expected_rows"),
            total(F.when(~is_forecast, F.col("days"))).alias("backlog_days"),
        )
    )


def fetch_new_hours(
    locations: DataFrame,
    service: WeatherService,
    warehouse: Warehouse,
    run: Run,
    settings: RequestSettings = RequestSettings(),
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch only the days each city is missing and append them to the history.

    Days beyond the service's lookback window are saved to the backlog before any high-water mark
    advances. A failed location is recorded and its high-water mark is unchanged; if all locations
    fail, the run is recorded as failed. Returns ``status``, ``expected_rows``, ``appended_rows``
    and ``backlog_days`` for each location.
    """
    with recorded(run, warehouse) as report:
        location_watermarks = materialize(
            _with_watermarks(locations, warehouse), "marks"
        )
        plan = plan_catch_up(
            location_watermarks, run.fetched_at.astimezone(UTC).date(), settings
        )
        archive_ranges = plan.filter(F.col("kind") == "archive")
        warehouse.table(BACKLOG).append_missing(archive_ranges, BACKLOG.schema.names)

        expected = _compute_expected_counts(location_watermarks, plan)
        requests = build_forecast_requests(plan, settings)
        totals = expected.select(F.count_if("is_asked"), total("expected_rows"))
        report.locations, report.rows_expected = totals.first()
        responses = materialize(
            fetch_responses(requests, location_watermarks, service, settings, policy),
            "answers",
        )
        problems = list_problems(
            requests, responses, settings.variables, service.unattempted
        )
        record_problems(problems, warehouse, report)
        if report.failed_locations == report.locations > 0:
            report.error = "no location gave a usable answer"
        appended = _append_screened_hours(
            responses.withColumn("fetched_at", F.lit(run.fetched_at)), warehouse, report
        )

    default_status = F.when(F.col("is_asked"), service.unattempted).otherwise(
        "up_to_date"
    )
    return (
        expected.join(responses.select("city_name", "status"), "city_name", "left")
        .join(appended.groupBy("city_name").count(), "city_name", "left")
        .select(
            "city_name",
            F.coalesce("status", default_status).alias("status"),
            "expected_rows",
            F.coalesce("count", F.lit(0)).alias("appended_rows"),
            "backlog_days",
        )
    )
