"""Backfill archived responses into the history tables in monthly batches."""

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.jobs.intake import (
    record_location_counts,
    extract_hourly_rows,
    screen_and_record_rejects,
)
from skyledger.jobs.runs import RunReport, recorded
from skyledger.operators.readings import (
    repartition_by_city_day,
    get_hour_key,
    newest_deliveries,
)
from skyledger.operators.requests import (
    build_archive_requests,
    plan_backfill,
    get_final_attempts,
)
from skyledger.operators.responses import with_bodies
from skyledger.schemas import DATE_RANGE_SCHEMA, HOUR_KEY, REQUEST_KEY, VARIABLES
from skyledger.settings import BACKFILL_DATES, RequestSettings, RetryPolicy, Run
from skyledger.sources.service import WeatherService
from skyledger.storage.layout import BACKLOG, DATED_READING_SCHEMA, REJECTED_ARCHIVES
from skyledger.storage.scratch import materialize
from skyledger.storage.tiers import TieredHistory
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass
class _MonthlyLoad:
    """A batch of responses whose date ranges fall between ``month`` and ``last_date``."""

    month: date
    last_date: date
    names: set[str] = field(default_factory=set)


def _plan_loads(archive: DataFrame, locations: DataFrame) -> list[_MonthlyLoad]:
    """Plan one load per month without reading response bodies, merging overlapping months.

    No hour belongs to two loads, so they can run in any order. Each month's load ID includes a
    hash of its responses and their locations, so it changes on a refetch or newly listed cities.
    """
    months = (
        archive.join(locations, "city_name", "left")
        .select(
            "start_date", "end_date", F.xxhash64("response_id", "latitude", "longitude")
        )
        .toDF("start_date", "end_date", "part")
        .distinct()
        .groupBy(F.trunc("start_date", "month"))
        .agg(F.max(F.greatest("start_date", "end_date")), F.hex(F.bit_xor("part")))
    )
    loads: list[_MonthlyLoad] = []
    for month, last_date, digest in sorted(months.collect()):
        if not loads or loads[-1].last_date < month:
            loads.append(_MonthlyLoad(month, last_date))
        loads[-1].last_date = max(loads[-1].last_date, last_date)
        loads[-1].names.add(f"archive/{month}/{digest}")
    return loads


def _filter_newer_hours(hours: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep the latest record per city and hour, unless a stored row is at least as recent."""
    stored_fetch_times = stored.select(*HOUR_KEY, F.col("fetched_at").alias("stamp"))
    combined = repartition_by_city_day(
        hours.unionByName(stored_fetch_times, allowMissingColumns=True)
    )
    with_stored_time = combined.withColumn(
        "stamp", F.max("stamp").over(Window.partitionBy(get_hour_key(combined)))
    )
    is_newer = F.col("stamp").isNull() | (F.col("fetched_at") > F.col("stamp"))
    latest = newest_deliveries(with_stored_time.filter(F.isnotnull("position")))
    return latest.filter(is_newer).select(DATED_READING_SCHEMA.names)


def _upsert_hours(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """Upsert ``hours`` into ``stored`` by city and hour. The result is clustered by date."""
    incoming = hours.withColumn("is_new", F.lit(True))
    combined = repartition_by_city_day(
        stored.withColumn("is_new", F.lit(False)).unionByName(incoming)
    )
    has_incoming_row = F.max("is_new").over(Window.partitionBy(get_hour_key(combined)))
    flagged = combined.withColumn("stays", F.col("is_new") | ~has_incoming_row)
    return flagged.filter("stays").select(stored.columns)


def _load_months(
    archive: DataFrame,
    locations: DataFrame,
    warehouse: Warehouse,
    report: RunReport,
    variables: Collection[str] = VARIABLES,
) -> list[date]:
    history = TieredHistory(warehouse)
    rejects_table = warehouse.table(REJECTED_ARCHIVES)
    completed_loads = history.served.version().loads
    screened_batches = []
    pending_loads = [
        load
        for load in _plan_loads(archive, locations)
        if not load.names <= completed_loads
    ]
    in_requested_range = F.col("date").between(F.col("start_date"), F.col("end_date"))
    for load in pending_loads:
        responses = archive.filter(
            F.col("start_date").between(load.month, load.last_date)
        )
        screened_batches.append(
            screen_and_record_rejects(responses, locations, rejects_table, variables)
        )
        existing = history.read(
            [day for day in history.dates() if load.month <= day <= load.last_date]
        )
        hours = _filter_newer_hours(
            extract_hourly_rows(screened_batches[-1]).filter(in_requested_range),
            existing,
        )
        hours = materialize(hours, "archived-hours")
        report.rows_sent += hours.count()
        dates = history.served.dates_of(hours)
        history.merge(hours, dates, _upsert_hours, load.names, arranged=True)
        report.rows_stored = report.rows_sent
        log.info("backfilled the responses for %s", load.month)
    if screened_batches:
        record_location_counts(reduce(DataFrame.union, screened_batches), report)
    return [load.month for load in pending_loads]


def backfill_months(
    archive: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> list[date]:
    """Merge the archive one month at a time and return the newly loaded months.

    An archived reading replaces the stored rows for its city and hour if it was fetched later.
    Hours outside a response's requested date range are dropped. A month's final rows are committed
    atomically with its completion marker, so a restart resumes from the incomplete month.
    """
    with recorded(Run.stamped(job_name="backfill"), warehouse) as report:
        return _load_months(archive, locations, warehouse, report)


def fetch_missing_dates(
    locations: DataFrame,
    service: WeatherService,
    warehouse: Warehouse,
    run: Run,
    lookback_days: int = BACKFILL_DATES,
    settings: RequestSettings = RequestSettings(),
    policy: RetryPolicy = RetryPolicy(),
) -> list[date]:
    """Fetch the backlog and gaps in the latest ``lookback_days`` dates from an archive service.

    A city's gaps are skipped until its backlog is cleared, to avoid requesting the same dates
    twice. Requests that fail or are deferred by the API quota are planned again on the next run.
    Returns the months loaded.
    """
    with recorded(run, warehouse) as report:
        backlog_table = warehouse.table(BACKLOG)
        backlog_key = BACKLOG.schema.names
        backlog = backlog_table.read()
        gaps = plan_backfill(
            locations, TieredHistory(warehouse).read(), lookback_days
        ).select(backlog_key)
        missing_ranges = backlog.unionByName(
            gaps.join(backlog, "city_name", "left_anti")
        )
        requests = build_archive_requests(
            missing_ranges.join(locations, "city_name"), settings
        )
        attempts = service.call(requests, policy)
        request_key = [*REQUEST_KEY, *DATE_RANGE_SCHEMA.names]
        final_attempts = materialize(
            get_final_attempts(attempts, policy, request_key), "settled"
        )
        responses = materialize(
            with_bodies(final_attempts, service.bodies()), "archive"
        )
        months = _load_months(
            responses, locations, warehouse, report, settings.variables
        )
        loaded = final_attempts.join(
            warehouse.table(REJECTED_ARCHIVES).read(), "response_id", "left_anti"
        )
        backlog_table.replace(backlog.join(loaded, backlog_key, "left_anti"))
        return months
