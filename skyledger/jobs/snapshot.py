"""Daily snapshot job: fetch all locations, overwrite the hourly table and publish reports."""

import json
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from skyledger.jobs.fetch import fetch_responses
from skyledger.jobs.runs import RunReport, record_problems, recorded
from skyledger.jobs.together import run_concurrently
from skyledger.operators.extremes import get_top_extremes
from skyledger.operators.problems import list_problems
from skyledger.operators.readings import enrich
from skyledger.operators.reports import summarise_enriched_days
from skyledger.operators.requests import plan_requests
from skyledger.operators.responses import flatten_accepted_responses
from skyledger.schemas import DAY_KEY, HOUR_KEY, REQUIRED_COLUMNS
from skyledger.settings import RequestSettings, RetryPolicy, Run
from skyledger.sources.service import WeatherService
from skyledger.storage import layout
from skyledger.storage.outside import ExternalTable
from skyledger.storage.scratch import materialize
from skyledger.storage.table import LoadError, StoredTable, conform_to_schema
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_SPARK_ERRORS = (PySparkException, Py4JJavaError)


def fetch_locations(
    locations: DataFrame,
    service: WeatherService,
    settings: RequestSettings = RequestSettings(),
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Call ``fetch_responses`` with the standard request for each location."""
    return fetch_responses(
        plan_requests(locations, settings), locations, service, settings, policy
    )


def preview(df: DataFrame, limit: int = 5) -> list[dict]:
    """Return the first ``limit`` rows, ordered by city and timestamp.

    Timestamps are returned as strings because they may be outside Python's ``datetime`` range.
    """
    as_json = F.to_json(F.struct("*"), {"timeZone": "UTC", "ignoreNullFields": "false"})
    return [
        json.loads(row[0]) for row in df.orderBy(HOUR_KEY).select(as_json).take(limit)
    ]


def load_snapshot(
    df: DataFrame, table: StoredTable | ExternalTable, report: RunReport
) -> None:
    """Stage and validate ``df``, then overwrite the table with it.

    The data must be non-empty, have no nulls in required columns and match the staged row count.
    Row and null counts are observed during the write to avoid an extra pass over the input.
    """
    columns = table.spec.schema.names
    observation = Observation()
    null_count_exprs = [F.count_if(F.isnull(name)).alias(name) for name in columns]
    base_version = table.version()
    staged_folders = table.stage(
        conform_to_schema(df, table.spec.schema).observe(
            observation, F.count("*").alias("rows"), *null_count_exprs
        )
    )
    counts = observation.get
    report.rows_sent = counts["rows"]
    report.null_counts = {name: counts[name] for name in columns if counts[name]}
    if report.rows_sent == 0:
        raise LoadError("there are no rows to load")
    if columns_with_nulls := [
        name for name in REQUIRED_COLUMNS if name in report.null_counts
    ]:
        raise LoadError(f"required columns hold nulls: {', '.join(columns_with_nulls)}")
    staged_df = table.read_folders(staged_folders)
    staged_count, report.preview = run_concurrently(
        table.spark, staged_df.count, lambda: preview(staged_df)
    )
    if staged_count != report.rows_sent:
        raise LoadError(f"{report.rows_sent} rows were sent but {staged_count} arrived")
    table.publish(base_version, staged_folders, base_version.folders)
    report.rows_stored = staged_count
    log.info(
        "%s: %d rows sent and stored; nulls: %s",
        table.data_path,
        staged_count,
        report.null_counts,
    )
    for row in report.preview:
        log.info("preview: %s", row)


def _register_snapshot(warehouse: Warehouse) -> None:
    """Update the catalog entry. Spark errors are only logged, as the load is already committed."""
    try:
        warehouse.register(layout.SNAPSHOT)
    except _SPARK_ERRORS:
        log.exception("the catalog still names the previous %s", layout.SNAPSHOT.name)


def ingest_snapshot(
    locations: DataFrame,
    service: WeatherService,
    warehouse: Warehouse,
    run: Run,
    settings: RequestSettings = RequestSettings(),
    policy: RetryPolicy = RetryPolicy(),
    destinations: Sequence[StoredTable | ExternalTable] = (),
) -> RunReport:
    """Fetch, validate, flatten and enrich readings for all locations, then publish the snapshot.

    Writes to each of ``destinations`` in order, defaulting to the warehouse's snapshot table.
    Failed locations are recorded without blocking the others. If there are no rows, the API quota
    deferred any locations, or the load fails, the error is reported and the old table is kept.
    """
    try:
        with recorded(run, warehouse) as report:
            warehouse.create_namespace()
            fetched = fetch_locations(locations, service, settings, policy)
            report.locations, responses = run_concurrently(
                warehouse.spark,
                locations.count,
                lambda: materialize(fetched, "answers"),
            )
            report.rows_expected = report.locations * settings.expected_hours
            problems = list_problems(
                locations, responses, settings.variables, service.unattempted
            )
            record_problems(problems, warehouse, report)
            if report.deferred_locations:
                raise LoadError(
                    f"the allowance deferred {report.deferred_locations} locations"
                )
            enriched = enrich(
                flatten_accepted_responses(responses).withColumn(
                    "fetched_at", F.lit(run.fetched_at)
                )
            )
            for table in destinations or [warehouse.table(layout.SNAPSHOT)]:
                load_snapshot(enriched, table, report)
            if not destinations:
                _register_snapshot(warehouse)
    except (LoadError, *_SPARK_ERRORS):
        if report.succeeded:
            log.exception("the load took effect, but its run could not be recorded")
    return report


def publish_reports(warehouse: Warehouse) -> None:
    """Write the daily summary and the ten most extreme hours from the published snapshot."""
    hourly = warehouse.spark.table(warehouse.sql_name(layout.SNAPSHOT))
    daily_summary = summarise_enriched_days(hourly).sortWithinPartitions(DAY_KEY)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(layout.SNAPSHOT_DAYS).replace(daily_summary),
        lambda: warehouse.table(layout.SNAPSHOT_EXTREMES).replace(
            get_top_extremes(hourly)
        ),
    )
    for spec in (layout.SNAPSHOT_DAYS, layout.SNAPSHOT_EXTREMES):
        warehouse.register(spec)


def ingest_and_report(
    locations: DataFrame,
    service: WeatherService,
    warehouse: Warehouse,
    run: Run,
    settings: RequestSettings = RequestSettings(),
    policy: RetryPolicy = RetryPolicy(),
) -> RunReport:
    """Run ``ingest_snapshot`` and, only if it succeeds, ``publish_reports``."""
    report = ingest_snapshot(locations, service, warehouse, run, settings, policy)
    if report.succeeded:
        publish_reports(warehouse)
    return report
