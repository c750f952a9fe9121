"""CLI command handlers. Docstrings are used as help text and return values as exit codes."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession

from skyledger.jobs import (
    ad_sync,
    backfill,
    health,
    history,
    incremental,
    rebuild,
    snapshot,
    upsert,
)
from skyledger.jobs.runs import find_resumable_run_id
from skyledger.operators.readings import current_readings
from skyledger.plans.catalog import discover_queries
from skyledger.plans.inputs import Inputs
from skyledger.settings import RequestSettings, RetryPolicy, Run
from skyledger.sources.http import Endpoint
from skyledger.sources.service import LiveService
from skyledger.sources.tables import read_folder_stream
from skyledger.storage import layout
from skyledger.storage.outside import ExternalTable
from skyledger.storage.table import TableSpec
from skyledger.storage.tiers import TieredHistory
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming import ingest as ingest_stream
from skyledger.streaming.catalog import STREAMS

MAINTENANCE_JOBS: dict[str, Callable[[Inputs, Warehouse], object]] = {
    "write-history": lambda inputs, warehouse: history.write_history(
        inputs.table("hourly_history"), warehouse
    ),
    "validate": lambda inputs, warehouse: history.load_validated(
        inputs.table("hourly_history"), inputs.rules(), warehouse
    ),
    "append": lambda inputs, warehouse: incremental.append_new_hours(
        inputs.table("api_responses"), inputs.table("locations"), warehouse
    ),
    "merge-files": lambda _, warehouse: history.merge_files(warehouse),
    "compact": lambda _, warehouse: history.compact_history(warehouse),
    "backfill": lambda inputs, warehouse: backfill.backfill_months(
        inputs.table("archive_responses"), inputs.table("locations"), warehouse
    ),
    "enrich": lambda _, warehouse: upsert.initialize_tables(
        current_readings(TieredHistory(warehouse).read()), warehouse
    ),
    "upsert": lambda inputs, warehouse: upsert.upsert_and_refresh_summary(
        inputs.table("api_responses"), inputs.table("locations"), warehouse
    ),
    "expire": lambda _, warehouse: history.archive_old_dates(warehouse),
    "sync-ads": lambda inputs, warehouse: ad_sync.merge_load(
        inputs.feeds(), inputs.table("ad_accounts"), warehouse
    ),
}


def _build_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.namespace)


def _read_locations(spark: SparkSession, options: Namespace) -> DataFrame:
    return Inputs(spark, options.data).table("locations")


def _build_request_settings(options: Namespace) -> RequestSettings:
    return RequestSettings(
        tuple(options.variables),
        options.past_days,
        options.forecast_days,
        options.timezone,
    )


def _build_retry_policy(options: Namespace) -> RetryPolicy:
    return RetryPolicy(options.retries, options.timeout, options.backoff)


def _build_live_service(
    warehouse: Warehouse, run: Run, options: Namespace
) -> LiveService:
    endpoint = Endpoint(options.endpoint, options.parallel_calls)
    return LiveService(
        endpoint, warehouse.table(layout.CALL_LOG), run, options.daily_allowance
    )


def _build_external_table(
    spark: SparkSession, spec: TableSpec, options: Namespace
) -> ExternalTable:
    return ExternalTable(
        spark, options.output, spec, options.format, dict(options.option)
    )


def _write_result(df: DataFrame, options: Namespace) -> None:
    if options.replace:
        if not options.output:
            raise SystemExit("--replace needs --output")
        spec = TableSpec(options.output, df.schema)
        _build_external_table(df.sparkSession, spec, options).replace(df)
    elif options.output or options.option:
        writer = df.write.option("header", True).options(**dict(options.option))
        writer.save(
            options.output, options.format, "append" if options.append else "error"
        )
    else:
        df.show(options.rows, truncate=40)


def ingest(spark: SparkSession, options: Namespace) -> None:
    """Fetch every location, replace the hourly table, and write both reports."""
    inputs = Inputs(spark, options.data)
    warehouse = _build_warehouse(spark, options)
    if options.endpoint:
        run = Run.stamped()
        api_run = replace(
            run, run_id=find_resumable_run_id(run.job_name, warehouse) or run.run_id
        )
        service = _build_live_service(warehouse, api_run, options)
    else:
        run = inputs.replayed_run()
        service = inputs.service()
    job_args = (
        inputs.table("locations"),
        service,
        warehouse,
        run,
        _build_request_settings(options),
        _build_retry_policy(options),
    )
    if options.output:
        external_table = _build_external_table(spark, layout.SNAPSHOT, options)
        snapshot.ingest_snapshot(
            *job_args, destinations=[external_table]
        ).raise_on_failure()
    else:
        snapshot.ingest_and_report(*job_args).raise_on_failure()


def check(spark: SparkSession, options: Namespace) -> int:
    """Fail if the hourly table or the history is stale, and warn about individual locations."""
    check_args = (
        _read_locations(spark, options),
        _build_warehouse(spark, options),
        datetime.now(UTC),
    )
    if options.history:
        return int(health.check_history(*check_args).is_stale)
    return int(
        health.check_snapshot(*check_args, _build_request_settings(options)).is_stale
    )


def extend(spark: SparkSession, options: Namespace) -> int:
    """Incrementally fetch and append the days after each city's stored history."""
    locations = _read_locations(spark, options)
    warehouse = _build_warehouse(spark, options)
    run = Run.stamped(job_name="extend")
    service = _build_live_service(warehouse, run, options)
    outcomes = incremental.fetch_new_hours(
        locations,
        service,
        warehouse,
        run,
        _build_request_settings(options),
        _build_retry_policy(options),
    )
    statuses = {row.status for row in outcomes.select("status").distinct().collect()}
    return int(bool(statuses - {"up_to_date"}) and "ok" not in statuses)


def fill(spark: SparkSession, options: Namespace) -> None:
    """Backfill the backlog and any gaps in the history from an archive service."""
    locations = _read_locations(spark, options)
    warehouse = _build_warehouse(spark, options)
    run = Run.stamped(job_name="fill")
    service = _build_live_service(warehouse, run, options)
    backfill.fetch_missing_dates(
        locations,
        service,
        warehouse,
        run,
        options.dates,
        _build_request_settings(options),
        _build_retry_policy(options),
    )


def transform(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the typed table from a folder of raw responses in JSON lines."""
    locations = _read_locations(spark, options)
    warehouse = _build_warehouse(spark, options)
    rebuild.rebuild_hours(options.folder, locations, warehouse, options.variables)


def job(spark: SparkSession, options: Namespace) -> None:
    """Run a maintenance job on the history or ad spend tables."""
    MAINTENANCE_JOBS[options.name](
        Inputs(spark, options.data), _build_warehouse(spark, options)
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Keep a live table up to date with the Parquet files that land in a folder."""
    module, source = STREAMS[options.name]
    start_query = module.start
    if module is ingest_stream:
        start_query = partial(start_query, locations=_read_locations(spark, options))
    stream_df = read_folder_stream(
        spark, options.folder, source, options.files_per_batch
    )
    start_query(
        stream_df, _build_warehouse(spark, options), options.interval
    ).awaitTermination()


def train(spark: SparkSession, options: Namespace) -> None:
    """Train a model and save it to the warehouse with its evaluation metrics."""
    discover_queries()[options.name](
        spark, options.data, _build_warehouse(spark, options)
    )


def query(spark: SparkSession, options: Namespace) -> None:
    """Show or save the result of a named query."""
    query_fn = discover_queries()[options.name]
    query_params = signature(query_fn).parameters
    if (options.first or options.last) and "first" not in query_params:
        raise SystemExit(f"{options.name} takes no range of dates")
    kwargs = {
        name: vars(options)[name]
        for name in ("first", "last", "as_of")
        if name in query_params
    }
    _write_result(query_fn(spark, options.data, **kwargs), options)


def sql(spark: SparkSession, options: Namespace) -> None:
    """Show or save the result of a Spark SQL statement that references warehouse tables by name."""
    warehouse = _build_warehouse(spark, options)
    for spec in (layout.SNAPSHOT, layout.SNAPSHOT_DAYS, layout.SNAPSHOT_EXTREMES):
        if warehouse.table(spec).version().number:
            warehouse.register(spec)
    readers = {spec.name: warehouse.table(spec).read for spec in layout.TABLES}
    readers |= {
        name: partial(stream_spec.job.read, warehouse)
        for name, stream_spec in STREAMS.items()
    }
    for name, read in readers.items():
        if name in options.statement.lower():
            read().createOrReplaceTempView(name)
    _write_result(spark.sql(options.statement), options)


def unreferenced(spark: SparkSession, options: Namespace) -> None:
    """List orphaned data folders that are no longer referenced by any table."""
    for path in _build_warehouse(spark, options).unreferenced_paths():
        print(path)
