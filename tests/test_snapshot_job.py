"""Tests for the daily snapshot job and raw-file rebuild. Malformed inputs are synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from skyledger.jobs.rebuild import rebuild_hours
from skyledger.jobs.runs import RunReport
from skyledger.jobs.snapshot import ingest_and_report, ingest_snapshot, load_snapshot
from skyledger.operators.monitoring import alert_on_errors
from skyledger.operators.readings import enrich
from skyledger.plans.collection import queries
from skyledger.plans.statements import statement
from skyledger.schemas import ENRICHED_READING_SCHEMA
from skyledger.settings import RequestSettings, Run
from skyledger.sources.raw_files import save_raw_files
from skyledger.sources.service import RecordedService
from skyledger.storage import layout
from skyledger.storage.outside import ExternalTable
from skyledger.storage.table import LoadError, TableSpec
from tests.builders import (
    at,
    body,
    make_df,
    location,
    make_reading,
    make_response,
    collect_sorted_tuples,
)
from tests.compare import assert_same_rows, assert_same_table, run_sql

VALID_BODY = body(
    range(6), temperature_2m=[1, 2, 3, 4, 5, None], weather_code=[95, 0, 0, 0, 0, 0]
)
RECORDED_RESPONSES = [
    make_response(1, "Good", VALID_BODY, fetched=1 / 7),
    make_response(2, "Stale", VALID_BODY, fetched=1),
    make_response(3, "Stale", "{cut", fetched=2),
    make_response(4, "Busy", "", http_status=503),
    make_response(5, "Unlisted", VALID_BODY),
]


@pytest.fixture
def locations(spark):
    return make_df(
        spark, "locations", map(location, ["Good", "Stale", "Busy", "Silent"])
    )


@pytest.fixture
def ingest(spark, locations, warehouse):
    def run_ingest(responses, run_id):
        service = RecordedService(make_df(spark, "api_responses", responses))
        return ingest_and_report(locations, service, warehouse, Run(run_id, at(50)))

    return run_ingest


def test_ingest_skips_failed_locations_and_is_idempotent(spark, warehouse, ingest):
    ingest(RECORDED_RESPONSES, 1)
    report = ingest(RECORDED_RESPONSES, 1)

    assert report.succeeded
    assert (report.locations, report.failed_locations) == (4, 3)
    assert (report.rows_sent, report.rows_stored) == (6, 6)
    assert report.null_counts["heat_index"] == 1
    assert "weather_code" not in report.null_counts
    assert [row["hour"] for row in report.preview] == [0, 1, 2, 3, 4]
    assert collect_sorted_tuples(
        warehouse.table(layout.FAILED_LOCATIONS).read(), "city_name", "reason"
    ) == [
        ("Busy", "retries_exhausted"),
        ("Silent", "not_fetched"),
        ("Stale", "invalid_json"),
    ]
    published_df = spark.sql(f"SELECT * FROM {warehouse.namespace}.hourly_weather")
    assert published_df.schema == ENRICHED_READING_SCHEMA
    assert (
        collect_sorted_tuples(published_df, "city_name", "fetched_at")
        == [("Good", at(50))] * 6
    )
    assert collect_sorted_tuples(
        spark.table(f"{warehouse.namespace}.daily_report"), "avg_temp_c"
    ) == [(3.0,)]
    assert collect_sorted_tuples(
        spark.table(f"{warehouse.namespace}.extreme_report"), "weather_code"
    ) == [(95,)]


def test_empty_run_fails_and_leaves_snapshot_and_reports_unchanged(warehouse, ingest):
    specs = (layout.SNAPSHOT, layout.SNAPSHOT_DAYS, layout.SNAPSHOT_EXTREMES)
    ingest(RECORDED_RESPONSES, 1)
    versions = [warehouse.table(spec).version() for spec in specs]

    assert ingest(RECORDED_RESPONSES[1:], 2).error == "there are no rows to load"

    assert [warehouse.table(spec).version() for spec in specs] == versions
    assert warehouse.table(layout.SNAPSHOT).read().count() == 6
    runs_df = warehouse.table(layout.RUNS).read()
    assert collect_sorted_tuples(runs_df, "run_id", "rows_loaded", "succeeded") == [
        (1, 6, True),
        (2, 0, False),
    ]


def test_failed_run_logs_error_for_each_location(warehouse, ingest):
    ingest(RECORDED_RESPONSES[1:], 1)
    logs_df, runs_df = (
        warehouse.table(spec).read() for spec in (layout.RUN_LOGS, layout.RUNS)
    )
    alerts = [
        message
        for (message,) in collect_sorted_tuples(
            alert_on_errors(logs_df, runs_df), "message"
        )
    ]
    keywords = ["Busy", "Good", "Silent", "Stale", "no rows"]
    assert all(
        keyword in alert for keyword, alert in zip(keywords, alerts, strict=True)
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_problem_log_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    log_df = queries.ingest_problem_log(spark, data_dir).drop("message")
    assert_same_table(
        log_df.toArrow(), run_sql(statement("location_problems"), data_dir)
    )


def test_invalid_namespace_preserves_existing_snapshot(
    spark, locations, warehouse, ingest
):
    ingest(RECORDED_RESPONSES, 1)
    service = RecordedService(
        make_df(spark, "api_responses", [make_response(1, "Good", body([0]))])
    )
    report = ingest_snapshot(
        locations, service, replace(warehouse, namespace="a b"), Run(2, at(0))
    )
    assert not report.succeeded
    assert warehouse.table(layout.SNAPSHOT).read().count() == 6
    assert collect_sorted_tuples(warehouse.table(layout.RUNS).read(), "succeeded") == [
        (False,),
        (True,),
    ]


def test_preview_spans_cities_and_supports_years_after_9999(ingest):
    far_future_response = make_response(
        9, "Busy", '{"hourly": {"time": ["9999-12-31T23:00-02:00"]}}'
    )
    report = ingest([RECORDED_RESPONSES[0], far_future_response], 1)
    assert [row["date"] for row in report.preview] == ["+10000-01-01"] + [
        "2025-01-01"
    ] * 4


@pytest.mark.parametrize("kind", ["csv", "json", "orc"])
def test_external_table_round_trips_latest_load(spark, warehouse, tmp_path, kind):
    names = ["", " é ", 'a,"b"\\', "one\r\ntwo\nthree\r", "\\N", "#", "null", '""']
    fetched_at = at(1 / 7)
    precipitation = [0.1 + 0.2, None]
    rows = [
        make_response(n, name, body([0, 1], precipitation=precipitation))
        for n, name in enumerate(names)
    ]
    rows.append(
        make_response(
            99, "Ragged", body([0], precipitation=[1e-300], cloud_cover=[1, 2])
        )
    )
    locations_df = make_df(spark, "locations", map(location, [*names, "Ragged"]))
    table = ExternalTable(spark, str(tmp_path), layout.SNAPSHOT, kind)

    def load(responses, *variables):
        service = RecordedService(make_df(spark, "api_responses", responses))
        job_args = (
            locations_df,
            service,
            warehouse,
            Run(1, fetched_at),
            RequestSettings(variables),
        )
        return ingest_snapshot(*job_args, destinations=[table]).rows_stored

    assert load(rows, "cloud_cover") == 2 * len(names)
    assert load(rows, "precipitation") == 2 * len(names) + 1
    assert load([], "precipitation") == 0
    expected = [
        (name, amount, None, fetched_at) for name in names for amount in precipitation
    ]
    expected.append(("Ragged", 1e-300, None, fetched_at))
    actual = collect_sorted_tuples(
        table.read(), "city_name", "precipitation", "cloud_cover", "fetched_at"
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("kind", ["csv", "json", "orc"])
def test_native_spark_reads_only_latest_external_table_load(spark, tmp_path, kind):
    def load(df):
        table = ExternalTable(
            spark, str(tmp_path / "it's here"), TableSpec("t", df.schema), kind
        )
        table.replace(df)
        return table

    table_name = load(spark.range(3)).name
    assert load(spark.range(3).limit(0)).read().isEmpty()
    load(spark.range(5, 7).orderBy(F.desc("id")))
    with pytest.raises(Exception, match="stopped by the test"):
        load(
            spark.range(1).select(
                F.raise_error("stopped by the test").cast("long").alias("id")
            )
        )
    assert collect_sorted_tuples(spark.table(table_name)) == [(5,), (6,)]
    assert (
        spark.read.load(str(tmp_path / "it's here/load-3"), kind, header=True).count()
        == 2
    )

    table = load(spark.range(1).withColumn("note", F.lit("new")))
    assert collect_sorted_tuples(spark.table(table_name)) == [(0, "new")]
    spark.sql(f"DROP TABLE {table_name}")
    assert collect_sorted_tuples(table.read()) == [(0, "new")]


def test_csv_and_orc_sample_tables_contain_only_core_variables(spark, sample_dir):
    combined_df = queries.external_store_replace(spark, sample_dir)
    csv_df, orc_df = (
        combined_df.filter(F.col("format") == fmt).drop("format")
        for fmt in ("csv", "orc")
    )
    assert_same_rows(csv_df, orc_df)
    assert csv_df.filter("cloud_cover IS NOT NULL").isEmpty()
    shared_cols = ["city_name", "timestamp", "heat_index", *queries.CORE_VARIABLES]
    snapshot_df = queries.ingest_hourly_snapshot(spark, sample_dir)
    assert (
        snapshot_df.select(shared_cols).exceptAll(csv_df.select(shared_cols)).isEmpty()
    )


def test_load_rejects_null_in_required_column(spark, warehouse):
    df = enrich(make_df(spark, "hourly_history", [make_reading("A", 0)]))
    table = warehouse.table(layout.SNAPSHOT)
    with pytest.raises(LoadError, match="nulls: latitude"):
        load_snapshot(
            df.withColumn("latitude", F.lit(None)), table, RunReport(Run(1, at(0)))
        )
    assert table.read().isEmpty()


def test_rebuild_quarantines_invalid_records(spark, locations, warehouse, tmp_path):
    save_raw_files(
        make_df(spark, "api_responses", RECORDED_RESPONSES), str(tmp_path / "monday")
    )
    save_raw_files(
        make_df(spark, "api_responses", RECORDED_RESPONSES[:1]),
        str(tmp_path / "tuesday"),
    )
    (tmp_path / "torn.json").write_text('{"response_id": 9, "city_\n\n{"attempt": 1}\n')

    for _ in range(2):
        assert rebuild_hours(str(tmp_path), locations, warehouse) == (2, 12)

    fetch_times_df = (
        warehouse.table(layout.REBUILT_HOURS).read().select("fetched_at").distinct()
    )
    assert collect_sorted_tuples(fetch_times_df) == [(at(1 / 7),), (at(1),)]
    reasons = collect_sorted_tuples(
        warehouse.table(layout.REJECTED_RAW_LINES).read(), "reason"
    )
    assert [reason for (reason,) in reasons] == [
        "invalid_json",
        "request_failed",
        "unlisted_city",
        "unreadable_line",
        "unreadable_line",
    ]
