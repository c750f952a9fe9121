"""Streaming tests for mid-batch failures and out-of-order data."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from skyledger.operators.monitoring import parse_log_lines
from skyledger.plans.statements import statement
from skyledger.sources import tables
from skyledger.sources.tables import read_table, replay_table, read_folder_stream
from skyledger.streaming import (
    alerts,
    conditions,
    daily_summary,
    fetch_health,
    incidents,
    ingest,
    run_tracking,
)
from tests.builders import (
    make_arrow_table,
    at,
    body,
    make_df,
    location,
    make_reading,
    make_response,
    collect_sorted_tuples,
)

STREAMS = {
    "stream_ingest_responses": (ingest, "api_responses", ingest.HOURS),
    "stream_current_conditions": (conditions, "hourly_history", conditions.CONDITIONS),
    "stream_daily_summary": (daily_summary, "hourly_history", daily_summary.SUMMARY),
    "stream_severe_alerts": (alerts, "hourly_history", alerts.ALERTS),
    "stream_extreme_sessions": (incidents, "hourly_history", incidents.INCIDENTS),
    "stream_fetch_health": (fetch_health, "api_responses", fetch_health.HEALTH),
    "stream_run_tracking": (run_tracking, "run_logs", run_tracking.RUNS),
}


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to a new source file, run the stream to completion, and return its output."""

    def run_stream(job, rows, table="hourly_history", **options):
        pq.write_table(
            make_arrow_table(table, rows), tmp_path / f"{len(list(tmp_path.iterdir()))}"
        )
        stream_df = read_folder_stream(spark, str(tmp_path), table)
        job.start(stream_df, warehouse, **options).awaitTermination()
        return job.read(warehouse)

    return run_stream


def test_replay_limits_files_per_batch(spark, awkward_dir, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "_REPLAY_FILES_PER_BATCH", 1)
    query = run_tracking.start(
        replay_table(spark, awkward_dir, "run_logs", 2), warehouse
    )
    query.awaitTermination()
    assert len(query.recentProgress) == 4
    logs_df = parse_log_lines(read_table(spark, awkward_dir, "run_logs")).distinct()
    (dedup_state,) = [
        op
        for op in query.lastProgress["stateOperators"]
        if op["operatorName"] == "dedupe"
    ]
    assert (
        dedup_state["numRowsTotal"]
        == logs_df.filter("level IN ('ERROR', 'WARNING')").count()
    )


def test_ingest_handles_timestamp_after_year_9999(spark, deliver):
    far_future_response = make_response(
        1, "A", '{"hourly": {"time": ["9999-12-31T23:00-02:00"]}}'
    )
    locations_df = make_df(spark, "locations", [location("A")])
    for _ in range(2):
        assert (
            deliver(
                ingest, [far_future_response], "api_responses", locations=locations_df
            ).count()
            == 1
        )


def test_revised_reading_lowers_daily_maximum(deliver):
    deliver(
        daily_summary,
        [make_reading("A", 0, fetched=1, temperature_2m=30.0, weather_code=95)],
    )
    summary_df = deliver(
        daily_summary, [make_reading("A", 0, fetched=2, temperature_2m=20.0)]
    )
    assert collect_sorted_tuples(summary_df, "max_temp_c", "severe_weather_hours") == [
        (20.0, 0)
    ]


def test_batch_writes_rows_only_for_affected_city(deliver, warehouse):
    deliver(
        daily_summary,
        [make_reading(city, 0, fetched=1, temperature_2m=1.0) for city in "ABC"],
    )
    summary_df = deliver(
        daily_summary, [make_reading("A", 1, fetched=2, temperature_2m=3.0)]
    )
    assert collect_sorted_tuples(summary_df, "city_name", "avg_temp_c") == [
        ("A", 2.0),
        ("B", 1.0),
        ("C", 1.0),
    ]
    for table in (daily_summary.READINGS, daily_summary.SUMMARY):
        assert warehouse.table(table.spec).read().count() == 4
    assert warehouse.unreferenced_paths() == []


def test_quarantine_deduplicates_rejected_responses(spark, deliver, warehouse):
    locations_df = make_df(spark, "locations", [location("A")])
    rows = [make_response(1, "A", ""), make_response(2, "B", body([0]))]
    for _ in range(2):
        assert deliver(ingest, rows, "api_responses", locations=locations_df).isEmpty()
    reasons = collect_sorted_tuples(
        ingest.QUARANTINE.read(warehouse), "response_id", "reason"
    )
    assert reasons == [(1, "invalid_json"), (2, "unlisted_city")]


def test_incident_spans_multiple_weeks(deliver):
    hours = range(-50, 460, 3)
    for batch_hours in (hours[:57], hours[57:113], hours[113:]):
        incidents_df = deliver(
            incidents,
            [make_reading("A", hour, weather_code=95) for hour in batch_hours],
        )
    spans = collect_sorted_tuples(
        incidents_df, "first_timestamp", "last_timestamp", "extreme_hours"
    )
    assert spans == [(at(hours[0]), at(hours[-1]), len(hours))]


def test_out_of_order_revision_retracts_alert(deliver):
    assert deliver(alerts, [make_reading("A", 0, fetched=2, weather_code=3)]).isEmpty()
    alerts_df = deliver(alerts, [make_reading("A", 0, fetched=1, weather_code=95)])
    assert collect_sorted_tuples(alerts_df) == [("A", at(0), at(1), 95, 3, True)]


def test_late_reading_merges_incidents_started_days_earlier(deliver, warehouse):
    def make_severe_readings(city, hours):
        return [make_reading(city, hour, weather_code=95) for hour in hours]

    initial_rows = make_severe_readings(
        "A", [*range(2, 96, 3), 101]
    ) + make_severe_readings("B", [-30, 50, 200])
    assert deliver(incidents, initial_rows).count() == 5
    incidents_df = deliver(incidents, make_severe_readings("A", [98]))
    assert collect_sorted_tuples(
        incidents_df, "city_name", "first_timestamp", "last_timestamp", "extreme_hours"
    ) == [
        ("A", at(2), at(101), 34),
        *[("B", at(hour), at(hour), 1) for hour in (-30, 50, 200)],
    ]
    revised_df = warehouse.table(incidents.INCIDENTS.spec).read().filter("revision > 0")
    assert collect_sorted_tuples(revised_df, "city_name", "extreme_hours") == [
        ("A", 0),
        ("A", 34),
    ]


def test_compaction_keeps_latest_row_per_key(deliver, monkeypatch):
    monkeypatch.setattr(
        conditions, "CONDITIONS", replace(conditions.CONDITIONS, compact_after=1)
    )
    deliver(conditions, [make_reading("A", 1), make_reading("B", 1)])
    conditions_df = deliver(conditions, [make_reading("A", 2)])
    assert collect_sorted_tuples(conditions_df, "city_name", "timestamp") == [
        ("A", at(2)),
        ("B", at(1)),
    ]
    assert len({file.rpartition("/")[0] for file in conditions_df.inputFiles()}) == 1


def test_run_spanning_two_months_compacts_only_updated_partition(
    deliver, warehouse, monkeypatch
):
    def deliver_log_line(line_no: int, timestamp: str, level: str, message: str):
        row = {
            "run_id": 1,
            "line_no": line_no,
            "line": f"{timestamp}  {level}  job  {message}",
        }
        return deliver(run_tracking, [row], "run_logs")

    monkeypatch.setattr(
        run_tracking, "RUNS", replace(run_tracking.RUNS, compact_after=1)
    )
    table = warehouse.table(run_tracking.RUNS.spec)
    deliver_log_line(1, "2025-01-31 23:59:00", "INFO", "run opened")
    january_files = table.read().inputFiles()
    deliver_log_line(3, "2025-02-01 00:01:00", "INFO", "run closed: ok")
    runs_df = deliver_log_line(2, "2025-02-01 00:00:30", "ERROR", "one city failed")
    assert collect_sorted_tuples(
        runs_df, "state", "duration_seconds", "errors", "warnings"
    ) == [("ok", 120, 1, 0)]
    assert table.read([date(2025, 1, 1)]).inputFiles() == january_files
    assert table.read([date(2025, 2, 1)]).count() == 1


def test_ingest_batch_leaves_no_scratch_dirs(spark, deliver, warehouse):
    def list_scratch_dirs() -> set[Path]:
        paths = Path(spark.conf.get("spark.checkpoint.dir")).glob("skyledger-*/*")
        return {
            path for path in paths if path.name not in warehouse.checkpoint_path("")
        }

    dirs_before = list_scratch_dirs()
    locations_df = make_df(spark, "locations", [location("A")])
    hourly_df = deliver(
        ingest,
        [make_response(1, "A", body([0]))],
        "api_responses",
        locations=locations_df,
    )
    assert hourly_df.count() == 1
    assert list_scratch_dirs() == dirs_before


def test_max_lateness_drops_only_attempts_older_than_watermark(deliver):
    options = {"table": "api_responses", "max_lateness": "1 day"}
    deliver(fetch_health, [make_response(1, "A", "", fetched=100)], **options)
    late_responses = [
        make_response(2, "A", "", fetched=90),
        make_response(3, "A", "", fetched=10),
    ]
    assert min(
        collect_sorted_tuples(
            deliver(fetch_health, late_responses, **options), "window_start"
        )
    ) == (at(89.25),)
