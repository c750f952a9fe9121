"""Run statistics and log alert tests using synthetic data and hand-computed results."""

from datetime import date
from math import nan

from skyledger.operators.monitoring import alert_on_errors, find_outages, summarise_runs
from tests.builders import at, make_df, collect_sorted_tuples


def run(hour: float, succeeded: bool | None, **metrics: object) -> dict:
    return {
        "run_id": 1,
        "job_name": "j",
        "started_at": at(hour),
        "succeeded": succeeded,
        **metrics,
    }


def test_killed_run_counts_as_failure_but_is_excluded_from_location_failure_rate(spark):
    runs = [
        run(0, True, run_seconds=2.0, locations=3, failed_locations=1, rows_loaded=5),
        run(1, True, run_seconds=nan),
        run(2, False, run_seconds=4.0, locations=1, failed_locations=1, rows_loaded=0),
        run(23.999, None, locations=96),
    ]
    summary_df = summarise_runs(make_df(spark, "ingest_runs", runs))
    assert collect_sorted_tuples(summary_df) == [
        (date(2025, 1, 1), 4, 2, 1, 1, 0.5, 5, 3.0, 4.0, 0.5)
    ]


def test_outage_requires_more_than_25_hours_without_success(spark):
    runs = [run(0, True), run(25, True), run(51, True), run(60, False), run(80, None)]
    assert collect_sorted_tuples(find_outages(make_df(spark, "ingest_runs", runs))) == [
        ("j", at(25), at(51), 26.0, 0, "not_triggered"),
        ("j", at(51), None, 29.0, 2, "failed"),
    ]


def test_alerts_only_on_error_level_and_counts_continuation_lines_across_pages(spark):
    lines = {
        1: "2025-01-01 00:00:00  INFO  app  no ERROR here",
        2: "2025-01-01 01:00:00   ERROR  app  it  broke",
        3: "",
        7: "2025-02-30 00:00:00  ERROR  app  not a real date",
        8: "2025-01-01 02:00:00  ERRORS  app  another level",
        9: "  trace",
    }
    rows = [
        {"run_id": 1, "line_no": line_no, "line": line}
        for line_no, line in lines.items()
    ] * 2
    logs_df = make_df(spark, "run_logs", rows)
    runs_df = make_df(spark, "ingest_runs", [run(0, True)])
    alerts_df = alert_on_errors(logs_df, runs_df, page_lines=3)
    assert collect_sorted_tuples(alerts_df) == [
        (1, 2, "j", at(1), "app", "it  broke", 2)
    ]
