"""Tests for the live service using stub transports. No network requests are made."""

import io
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import date
from urllib.parse import parse_qsl, urlsplit

import pytest

from skyledger.jobs.backfill import fetch_missing_dates
from skyledger.jobs.fetch import fetch_requests, get_run_progress
from skyledger.jobs.incremental import fetch_new_hours
from skyledger.jobs.runs import find_resumable_run_id
from skyledger.jobs.snapshot import ingest_snapshot
from skyledger.operators.readings import with_date
from skyledger.operators.requests import plan_requests
from skyledger.plans.collection.queries import live_service_fetch
from skyledger.plans.history.queries import monitored_incremental_run
from skyledger.plans.statements import statement
from skyledger.settings import DAILY_CALL_QUOTA, RequestSettings, RetryPolicy, Run
from skyledger.sources.http import Endpoint, Reply, call_with_retries, http_transport
from skyledger.sources.service import LiveService
from skyledger.storage.layout import (
    ANSWERED_REQUESTS,
    BACKLOG,
    CALL_LOG,
    HISTORY,
    RUNS,
    SNAPSHOT,
)
from tests.builders import (
    at,
    body,
    make_df,
    location,
    make_reading,
    collect_sorted_tuples,
    write_tables,
)
from tests.compare import assert_same_table, run_sql

NO_BACKOFF_POLICY = RetryPolicy(backoff_factor=0)
RUN = Run(1, at(30))
SUCCESS_REPLY = Reply(200, body([0], temperature_2m=[4.5]))


def make_scripted_service(warehouse, reply_sequences, parallel_calls=8, **limits):
    """Return a stub service that replays ``reply_sequences[n]`` for requests at latitude ``n``."""

    @contextmanager
    def stub_transport(endpoint):
        call_counts = Counter()

        def send(parameters, timeout):
            latitude = int(parameters["latitude"])
            call_counts[latitude] += 1
            return reply_sequences[latitude][
                min(call_counts[latitude], len(reply_sequences[latitude])) - 1
            ]

        yield send

    endpoint = Endpoint("unused", parallel_calls, stub_transport)
    return LiveService(endpoint, warehouse.table(CALL_LOG), RUN, **limits)


def places(spark, count):
    return make_df(
        spark, "locations", [location(f"P{n}", float(n)) for n in range(count)]
    )


def test_requests_follow_retry_policy_and_fail_independently(spark, warehouse):
    reply_sequences = [
        [Reply(503), Reply(error_kind="connection"), SUCCESS_REPLY],
        [Reply(429)],
        [Reply(404), SUCCESS_REPLY],
        [Reply(error_kind="timeout")],
        [Reply(error_kind="other"), SUCCESS_REPLY],
    ]
    requests_df = plan_requests(places(spark, 5))
    for _ in range(2):
        fetch_requests(
            requests_df,
            make_scripted_service(warehouse, reply_sequences),
            warehouse,
            NO_BACKOFF_POLICY,
        )
    assert collect_sorted_tuples(
        get_run_progress(requests_df, RUN, warehouse),
        "city_name",
        "attempts",
        "outcome",
    ) == [
        ("P0", 3, "answered"),
        ("P1", 4, "retries_exhausted"),
        ("P2", 1, "http_error"),
        ("P3", 4, "timeout"),
        ("P4", 1, "request_error"),
    ]
    assert warehouse.table(CALL_LOG).read().count() == 13
    assert collect_sorted_tuples(warehouse.table(ANSWERED_REQUESTS).read(), "body") == [
        (SUCCESS_REPLY.body,)
    ]


def test_same_day_runs_share_daily_quota(spark, warehouse):
    service = make_scripted_service(
        warehouse, [[SUCCESS_REPLY]] * 8, daily_allowance=11, parallel_calls=1
    )
    requests_df = plan_requests(places(spark, 8))
    runs = [RUN, Run(2, at(40)), Run(3, at(47)), Run(4, at(48))]
    call_counts = [
        replace(service, run=run).call(requests_df, NO_BACKOFF_POLICY).count()
        for run in runs
    ]
    assert call_counts == [8, 3, 0, 8]


def test_parallel_retries_stay_within_quota(spark, warehouse):
    service = make_scripted_service(
        warehouse, [[Reply(503)]] * 40, daily_allowance=10, parallel_calls=3
    )
    assert service.call(plan_requests(places(spark, 40)), NO_BACKOFF_POLICY).isEmpty()
    assert (
        collect_sorted_tuples(warehouse.table(CALL_LOG).read(), "attempt")
        == [(1,)] * 10
    )


def test_retries_can_use_quota_left_by_other_requests(spark, warehouse):
    service = make_scripted_service(
        warehouse, [[Reply(503)]] + [[SUCCESS_REPLY]] * 15, daily_allowance=24
    )
    attempts_df = service.call(plan_requests(places(spark, 16)), NO_BACKOFF_POLICY)
    assert collect_sorted_tuples(attempts_df.groupBy("http_status").count()) == [
        (200, 15),
        (503, 4),
    ]


def test_request_is_deferred_when_quota_is_exhausted_and_resumes_next_day(
    spark, warehouse
):
    service = make_scripted_service(
        warehouse, [[Reply(503)], [SUCCESS_REPLY]], daily_allowance=3
    )
    requests_df = plan_requests(places(spark, 2))
    progress = []
    for run in (RUN, replace(RUN, fetched_at=at(54))):
        fetch_requests(
            requests_df, replace(service, run=run), warehouse, NO_BACKOFF_POLICY
        )
        progress.append(
            collect_sorted_tuples(
                get_run_progress(requests_df, run, warehouse), "outcome"
            )
        )
    assert progress == [
        [("answered",), ("deferred",)],
        [("answered",), ("retries_exhausted",)],
    ]
    assert collect_sorted_tuples(warehouse.table(CALL_LOG).read(), "attempt") == [
        (1,),
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_consecutive_daily_runs_cover_all_locations(spark, warehouse):
    service = make_scripted_service(
        warehouse, [[SUCCESS_REPLY]] * 10, daily_allowance=4
    )
    requests_df = plan_requests(places(spark, 10))
    for day in range(3):
        replace(service, run=Run(day, at(24 * day))).call(
            requests_df, NO_BACKOFF_POLICY
        )
    assert warehouse.table(CALL_LOG).read().select("city_name").distinct().count() == 10


def test_previous_snapshot_is_kept_until_daily_run_completes(spark, warehouse):
    service = make_scripted_service(warehouse, [[SUCCESS_REPLY]] * 6, daily_allowance=4)
    states = []
    for day, location_count in enumerate([1, 6, 6], start=1):
        run = Run(day, at(24 * day))
        fetch_run = replace(
            run, run_id=find_resumable_run_id(run.job_name, warehouse) or day
        )
        report = ingest_snapshot(
            places(spark, location_count),
            replace(service, run=fetch_run),
            warehouse,
            run,
        )
        states.append((report.succeeded, warehouse.table(SNAPSHOT).read().count()))
    assert states == [(True, 1), (False, 1), (True, 6)]
    assert find_resumable_run_id(RUN.job_name, warehouse) is None


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_replayed_fetch_outcomes_match_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = run_sql(statement("live_outcomes"), data_dir)
    outcomes_df = live_service_fetch(spark, data_dir).select(expected.column_names)
    assert_same_table(outcomes_df.toArrow(), expected)


def test_daily_job_ingests_from_live_service(spark, warehouse):
    service = make_scripted_service(warehouse, [[SUCCESS_REPLY], [Reply(404)]])
    report = ingest_snapshot(
        places(spark, 2), service, warehouse, RUN, policy=NO_BACKOFF_POLICY
    )
    assert (report.succeeded, report.failed_locations) == (True, 1)
    assert collect_sorted_tuples(
        warehouse.table(SNAPSHOT).read(), "city_name", "heat_index"
    ) == [("P0", 4.5)]


def test_incremental_fetch_requests_only_missing_days_per_city(spark, warehouse):
    replies_by_past_days = {
        days: Reply(200, body(range(24 * (9 - days), 24 * 9))) for days in (2, 7)
    }

    @contextmanager
    def stub_transport(endpoint):
        yield lambda parameters, timeout: replies_by_past_days[parameters["past_days"]]

    existing_rows = [
        make_reading("P0", 24 * 9 - 1),
        make_reading("P1", 24 * 7 + 3),
        make_reading("P3", -24 * 33 - 1),
    ]
    warehouse.table(HISTORY).replace(
        with_date(make_df(spark, "hourly_history", existing_rows))
    )
    run = Run(1, at(24 * 9 + 7), "extend")
    service = LiveService(
        Endpoint("unused", transport=stub_transport), warehouse.table(CALL_LOG), run
    )

    assert collect_sorted_tuples(
        fetch_new_hours(places(spark, 4), service, warehouse, run)
    ) == [
        ("P0", "up_to_date", 0, 0, 0),
        ("P1", "ok", 44, 44, 0),
        ("P2", "ok", 168, 168, 0),
        ("P3", "ok", 168, 168, 35),
    ]
    fetch_new_hours(places(spark, 4), service, warehouse, run)
    assert collect_sorted_tuples(warehouse.table(CALL_LOG).read(), "city_name") == [
        ("P1",),
        ("P2",),
        ("P3",),
    ]
    runs = collect_sorted_tuples(
        warehouse.table(RUNS).read(), "rows_loaded", "succeeded"
    )
    assert runs == [(0, True), (380, True)]
    assert collect_sorted_tuples(warehouse.table(BACKLOG).read()) == [
        ("P3", date(2024, 11, 29), date(2024, 11, 30)),
        ("P3", date(2024, 12, 1), date(2024, 12, 31)),
        ("P3", date(2025, 1, 1), date(2025, 1, 2)),
    ]


def test_simulated_incremental_run_completes_plan_exceeding_daily_quota(
    spark, tmp_path
):
    location_count = DAILY_CALL_QUOTA + 50
    hourly_variables = ",".join(RequestSettings().variables)
    locations = [
        location(f"P{n}", latitude=float(n % 2)) for n in range(location_count)
    ]
    parameters = {
        "hourly": hourly_variables,
        "past_days": 7,
        "forecast_days": 0,
        "timezone": "auto",
    }
    common_fields = {
        **parameters,
        "longitude": 2.0,
        "body": body([300], temperature_2m=[4.5]),
    }
    # Half of the locations succeed only on their final attempt.
    reply_specs = [(0.0, 1, 200), (1.0, 1, 503), (1.0, RetryPolicy().max_attempts, 200)]
    replies = [
        {
            **common_fields,
            "reply_id": n,
            "latitude": latitude,
            "attempt": attempt,
            "http_status": status,
        }
        for n, (latitude, attempt, status) in enumerate(reply_specs)
    ]
    data_dir = write_tables(
        tmp_path, {"locations": locations, "service_replies": replies}
    )
    result = collect_sorted_tuples(
        monitored_incremental_run(spark, data_dir),
        "status",
        "appended_rows",
        "is_stale",
    )
    assert Counter(result) == {("ok", 1, False): location_count}


def test_backfill_fetches_backlog_then_gaps_from_archive(spark, warehouse):
    def make_reply(start_date, end_date):
        return Reply(200, body(range(24 * (start_date.day - 1), 24 * end_date.day)))

    date_ranges = [
        (date(2025, 1, start), date(2025, 1, end)) for start, end in [(1, 2), (4, 4)]
    ]
    replies_by_range = {
        date_range: make_reply(*date_range) for date_range in date_ranges
    }

    @contextmanager
    def stub_transport(endpoint):
        yield lambda parameters, timeout: replies_by_range[
            parameters["start_date"], parameters["end_date"]
        ]

    history_table = warehouse.table(HISTORY)
    call_log = warehouse.table(CALL_LOG)
    existing_rows = [make_reading("P0", hour, fetched=0) for hour in range(48, 80)]
    history_table.replace(with_date(make_df(spark, "hourly_history", existing_rows)))
    backlog_df = spark.createDataFrame([("P0", *date_ranges[0])], BACKLOG.schema)
    warehouse.table(BACKLOG).append(backlog_df)
    service = LiveService(Endpoint("unused", transport=stub_transport), call_log, RUN)

    loaded = [
        fetch_missing_dates(places(spark, 1), service, warehouse, RUN, 2)
        for _ in range(3)
    ]
    assert loaded == [[date(2025, 1, 1)], [date(2025, 1, 1)], []]
    assert collect_sorted_tuples(warehouse.table(RUNS).read(), "rows_loaded") == [
        (0,),
        (24,),
        (48,),
    ]
    assert (
        collect_sorted_tuples(call_log.read(), "start_date", "end_date") == date_ranges
    )
    assert collect_sorted_tuples(history_table.read(), "timestamp") == [
        (at(hour),) for hour in range(96)
    ]


def test_retry_after_is_respected_up_to_max_delay(monkeypatch):
    delays = []
    replies = (Reply(429, retry_after_seconds=delay) for delay in (7, 0, 9999, 1))
    monkeypatch.setattr("time.sleep", delays.append)
    list(call_with_retries(lambda *_: next(replies), {"city_name": "A"}, RetryPolicy()))
    assert delays == [7, 1.0, 120]


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    list(call_with_retries(lambda *_: Reply(500), {"city_name": "A"}, RetryPolicy()))
    assert delays == [0.5, 1.0, 2.0]


def test_http_transport_sends_parameters_and_classifies_errors(monkeypatch):
    requests = pytest.importorskip("requests")
    errors = [
        requests.ConnectTimeout,
        requests.ConnectionError,
        requests.TooManyRedirects,
    ]

    def stub_send(adapter, request, timeout, **options):
        parameters = dict(parse_qsl(urlsplit(request.url).query))
        if "error" in parameters:
            raise errors[int(parameters["error"])]
        response = requests.Response()
        response.status_code = 200
        response.headers["Retry-After"] = "5"
        response.raw = io.BytesIO(f"{parameters['hourly']} °C {timeout}".encode())
        return response

    monkeypatch.setattr(requests.adapters.HTTPAdapter, "send", stub_send)
    with http_transport("https://weather.invalid/hours") as send:
        assert send({"hourly": "a,b"}, 30) == Reply(
            200, "a,b °C 30", retry_after_seconds=5
        )
        error_kinds = [send({"error": index}, 30).error_kind for index in range(3)]
    assert error_kinds == ["timeout", "connection", "other"]
