"""Boundary tests for audits, gaps and drift using synthetic rows and hand-computed results."""

import json
from datetime import date
from math import inf, nan

from skyledger.operators import audits, drift, gaps
from skyledger.operators.responses import validate_responses
from skyledger.operators.rules import Range
from skyledger.schemas import VARIABLES
from tests.builders import (
    at,
    body,
    make_df,
    location,
    make_reading,
    make_response,
    collect_sorted_tuples,
)


def history(spark, rows):
    return make_df(spark, "hourly_history", rows)


def listed(spark, city_names):
    return make_df(spark, "locations", map(location, city_names))


def run_rate_responses(spark, rows):
    return validate_responses(make_df(spark, "api_responses", rows))


def test_only_columns_with_nulls_are_reported(spark):
    readings_df = history(
        spark, [make_reading("A", 0), *[make_reading("A", 1, cloud_cover=0.0)] * 3]
    )
    audit_df = audits.audit_nulls(readings_df.select("city_name", "cloud_cover"))
    assert collect_sorted_tuples(audit_df) == [("cloud_cover", 1, 4, 0.25)]


def test_range_audit_uses_inclusive_bounds_and_flags_infinity(spark):
    values = [
        ("A", 0.0),
        ("A", 100.0),
        ("A", nan),
        ("B", -0.1),
        ("B", inf),
        ("C", None),
    ]
    readings_df = history(
        spark, [make_reading(city, 0, cloud_cover=value) for city, value in values]
    )
    audit_df = audits.audit_ranges(readings_df, {"cloud_cover": Range(0, 100)})
    assert collect_sorted_tuples(audit_df) == [("cloud_cover", 4, 1, 1, 1, -0.1, inf)]


def test_required_column_audit_fails_for_unknown_cities_and_invalid_timestamps(spark):
    invalid_times_body = json.dumps({"hourly": {"time": ["2025-01-01", "noon", None]}})
    responses_df = run_rate_responses(
        spark,
        [make_response(1, "A", invalid_times_body), make_response(2, "B", body([0]))]
        * 2,
    )
    audit_df = audits.audit_required_columns(responses_df, listed(spark, "A"))
    failures = collect_sorted_tuples(
        audit_df.filter("NOT passed"), "column_name", "null_rows", "checked_rows"
    )
    assert failures == [
        ("date", 2, 4),
        ("hour", 2, 4),
        ("latitude", 1, 4),
        ("longitude", 1, 4),
        ("timestamp", 2, 4),
    ]


def test_exactly_25_hours_is_fresh_and_table_freshness_includes_unknown_cities(spark):
    readings_df = history(
        spark,
        [
            make_reading("A", 0, 5),
            make_reading("B", 0, 4.999),
            make_reading("Other", 0, 6),
        ],
    )
    for now, stale_flags in ((30, [False, True, True]), (31, [True, True, True])):
        freshness_df = audits.check_freshness(
            listed(spark, "ABC"), readings_df, at(now)
        )
        expected = [
            (city, is_stale, False)
            for city, is_stale in zip("ABC", stale_flags, strict=True)
        ]
        assert (
            collect_sorted_tuples(freshness_df, "city_name", "is_stale", "table_stale")
            == expected
        )


def test_duplicate_hour_does_not_mask_missing_hour(spark):
    hours = {"A": [0, 1], "B": [0, 0], "C": [0, 1, 1]}
    readings_df = history(
        spark, [make_reading(city, hour) for city in hours for hour in hours[city]]
    )
    counts_df = audits.reconcile_locations(
        listed(spark, "ABCD"), readings_df, expected=2
    )
    assert collect_sorted_tuples(counts_df, "city_name", "difference", "status") == [
        ("A", 0, "complete"),
        ("B", 0, "short"),
        ("C", 1, "excess"),
        ("D", -2, "absent"),
    ]


def test_reported_row_counts_are_reconciled_by_fetch_timestamp(spark):
    reported_counts = [(1, 1), (1, 1), (2, 3), (3, 1), (4, None)]
    runs_df = make_df(
        spark,
        "ingest_runs",
        [{"fetched_at": at(t), "rows_loaded": n} for t, n in reported_counts],
    )
    readings_df = history(
        spark, [make_reading("A", 0, fetch_hour) for fetch_hour in (1, 2, 3, 4)] * 2
    )
    statuses = [
        row[1]
        for row in collect_sorted_tuples(
            audits.verify_loads(runs_df, readings_df), "fetched_at", "status"
        )
    ]
    assert statuses == ["match", "short", "excess", "unreported"]


def test_snapshot_diff_counts_update_to_null_as_change(spark):
    old_rows = [
        make_reading("A", 0),
        make_reading("A", 1, cloud_cover=1.0),
        make_reading("A", 2),
        make_reading("B", 0),
    ]
    new_rows = [
        make_reading("A", 1),
        make_reading("A", 2, fetched=9),
        make_reading("A", 3),
    ]
    diff_df = audits.diff_snapshots(history(spark, old_rows), history(spark, new_rows))
    assert collect_sorted_tuples(diff_df) == [
        ("A", 1, 1, 1, 1, False),
        ("B", 0, 1, 0, 0, True),
    ]


def test_detects_gaps_over_one_hour_within_and_across_blocks(spark):
    readings_df = history(
        spark, [make_reading("A", hour) for hour in (0, 1, 1, 2.5, 500.5)]
    )
    assert collect_sorted_tuples(gaps.find_gaps(readings_df)) == [
        ("A", at(1), at(2.5), 1),
        ("A", at(2.5), at(500.5), 497),
    ]


def test_interpolates_only_gaps_up_to_six_hours(spark):
    temp_by_hour = {0: 0.0, 1: None, 6: 1.0, 13: 2.0}
    readings_df = history(
        spark,
        [make_reading("A", hour, temperature_2m=t) for hour, t in temp_by_hour.items()],
    )
    assert collect_sorted_tuples(
        gaps.interpolate_gaps(readings_df), "filled_value", "had_reading"
    ) == [
        (0.167, True),
        *[(value, False) for value in (0.333, 0.5, 0.667, 0.833)],
    ]


def test_value_is_flagged_as_stuck_at_six_consecutive_hours(spark):
    hours = [*range(165, 171), *range(172, 177)]
    readings_df = history(
        spark, [make_reading("A", hour, pressure_msl=990.0) for hour in hours]
    )
    assert collect_sorted_tuples(gaps.find_stuck_values(readings_df)) == [
        ("A", "pressure_msl", at(165), at(170), 6, 990)
    ]


def test_schema_drift_reports_missing_and_unknown_variables_and_unit_mismatches(spark):
    document = json.loads(
        body([0], **dict.fromkeys(VARIABLES[1:], [None]), uv_index=[1])
    )
    document["hourly_units"] = {"precipitation": "inch", "cloud_cover": "%"}
    drift_df = drift.find_schema_drift(
        run_rate_responses(spark, [make_response(1, "A", json.dumps(document), 0)] * 2)
    )
    assert collect_sorted_tuples(
        drift_df, "date", "variable_name", "finding", "responses"
    ) == [
        (date(2025, 1, 1), "precipitation", "unit", 1),
        (date(2025, 1, 1), "temperature_2m", "absent", 1),
        (date(2025, 1, 1), "uv_index", "unknown", 1),
    ]


def test_nulls_are_counted_by_cause(spark):
    mixed_body = body(range(5), cloud_cover=[1, "2", None, "junk", nan])
    responses = [
        make_response(1, "A", mixed_body),
        make_response(2, "A", body([0])),
        make_response(3, "B", mixed_body),
    ]
    null_counts_df = drift.count_nulls_by_cause(
        run_rate_responses(spark, responses), listed(spark, "A")
    )
    assert collect_sorted_tuples(null_counts_df.filter("kept > 0")) == [
        ("cloud_cover", 6, 2, 1, 1, 2)
    ]
