"""Tests for API response validation and flattening. The malformed bodies are synthetic."""

from skyledger.operators.responses import (
    flatten_accepted_responses,
    validate_responses,
    screen_responses,
)
from tests.builders import (
    at,
    body,
    make_df,
    location,
    make_response,
    collect_sorted_tuples,
)

TIME_FIELD = '"time": ["2025-01-01T00:00"]'
VALID_BODY = f'{{"hourly": {{{TIME_FIELD}}}}}'

BODIES_BY_STATUS = {
    "invalid_json": [
        None,
        "",
        "{oops",
        "<html></html>",
        VALID_BODY[:-1],
        VALID_BODY.replace('"', "'"),
        VALID_BODY + " trailing",
        VALID_BODY + VALID_BODY,
        VALID_BODY + "," + VALID_BODY,
        VALID_BODY + "]}",
        VALID_BODY[:-1] + ",}",
    ],
    "bad_shape": [
        "null",
        "NaN",
        '"text"',
        f"[{VALID_BODY}]",
        '{"hourly": []}',
        '{"hourly": ""}',
        '{"hourly": "{}"}',
        '{"hourly": {"time": "[]"}}',
        f'{{"hourly": {{{TIME_FIELD}, "cloud_cover": 5, "precipitation": [NaN]}}}}',
        f'{{"hourly": {{{TIME_FIELD}, "time": 5}}}}',
        f'{{"hourly": {{{TIME_FIELD}, "time": "[]"}}}}',
        r'{"hourly": "\u007b}"}',
    ],
    "missing_hourly": [
        "{}",
        '{"Hourly": {}}',
        '{"hourly": null}',
        VALID_BODY[:-1] + ', "hourly": null}',
    ],
    "empty_time": ['{"hourly": {}}', '{"hourly": {"time": [], "cloud_cover": [1]}}'],
    "ragged_arrays": [f'{{"hourly": {{{TIME_FIELD}, "cloud_cover": []}}}}'],
    "bad_timestamp": [
        '{"hourly": {"time": [null]}}',
        '{"hourly": {"time": [20250101]}}',
    ],
    "ok": [
        f" \n{VALID_BODY}\n",
        '{"hourly": 5, ' + VALID_BODY[1:],
        '{"damage": 1, "end_of_body": "no", ' + VALID_BODY[1:],
        f'{{"hourly": {{"time": 5, {TIME_FIELD}}}}}',
        f'{{"hourly": {{{TIME_FIELD}, "precipitation": [NaN], "cloud_cover": null, "visibility": 3}}}}',
    ],
}


def test_validation_assigns_first_matching_status(spark):
    expected = {
        payload: status
        for status, payloads in BODIES_BY_STATUS.items()
        for payload in payloads
    }
    rows = [
        make_response(response_id, "A", payload)
        for response_id, payload in enumerate(expected)
    ]
    validated_df = validate_responses(make_df(spark, "api_responses", rows))
    assert dict(collect_sorted_tuples(validated_df, "body", "status")) == expected


def test_request_failure_takes_precedence_over_valid_body(spark):
    rows = [
        make_response(n, "A", VALID_BODY, http_status=code)
        for n, code in enumerate([None, 400, 399])
    ]
    validated_df = validate_responses(make_df(spark, "api_responses", rows))
    assert collect_sorted_tuples(validated_df, "response_id", "status", "records") == [
        (0, "request_failed", 0),
        (1, "request_failed", 0),
        (2, "ok", 1),
    ]


def test_flatten_keeps_rows_with_invalid_values_or_missing_variables(spark):
    payload = body(
        [0, 0, 1], temperature_2m=[1.5, "bad", " 2 "], weather_code=["95.0", 95.5, None]
    )
    rows = [
        make_response(1, "A", payload),
        make_response(1, "A", payload),
        make_response(2, "Unlisted", payload),
    ]
    locations_df = make_df(spark, "locations", [location("A", 7.0, 8.0)])
    hourly_df = flatten_accepted_responses(
        screen_responses(make_df(spark, "api_responses", rows), locations_df)
    )
    columns = (
        "position",
        "timestamp",
        "latitude",
        "temperature_2m",
        "weather_code",
        "cloud_cover",
    )
    assert collect_sorted_tuples(hourly_df, *columns) == [
        (0, at(0), 7.0, 1.5, 95, None),
        (1, at(0), 7.0, None, None, None),
        (2, at(1), 7.0, 2.0, None, None),
    ]
