"""Fuzz tests comparing decoding with Python's JSON parser on corrupted synthetic bodies."""

import json
import math
import re
from datetime import UTC, datetime
from random import Random

from skyledger.operators.responses import flatten_hours, validate_responses
from skyledger.schemas import MEASURES, VARIABLES
from tests.builders import body, make_df, make_response, collect_sorted_tuples

JSON_VALUES = [
    *[
        "null",
        "true",
        "NaN",
        "0",
        "-1.5",
        "95.0",
        "1e999",
        "9" * 19,
        "[]",
        "{}",
        "[1, 2]",
    ],
    *['["2025-01-01", "2025-01-02"]', '["x", null]', '{"time": ["2025-01-01"]}'],
    *map(
        json.dumps,
        ["", "7", " 7 ", "NaN", "[1]", "{}", "hourly", "time", "weather_code"],
    ),
    *map(json.dumps, ["2025-01-01", "2025-02-29T00:00", "2025-01-01T00:00:60"]),
    *map(
        json.dumps,
        [f"2025-01-01T05:30{zone}" for zone in ("Z", "-00:30", "-23:59", "+24:00")],
    ),
]
JSON_KEYS = [
    "hourly",
    "time",
    "precipitation",
    "weather_code",
    "damage",
    "end_of_body",
    "items",
]
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d(T\d\d:\d\d(:\d\d)?(Z|[+-]\d\d:\d\d)?)?"
)


def make_corrupted_body(rng):
    text = body([0, 1], precipitation=[0.5, None], weather_code=[3, 95])
    for _ in range(rng.randint(1, 3)):
        value = rng.choice(JSON_VALUES)
        key = rng.choice(JSON_KEYS)
        mutations = {
            r'"[^"]*"|[\w.]+': value,
            r"\[[^][]*]|{[^{}]*}": value,
            r"(?<={)": f'"{key}": {value}, ',
            r"(?=})": f', "{key}": {value}',
            r"[][{},]|\Z": rng.choice([*"{}[],: '\\", value]),
        }
        pattern = rng.choice(list(mutations))
        spans = [match.span() for match in re.finditer(pattern, text)]
        start, end = rng.choice(spans or [(0, 0)])
        text = text[:start] + mutations[pattern] + text[end:]
    return text


def parse_timestamp(value):
    try:
        parsed = (
            datetime.fromisoformat(value)
            if TIMESTAMP_PATTERN.fullmatch(value)
            else None
        )
    except (TypeError, ValueError):
        return None
    return parsed and parsed.replace(tzinfo=parsed.tzinfo or UTC)


def cast_value(name, value):
    if isinstance(value, str) and value.strip().isdigit():
        value = int(value)
    if type(value) not in (int, float) or not math.isfinite(value):
        return None
    if name in MEASURES:
        return float(value)
    return int(value) if value == int(value) and abs(value) < 2**63 else None


def decode(text):
    """Return the expected validation status and hourly rows for a response body."""
    try:
        document = json.loads(text)
    except ValueError:
        return "invalid_json", []
    if not isinstance(document, dict) or not isinstance(
        document.get("hourly"), dict | None
    ):
        return "bad_shape", []
    if (hourly := document.get("hourly")) is None:
        return "missing_hourly", []
    series = {
        name: hourly[name]
        for name in ("time", *VARIABLES)
        if hourly.get(name) is not None
    }
    if not all(isinstance(values, list) for values in series.values()):
        return "bad_shape", []
    if not (times := [parse_timestamp(element) for element in series.get("time", [])]):
        return "empty_time", []
    if any(len(values) != len(times) for values in series.values()):
        return "ragged_arrays", []
    if None in times:
        return "bad_timestamp", []
    nulls = [None] * len(times)
    columns = [
        [cast_value(name, element) for element in series.get(name, nulls)]
        for name in VARIABLES
    ]
    return "ok", list(zip(range(len(times)), times, *columns, strict=True))


def test_statuses_and_rows_match_reference_parser(spark):
    rng = Random(6)
    bodies = list(dict.fromkeys(make_corrupted_body(rng) for _ in range(10_000)))
    rows = [
        make_response(response_id, "A", text) for response_id, text in enumerate(bodies)
    ]
    validated_df = validate_responses(make_df(spark, "api_responses", rows))

    statuses = collect_sorted_tuples(validated_df, "body", "status")
    assert [
        (text, status) for text, status in statuses if status != decode(text)[0]
    ] == []
    assert len({status for _, status in statuses}) == 7
    hourly_df = flatten_hours(validated_df.filter("status = 'ok'"))
    assert collect_sorted_tuples(
        hourly_df, "response_id", "position", "timestamp", *VARIABLES
    ) == [
        (response_id, *row)
        for response_id, text in enumerate(bodies)
        for row in decode(text)[1]
    ]


def test_unquoted_infinities_and_injected_end_markers_are_invalid_json(spark):
    valid_body = body([0], precipitation=[1.5])
    tokens = ["+INF", "-INF", "INF", "Infinity", "+Infinity", "-Infinity"]
    expected = {valid_body.replace("1.5", token): "invalid_json" for token in tokens}
    expected |= {
        valid_body.replace("1.5", token): "ok" for token in ["NaN", '"Infinity"']
    }
    expected |= {valid_body + ',{"end_of_body":true}]}': "invalid_json"}
    expected |= {valid_body.replace("time", "tIme"): "empty_time"}
    validated_df = validate_responses(
        make_df(spark, "api_responses", [make_response(1, "A", t) for t in expected])
    )
    assert dict(collect_sorted_tuples(validated_df, "body", "status")) == expected
