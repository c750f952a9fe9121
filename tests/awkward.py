"""A small dataset covering every edge case that the input tables allow.

All data is synthetic, including the corrupted response bodies, log lines and questions. It includes
off-the-hour readings, runs that cross time block boundaries, ties, values exactly on thresholds,
and locations at the poles and the antimeridian.
"""

import json
from datetime import date, timedelta
from itertools import product
from math import inf, nan
from random import Random

from skyledger.schemas import MEASURES, VARIABLES
from skyledger.settings import RequestSettings
from tests.builders import at, location, make_reading, make_response

LOCATIONS = [
    location("Aville", 10.0, 20.0),
    location("aville", 10.0, 20.0),
    location("Aville ", 10.1, 20.0),
    location("Béton \U0001f327", 10.2, 20.1),
    location("Béton ～", 10.5, 20.3),
    location("East, O'Date", -16.0, 179.99),
    location("West/Date", -16.0, -179.95),
    location("Pole A", 90.0, 0.0),
    location("Pole B", 89.95, 180.0),
    location("Nowhere", 95.0, 20.0),
    location("Unknown", nan, 20.0),
    *[location(f"Stack {index}", 10.3, 20.2) for index in range(8)],
]
CITIES = [row["city_name"] for row in LOCATIONS[:12]] + ["Unlisted"]

RULES = [
    {"variable_name": "temperature_2m", "min_value": -60.0, "max_value": 60.0},
    {"variable_name": "relative_humidity_2m", "min_value": nan, "max_value": 100.0},
    {"variable_name": "precipitation", "min_value": 0.0},
    {"variable_name": "pressure_msl", "min_value": 860.0, "max_value": nan},
    {"variable_name": "cloud_cover", "min_value": 60.0, "max_value": 40.0},
    {"variable_name": "weather_code", "min_value": 0.0, "max_value": 98.5},
    {"variable_name": "Wind_Speed_10m", "min_value": 0.0, "max_value": 1.0},
]

_SAMPLE_VALUES = {
    "temperature_2m": [26.9, 27.0, 27.05, 28.25, 30.0, 12.35, -0.05, 60.0, -999.0],
    "apparent_temperature": [20.0, 31.5, -3.3],
    "relative_humidity_2m": [39.0, 40.0, 85.5, 100.0, 104.0],
    "precipitation": [0.0, 0.0, 0.005, 0.125, 5.0, 5.1, -999.0, 2e6],
    "wind_speed_10m": [0.0, 3.25, 18.0],
    "wind_gusts_10m": [10.0, 20.0, 50.0, 50.1, 999.9],
    "pressure_msl": [860.0, 1000.001, 1013.25, 0.0],
    "cloud_cover": [0.0, 50.0, 127.0],
    "weather_code": [0, 3, 64, 65, 95, 99, 100, -1],
}

# Time blocks start at hours -600 and 168, so these ranges cross block boundaries.
_HOUR_RANGES = [range(-620, -560), range(160, 250)]


def _generate_history(rng: Random) -> list[dict]:
    def sample_value(name: str) -> float | None:
        missing_values = [None, nan, inf, -inf] if name in MEASURES else [None]
        return rng.choice(
            missing_values if rng.random() < 0.15 else _SAMPLE_VALUES[name]
        )

    rows = [make_reading("Aville", -500_000.25, temperature_2m=1.0, weather_code=70)]
    for city in CITIES:
        values = {name: sample_value(name) for name in VARIABLES}
        for hour in (
            hour
            for hour_range in _HOUR_RANGES
            for hour in hour_range
            if rng.random() > 0.1
        ):
            for offset in [0, 0.5, 0.2501][: rng.choice([1, 1, 1, 1, 2, 3])]:
                values |= {
                    name: sample_value(name)
                    for name in VARIABLES
                    if rng.random() < 0.25
                }
                for _ in range(rng.choice([1, 1, 2, 4])):
                    revisions = {
                        name: sample_value(name)
                        for name in VARIABLES
                        if rng.random() < 0.03
                    }
                    row = make_reading(
                        city, hour + offset, rng.choice([260, 270, 294.5]), **values
                    )
                    rows.append(
                        row | revisions | {"latitude": rng.choice([1.0] * 9 + [1.5])}
                    )
        for day in range(-14, 7):
            temperature = rng.choice(
                [20.0, 20.0, 20.5, 21.0, 19.5, 35.0 if day > 0 else 20.1]
            )
            rows.append(
                make_reading(city, 24 * day + 9, 250, temperature_2m=temperature)
            )
    return rows


_INVALID_VALUES = ["", "n/a", "1,5", "1d", "NaN", True, [1]]
_ARRAY_ELEMENTS = [None, nan, "12.5", " 7 ", "95.0", 95.5, "1e2", *_INVALID_VALUES]
_TIMESTAMP_FORMATS = [
    "%Y-%m-%dT%H:%M:%S",
    "%Y-%m-%dT%H:%MZ",
    "%Y-%m-%dT%H:%M-03:30",
    "%Y-%m-%d",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2025-02-30T00:00",
    "2025-01-10 03:00",
    "2025-01-10T24:00",
    5,
]


def _generate_body(rng: Random, hours: range) -> str | None:
    timestamp_format = rng.choice(["%Y-%m-%dT%H:%M"] * 6 + _TIMESTAMP_FORMATS)
    hourly = {"time": [format(at(hour), timestamp_format) for hour in hours]}
    corruption_rate = rng.choice([0, 0, 0.1])
    for name in rng.sample(VARIABLES, rng.choice([9, 9, 7])):
        value_pools = [
            _ARRAY_ELEMENTS if rng.random() < corruption_rate else _SAMPLE_VALUES[name]
            for _ in hours
        ]
        hourly[name] = [rng.choice(pool) for pool in value_pools]
    hourly_overrides = [
        {"time": [*hourly["time"][1:], rng.choice(_INVALID_TIMESTAMPS)]},
        {"time": rng.choice([None, [], "[]", {}])},
        {"cloud_cover": rng.choice([None, [], [1], 5])},
        {"Temperature_2m": [1], "visibility": None},
    ]
    payload = {
        "utc_offset_seconds": rng.choice(
            [0, 3600, -16200, 86400, 86401, 60.0, "60", None]
        ),
        "hourly_units": rng.choice(
            [{"precipitation": "inch", "cloud_cover": 1}, {}, "mm"]
        ),
        "hourly": hourly | rng.choice(hourly_overrides + [{}] * 14),
    }
    body = json.dumps(payload)
    malformed_bodies = [
        None,
        "",
        "null",
        body[:40],
        body + " x",
        f"[{body}]",
        body.replace('"', "'"),
    ]
    duplicate_key_bodies = [
        '{"hourly": 5, ' + body[1:],
        body[:-1] + ', "hourly": null}',
    ]
    return rng.choice(malformed_bodies + duplicate_key_bodies + [body] * 40)


def _generate_api_responses(rng: Random) -> list[dict]:
    outcomes = [(200, None)] * 12 + [
        (304, None),
        (429, None),
        (503, None),
        (404, None),
        (501, None),
    ]
    outcomes += [
        (None, "timeout"),
        (None, "connection"),
        (None, "Timeout"),
        (None, None),
    ]
    rows = []
    for run_id, fetched_hour in enumerate([270, 300.2, 300.2, 300.9]):
        for city in rng.sample(CITIES, 11):
            for attempt in rng.choice([[1], [1], [1, 2], [2, 2], [1, 2, 3, 4, 5]]):
                status, error = rng.choice(outcomes[12:] if attempt > 2 else outcomes)
                body = _generate_body(rng, range(236 + run_id, 256 + run_id))
                outcome = {
                    "http_status": status,
                    "error_kind": error,
                    "attempt": attempt,
                }
                timing = {"run_id": run_id, "elapsed_ms": rng.choice([None, 10, 333])}
                rows.append(
                    make_response(
                        len(rows), city, body, fetched_hour, **outcome, **timing
                    )
                )
    return rows + rng.sample(rows, 10)


def _generate_service_replies(rng: Random) -> list[dict]:
    outcomes = [(200, None)] * 6 + [
        (503, None),
        (404, None),
        (None, "connection"),
        (None, None),
    ]
    settings, rows = RequestSettings(), []
    for location_row, past_days in product(LOCATIONS[:11], range(1, 8)):
        request_params = {
            "hourly": ",".join(settings.variables),
            "past_days": past_days,
            "forecast_days": 0,
        }
        for attempt in rng.choice([[], [1], [1], [2], [1, 1], [3, 1, 5]]):
            status, error = rng.choice(outcomes)
            reply = {"reply_id": len(rows), "http_status": status, "error_kind": error}
            timing = {
                "attempt": attempt,
                "elapsed_ms": rng.choice([None, 9, 30_000, 30_001]),
            }
            body = _generate_body(rng, range(240, 260))
            rows.append(
                {
                    "timezone": "auto",
                    "body": body,
                    **location_row,
                    **request_params,
                    **reply,
                    **timing,
                }
            )
    return rows


def _generate_archive_responses(rng: Random) -> list[dict]:
    periods = [
        (date(2024, 12, 8), range(-580, -540)),
        (date(2025, 1, 9), range(180, 230)),
    ]
    rows = []
    for city in CITIES * 2:
        start_date, hours = rng.choice(periods)
        date_range = {
            "start_date": start_date,
            "end_date": start_date + timedelta(days=rng.choice([0, 1])),
        }
        body = _generate_body(rng, hours)
        rows.append(
            make_response(
                len(rows), city, body, rng.choice([265, 270, 400]), **date_range
            )
        )
    return rows + rows[:3]


def _generate_ingest_runs(rng: Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "job_name": rng.choice(["daily", "Daily", "refresh"]),
            "started_at": at(rng.randrange(60) * 12.5 + rng.choice([0, 0, 1e-6])),
            "fetched_at": rng.choice([None, at(260), at(270), at(run_id)]),
            "run_seconds": rng.choice([None, nan, inf, 1.5, 20.25]),
            "locations": rng.choice([None, 0, 5]),
            "failed_locations": rng.choice([None, 0, 2]),
            "rows_loaded": rng.choice([None, 0, 168]),
            "succeeded": rng.choice([True, True, False, None]),
        }
        for run_id in range(150)
    ]


def _generate_run_logs(rng: Random) -> list[dict]:
    lines = [
        "2025-01-01 06:00:00  INFO   ingest  run opened: 3 places",
        "2025-01-01 06:00:07  INFO  ingest  run opened again",
        "2025-01-01 06:00:09  INFO  ingest    run closed: ok",
        "2025-01-01 05:00:00  INFO  ingest  run closed: ok ",
        "2025-01-01 06:00:02  ERROR  ingest.load  two  spaces\nand a second line ",
        "2025-01-01 06:00:03  ERROR  ingest  ",
        "2025-01-01 06:00:03  ERROR  ingest",
        "2025-01-01 06:00:04  WARNING  ingest  upstream ERROR",
        "2025-02-30 06:00:05  ERROR  ingest  no such day",
        "2025-01-01 06:00:05  Error  ingest  mixed case",
        " 2025-01-01 06:00:05  ERROR  ingest  indented",
        "    at frame 1",
        "",
    ]
    rows = [
        {"run_id": run_id, "line_no": line_no, "line": rng.choice(lines)}
        for run_id in range(135, 160)
        for line_no in rng.sample(range(1, 50_000, 1000), rng.choice([1, 5, 30]))
    ]
    return rows + rng.sample(rows, 20)


ADVERTISERS = ["Ox & Daughters", "ox & daughters", "Über Gärten", "The 7 Cycles", "42"]
ACCOUNTS = [
    {
        "account_id": account_id,
        "channel": channel,
        "advertiser": ADVERTISERS[account_id % 5],
    }
    for account_id, channel in enumerate(["search", "social"] * 5 + ["Search"])
]


def _generate_feeds(rng: Random) -> tuple[list[dict], list[dict]]:
    amounts = ["41.07", " 3 ", "-0.005", "2.675", "", "1e3", "+4", ".5", "9" * 17, None]
    action_types = ["link_click", "purchase", "lead", "Lead", None]
    count_metrics = ("impressions", "interactions", "conversions")
    search_rows, social_rows = [], []
    for campaign_id, day, sync_index in {
        tuple(rng.choices(range(20), k=3)) for _ in range(900)
    }:
        report_date = date(2024, 12, 23) + timedelta(days=day)
        synced_at = at(sync_index * 14)
        account_id = rng.choice([campaign_id % 13] * 5 + [0, 1])
        campaign_name = rng.choice([None, "Sale", f"Sale {sync_index}"])
        metrics = {
            "cost_micros": rng.choice([None, 0, 5_000, -5_000, 1_234_999]),
            **{metric: rng.choice([None, 0, 3]) for metric in count_metrics},
        }
        actions = [
            {"action_type": rng.choice(action_types), "total": n} for n in (1, None, 4)
        ]
        search_rows.append(
            {
                "customer_id": account_id,
                "campaign_id": campaign_id,
                "campaign_name": campaign_name,
                "report_date": report_date,
                "metrics": rng.choice([metrics] * 9 + [None]),
                "synced_at": synced_at,
            }
        )
        social_rows.append(
            {
                "ad_account_id": account_id,
                "campaign_id": campaign_id,
                "campaign_title": campaign_name,
                "date_start": rng.choice(["{}"] * 20 + ["{} ", "{}T00"]).format(
                    report_date
                ),
                "amount_spent": rng.choice(amounts),
                "times_shown": rng.choice([None, 10]),
                "actions": rng.choice([None, [], actions, [None, *actions]]),
                "pulled_at": synced_at,
            }
        )
    return search_rows + search_rows[:30], social_rows + social_rows[:30]


def _generate_questions(rng: Random) -> list[dict]:
    templates = [
        "How is {} doing overall?",
        "WHY did  {} fall 🙏",
        "{}",
        "",
        "the 7 days, the_end",
    ]
    rows = []
    for question_id in range(200):
        start_date = date(2024, 12, 20) + timedelta(days=rng.randrange(25))
        end_date = rng.choice(
            [start_date + timedelta(days=n) for n in (-1, 0, 6, 30)] + [date.max, None]
        )
        question = rng.choice(templates).format(rng.choice(ADVERTISERS))
        rows.append(
            {
                "question_id": question_id,
                "user_id": rng.choice([None, 1, 2, 3]),
                "asked_at": at(rng.randrange(-24, 300)),
                "question": rng.choice([question] * 9 + [None]),
                "outcome": rng.choice(["answered"] * 5 + ["failed", "Answered", None]),
                "advertiser": rng.choice([*ADVERTISERS, "Stranger", None]),
                "channel": rng.choice(["search", "social", "Search", None]),
                "start_date": start_date,
                "end_date": end_date,
            }
        )
    return rows


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate edge-case rows for all input tables, keyed by table name."""
    rng = Random(seed)
    search_rows, social_rows = _generate_feeds(rng)
    history_rows = _generate_history(rng)
    return {
        "locations": LOCATIONS,
        "range_rules": RULES,
        "hourly_history": rng.sample(history_rows, len(history_rows)),
        "api_responses": _generate_api_responses(rng),
        "archive_responses": _generate_archive_responses(rng),
        "ingest_runs": _generate_ingest_runs(rng),
        "run_logs": _generate_run_logs(rng),
        "ad_accounts": ACCOUNTS,
        "search_ad_feed": search_rows,
        "social_ad_feed": social_rows,
        "assistant_questions": _generate_questions(rng),
        "service_replies": _generate_service_replies(rng),
    }
