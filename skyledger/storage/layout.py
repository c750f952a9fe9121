"""Warehouse table definitions for batch jobs. Streaming jobs declare their own tables."""

from skyledger.schemas import (
    ATTEMPT_SCHEMA,
    BIGINT,
    BINARY,
    BOOLEAN,
    CAMPAIGN_DAY_SCHEMA,
    CITY_HOUR_SCHEMA,
    DATE,
    DATE_RANGE_SCHEMA,
    DOUBLE,
    ENRICHED_READING_SCHEMA,
    INGEST_RUN_SCHEMA,
    INPUT_SCHEMAS,
    INT,
    MONEY,
    READING_SCHEMA,
    STRING,
    TIMESTAMP,
    VARIABLES_SCHEMA,
    struct,
)
from skyledger.storage.table import TableSpec

DATED_READING_SCHEMA = struct(READING_SCHEMA, date=DATE)
REJECTION_SCHEMA = struct(
    response_id=BIGINT, city_name=STRING, fetched_at=TIMESTAMP, reason=STRING
)
REQUEST_OUTCOME_SCHEMA = struct(
    run_id=BIGINT,
    city_name=STRING,
    attempts=INT,
    response_id=BIGINT,
    http_status=INT,
    outcome=STRING,
)
DAY_SUMMARY_SCHEMA = struct(
    city_name=STRING,
    date=DATE,
    avg_temp_c=DOUBLE,
    min_temp_c=DOUBLE,
    max_temp_c=DOUBLE,
    temp_range_c=DOUBLE,
    avg_humidity_pct=DOUBLE,
    total_precipitation_mm=DOUBLE,
    avg_wind_speed_kmh=DOUBLE,
    max_wind_gust_kmh=DOUBLE,
    severe_weather_hours=BIGINT,
    avg_heat_index=DOUBLE,
)
EXTREME_HOUR_SCHEMA = struct(
    city_name=STRING,
    timestamp=TIMESTAMP,
    temperature_2m=DOUBLE,
    apparent_temperature=DOUBLE,
    wind_gusts_10m=DOUBLE,
    precipitation=DOUBLE,
    weather_code=BIGINT,
    heat_index=DOUBLE,
    is_severe_weather=BOOLEAN,
)

# Weather API calls. Only archive calls have a date range.
CALL_LOG = TableSpec(
    "call_log", struct(ATTEMPT_SCHEMA, DATE_RANGE_SCHEMA, date=DATE), "date"
)
ANSWERED_REQUESTS = TableSpec(
    "answered_requests",
    struct(REQUEST_OUTCOME_SCHEMA, fetched_at=TIMESTAMP, body=STRING),
)
FAILED_REQUESTS = TableSpec(
    "failed_requests", struct(REQUEST_OUTCOME_SCHEMA, fetched_at=TIMESTAMP)
)

# The daily snapshot and its reports.
SNAPSHOT = TableSpec("hourly_weather", ENRICHED_READING_SCHEMA)
SNAPSHOT_DAYS = TableSpec("daily_report", DAY_SUMMARY_SCHEMA)
SNAPSHOT_EXTREMES = TableSpec("extreme_report", EXTREME_HOUR_SCHEMA)
RUNS = TableSpec("ingest_runs", INGEST_RUN_SCHEMA)
FAILED_LOCATIONS = TableSpec(
    "failed_locations", struct(run_id=BIGINT, city_name=STRING, reason=STRING)
)
RUN_LOGS = TableSpec("run_logs", INPUT_SCHEMAS["run_logs"])

# The two history tiers, the backlog of archive requests, and tables derived from the history.
HISTORY = TableSpec(
    "hourly_history", DATED_READING_SCHEMA, "date", rows_per_file=100_000
)
LONG_TERM_HISTORY = TableSpec("long_term_history", DATED_READING_SCHEMA, "date")
BACKLOG = TableSpec("backlog", struct(struct(city_name=STRING), DATE_RANGE_SCHEMA))
VALID_READINGS = TableSpec("valid_readings", READING_SCHEMA)
QUARANTINED_READINGS = TableSpec(
    "quarantined_readings", struct(READING_SCHEMA, broken_rules=STRING)
)
REBUILT_HOURS = TableSpec(
    "rebuilt_hours",
    struct(struct(response_id=BIGINT, position=INT), ENRICHED_READING_SCHEMA),
)
READING_VERSIONS = TableSpec(
    "reading_versions",
    struct(
        struct(CITY_HOUR_SCHEMA, version=INT),
        struct(valid_from=TIMESTAMP, valid_to=TIMESTAMP, fetches=BIGINT),
        VARIABLES_SCHEMA,
    ),
)

# Enriched readings (one row per city and hour) and their aggregates.
ENRICHED_READINGS = TableSpec("enriched_readings", ENRICHED_READING_SCHEMA, "date")
DAILY_SUMMARY = TableSpec("daily_summary", DAY_SUMMARY_SCHEMA, "date")
AFFECTED_CITY_SKETCHES = TableSpec(
    "affected_city_sketches", struct(date=DATE, sketch=BINARY)
)

# Responses that could not be loaded.
REJECTED_RESPONSES = TableSpec("rejected_responses", REJECTION_SCHEMA)
REJECTED_RAW_LINES = TableSpec(
    "rejected_raw_lines", struct(REJECTION_SCHEMA, unreadable_line=STRING)
)
REJECTED_ARCHIVES = TableSpec(
    "rejected_archives", struct(REJECTION_SCHEMA, DATE_RANGE_SCHEMA)
)

# Ad spend.
CAMPAIGN_DAYS = TableSpec(
    "campaign_days",
    struct(
        CAMPAIGN_DAY_SCHEMA,
        first_synced_at=TIMESTAMP,
        first_spend=MONEY,
        first_conversions=BIGINT,
        restated=BOOLEAN,
    ),
    "date",
)
CHANNEL_SYNCS = TableSpec(
    "channel_syncs", struct(channel=STRING, last_synced_at=TIMESTAMP)
)
REJECTED_FEED_ROWS = TableSpec(
    "rejected_feed_rows",
    struct(channel=STRING, synced_at=TIMESTAMP, feed_row=STRING, reason=STRING),
)

TABLES = tuple(spec for spec in list(globals().values()) if isinstance(spec, TableSpec))
