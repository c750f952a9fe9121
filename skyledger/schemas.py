"""Column names and explicit schemas. The library never infers a schema from data."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
MONEY = DecimalType(18, 2)
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **columns: DataType) -> StructType:
    """Return a schema with the fields of ``bases`` followed by ``columns``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(*column) for column in columns.items()]
    )


# The eight measures in stored column order, mapped to the unit expected from the API.
MEASURE_UNITS = {
    "temperature_2m": "°C",
    "apparent_temperature": "°C",
    "relative_humidity_2m": "%",
    "precipitation": "mm",
    "wind_speed_10m": "km/h",
    "wind_gusts_10m": "km/h",
    "pressure_msl": "hPa",
    "cloud_cover": "%",
}
MEASURES = tuple(MEASURE_UNITS)
VARIABLES = (*MEASURES, "weather_code")

HOUR_KEY = ["city_name", "timestamp"]
DAY_KEY = ["city_name", "date"]
REQUEST_KEY = ["run_id", "city_name"]
CAMPAIGN_DAY_KEY = ["campaign_id", "date", "channel"]

CITY_HOUR_SCHEMA = struct(city_name=STRING, timestamp=TIMESTAMP)
DATE_RANGE_SCHEMA = struct(start_date=DATE, end_date=DATE)
LOCATION = struct(city_name=STRING, latitude=DOUBLE, longitude=DOUBLE)
VARIABLES_SCHEMA = struct(**dict.fromkeys(MEASURES, DOUBLE), weather_code=BIGINT)
READING_SCHEMA = struct(
    struct(LOCATION, timestamp=TIMESTAMP), VARIABLES_SCHEMA, fetched_at=TIMESTAMP
)

READING_WITH_INDICATORS_SCHEMA = struct(
    struct(LOCATION, timestamp=TIMESTAMP),
    VARIABLES_SCHEMA,
    heat_index=DOUBLE,
    is_severe_weather=BOOLEAN,
    fetched_at=TIMESTAMP,
)

ENRICHED_READING_SCHEMA = struct(
    struct(LOCATION, timestamp=TIMESTAMP, date=DATE, hour=BIGINT),
    VARIABLES_SCHEMA,
    heat_index=DOUBLE,
    temp_deviation_from_daily_mean=DOUBLE,
    is_severe_weather=BOOLEAN,
    fetched_at=TIMESTAMP,
)

# Parquet columns are always read back as nullable, so loads check these for nulls explicitly.
REQUIRED_COLUMNS = (
    "city_name",
    "latitude",
    "longitude",
    "timestamp",
    "date",
    "hour",
    "fetched_at",
)

REQUEST_PARAMETERS_SCHEMA = struct(
    latitude=DOUBLE,
    longitude=DOUBLE,
    hourly=STRING,
    past_days=INT,
    forecast_days=INT,
    timezone=STRING,
)

ATTEMPT_SCHEMA = struct(
    response_id=BIGINT,
    run_id=BIGINT,
    city_name=STRING,
    fetched_at=TIMESTAMP,
    attempt=INT,
    elapsed_ms=INT,
    http_status=INT,
    error_kind=STRING,
    body=STRING,
)

INGEST_RUN_SCHEMA = struct(
    run_id=BIGINT,
    job_name=STRING,
    started_at=TIMESTAMP,
    fetched_at=TIMESTAMP,
    run_seconds=DOUBLE,
    locations=BIGINT,
    failed_locations=BIGINT,
    rows_loaded=BIGINT,
    succeeded=BOOLEAN,
)

CAMPAIGN_DAY_SCHEMA = struct(
    channel=STRING,
    campaign_id=BIGINT,
    date=DATE,
    account_id=BIGINT,
    advertiser=STRING,
    campaign=STRING,
    spend=MONEY,
    impressions=BIGINT,
    link_clicks=BIGINT,
    conversions=BIGINT,
    synced_at=TIMESTAMP,
)

INPUT_SCHEMAS = {
    "locations": LOCATION,
    "api_responses": ATTEMPT_SCHEMA,
    "archive_responses": struct(
        response_id=BIGINT,
        city_name=STRING,
        start_date=DATE,
        end_date=DATE,
        fetched_at=TIMESTAMP,
        http_status=INT,
        body=STRING,
    ),
    "service_replies": struct(
        struct(reply_id=BIGINT),
        REQUEST_PARAMETERS_SCHEMA,
        attempt=INT,
        elapsed_ms=INT,
        http_status=INT,
        error_kind=STRING,
        body=STRING,
    ),
    "hourly_history": READING_SCHEMA,
    "ingest_runs": INGEST_RUN_SCHEMA,
    "run_logs": struct(run_id=BIGINT, line_no=INT, line=STRING),
    "range_rules": struct(variable_name=STRING, min_value=DOUBLE, max_value=DOUBLE),
    "ad_accounts": struct(account_id=BIGINT, channel=STRING, advertiser=STRING),
    "search_ad_feed": struct(
        customer_id=BIGINT,
        campaign_id=BIGINT,
        campaign_name=STRING,
        report_date=DATE,
        metrics=struct(
            cost_micros=BIGINT,
            impressions=BIGINT,
            interactions=BIGINT,
            conversions=BIGINT,
        ),
        synced_at=TIMESTAMP,
    ),
    "social_ad_feed": struct(
        ad_account_id=BIGINT,
        campaign_id=BIGINT,
        campaign_title=STRING,
        date_start=STRING,
        amount_spent=STRING,
        times_shown=BIGINT,
        actions=ArrayType(struct(action_type=STRING, total=BIGINT)),
        pulled_at=TIMESTAMP,
    ),
    "assistant_questions": struct(
        question_id=BIGINT,
        user_id=BIGINT,
        asked_at=TIMESTAMP,
        question=STRING,
        outcome=STRING,
        advertiser=STRING,
        channel=STRING,
        start_date=DATE,
        end_date=DATE,
    ),
}
