"""Validate weather API responses and flatten the valid ones into hourly rows."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.exact import finite
from skyledger.functions.parsing import parse_instants
from skyledger.operators.decoding import decode_bodies
from skyledger.schemas import MEASURES, READING_SCHEMA, VARIABLES

FLATTENED_COLUMNS = ["response_id", "position", *READING_SCHEMA.names]

# The statuses of responses that have a time array, and of those that have an hourly object.
STATUSES_WITH_RECORDS = ("ragged_arrays", "bad_timestamp", "ok")
FETCHED_STATUSES = ("empty_time", *STATUSES_WITH_RECORDS)


def validate_responses(
    responses: DataFrame, variables: Collection[str] = VARIABLES
) -> DataFrame:
    """Decode each ``body`` without a shuffle and record its first validation failure, if any.

    ``status`` is ``request_failed``, ``invalid_json``, ``bad_shape``, ``missing_hourly``,
    ``empty_time``, ``ragged_arrays``, ``bad_timestamp`` or ``ok``, and ``records`` is the length
    of the time array. ``times`` and the nine variables are arrays as in ``decode_bodies``.
    """
    is_http_success = F.col("http_status") < 400
    decoded = (
        decode_bodies(responses, F.when(is_http_success, F.col("body")), variables)
        .select("*", "hourly.*")
        .withColumn("times", parse_instants(F.col("time")))
    )
    time_length = F.array_size("time")
    is_ragged = F.exists(
        F.array(*map(F.array_size, VARIABLES)), lambda size: size != time_length
    )
    status = (
        F.when(~is_http_success.eqNullSafe(True), "request_failed")
        .when(F.isnull("body"), "invalid_json")
        .when(F.isnotnull("defect"), F.col("defect"))
        .when(F.isnull("hourly"), "missing_hourly")
        .when(time_length.isNull() | (time_length == 0), "empty_time")
        .when(is_ragged, "ragged_arrays")
        .when(F.exists("times", F.isnull), "bad_timestamp")
        .otherwise("ok")
    )
    parsed_cols = with_pushdown_barrier(
        "times", *VARIABLES, "unreadable_codes", status.alias("status")
    )
    record_count = F.when(
        F.col("status").isin(*STATUSES_WITH_RECORDS), F.array_size("times")
    ).otherwise(0)
    return decoded.select(*responses.columns, parsed_cols).withColumn(
        "records", record_count
    )


def list_statuses(responses: DataFrame) -> DataFrame:
    """Return distinct responses with ``status`` and ``records`` instead of ``body``."""
    metadata_cols = [name for name in responses.columns if name != "body"]
    return (
        validate_responses(responses)
        .select(*metadata_cols, "status", "records")
        .distinct()
    )


def with_bodies(metadata: DataFrame, responses: DataFrame) -> DataFrame:
    """Join the response ``body`` onto rows that are unique by ``response_id``.

    Bodies are a hundred times larger than the other columns. Joining them last shuffles them
    only once, and by ``response_id``, which distributes parsing evenly regardless of city skew.
    """
    bodies = responses.select("response_id", "body").dropDuplicates(["response_id"])
    # Force a sort-merge join: bodies compress so well that Spark might otherwise broadcast them
    # and parse them in a single task.
    return bodies.hint("merge").join(metadata, "response_id")


def screen_responses(
    responses: DataFrame, locations: DataFrame, variables: Collection[str] = VARIABLES
) -> DataFrame:
    """Deduplicate and validate responses, and join each to its configured location.

    ``reason`` is null for a response that can be loaded, else its status or ``unlisted_city``.
    """
    metadata = responses.drop("body").join(locations, "city_name", "left")
    deduplicated = with_bodies(metadata.dropDuplicates(["response_id"]), responses)
    validated = validate_responses(deduplicated, variables)
    reason = F.when(F.col("status") != "ok", F.col("status")).when(
        F.isnull("latitude"), "unlisted_city"
    )
    return validated.withColumn("reason", reason).drop("body")


def accepted(screened: DataFrame) -> DataFrame:
    """Return the screened responses that can be loaded."""
    return screened.filter(F.isnull("reason"))


def filter_rejected_responses(screened: DataFrame) -> DataFrame:
    """Return the screened responses that cannot be loaded."""
    return screened.filter(F.isnotnull("reason"))


def flatten_hours(validated: DataFrame) -> DataFrame:
    """Explode the hourly arrays into one typed row per ``position``, keeping the other columns.

    Missing variables and invalid values become null; neither causes a row to be dropped.
    """
    position = F.col("position")
    values = {name: finite(F.get(name, position)) for name in MEASURES}
    return (
        validated.select("*", F.posexplode("times").alias("position", "timestamp"))
        .withColumns({**values, "weather_code": F.get("weather_code", position)})
        .drop("times", "body", "unreadable_codes")
    )


def flatten_accepted_responses(screened: DataFrame) -> DataFrame:
    """Flatten the accepted responses into typed hourly rows."""
    return flatten_hours(accepted(screened)).select(FLATTENED_COLUMNS)
