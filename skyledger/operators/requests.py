"""Plan weather API requests and classify their outcomes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, add_micros, trailing_dates_start, utc_date
from skyledger.functions.exact import safe_divide
from skyledger.operators.ranking import (
    first_per_group,
    top_n_per_group,
    with_global_position,
)
from skyledger.operators.responses import FETCHED_STATUSES
from skyledger.schemas import DATE_RANGE_SCHEMA, DAY_KEY, LOCATION, REQUEST_KEY
from skyledger.settings import (
    BACKFILL_DATES,
    DAILY_CALL_QUOTA,
    RequestSettings,
    RetryPolicy,
)


def plan_requests(
    locations: DataFrame,
    settings: RequestSettings = RequestSettings(),
    past_days: Column | None = None,
) -> DataFrame:
    """Return one request per location. Every column but ``city_name`` is a query parameter.

    ``past_days`` overrides ``settings.past_days`` per location.
    """
    return locations.select(
        *LOCATION.names,
        F.lit(",".join(settings.variables)).alias("hourly"),
        F.lit(settings.past_days if past_days is None else past_days).alias(
            "past_days"
        ),
        F.lit(settings.forecast_days).alias("forecast_days"),
        F.lit(settings.timezone).alias("timezone"),
    )


def get_high_water_marks(history: DataFrame) -> DataFrame:
    """Return each city's latest stored timestamp as its high-water ``mark``."""
    return history.groupBy("city_name").agg(F.max("timestamp").alias("mark"))


def plan_catch_up(
    location_marks: DataFrame,
    today: date,
    settings: RequestSettings = RequestSettings(),
) -> DataFrame:
    """Plan API calls from each location's high-water ``mark`` up to, but excluding, ``today``.

    The ``forecast`` endpoint looks back at most ``settings.past_days``, which is also the lookback
    for a location without a mark. Older dates use the ``archive`` endpoint, one call per month.
    Locations that are up to date get no calls.
    """
    lookback_start = F.date_sub(F.lit(today), settings.past_days)
    first_missing = F.coalesce(utc_date(add_micros("mark", HOUR)), lookback_start)
    archive_end = F.date_sub(lookback_start, 1)
    yesterday = F.date_sub(F.lit(today), 1)

    def build_call(kind: str, range_start: Column, range_end: Column) -> Column:
        start_date = F.greatest(range_start, first_missing).alias("start_date")
        return F.struct(
            F.lit(kind).alias("kind"), start_date, range_end.alias("end_date")
        )

    month_bounds = (
        F.trunc(day, "month")
        for day in (F.least(first_missing, archive_end), archive_end)
    )
    archive_calls = F.transform(
        F.sequence(*month_bounds, F.expr("INTERVAL 1 MONTH")),
        lambda month: build_call(
            "archive", month, F.least(F.last_day(month), archive_end)
        ),
    )
    calls = F.concat(
        archive_calls, F.array(build_call("forecast", lookback_start, yesterday))
    )
    num_days = F.datediff("end_date", "start_date") + 1
    plan = location_marks.select(*LOCATION.names, F.inline(calls)).withColumn(
        "days", num_days
    )
    return plan.filter(F.col("days") > 0)


def build_forecast_requests(
    plan: DataFrame, settings: RequestSettings = RequestSettings()
) -> DataFrame:
    """Return the requests for the ``forecast`` rows of ``plan_catch_up``."""
    return plan_requests(
        plan.filter(F.col("kind") == "forecast"), settings, F.col("days")
    )


def build_archive_requests(
    plan: DataFrame, settings: RequestSettings = RequestSettings()
) -> DataFrame:
    """Return archive requests, which take an explicit date range instead of ``past_days``."""
    return plan.select(
        *LOCATION.names,
        *DATE_RANGE_SCHEMA.names,
        F.lit(",".join(settings.variables)).alias("hourly"),
        F.lit(settings.timezone).alias("timezone"),
    )


def plan_backfill(
    locations: DataFrame,
    history: DataFrame,
    num_days: int = BACKFILL_DATES,
    calls_per_day: int = DAILY_CALL_QUOTA,
) -> DataFrame:
    """Plan archive calls to backfill gaps in the last ``num_days`` days of the history.

    A call covers consecutive dates within one month on which a location has fewer than 24 hours.
    Recent gaps come first; ``call_day`` spreads the calls over days to stay within the quota.
    """
    window_start = history.select(
        trailing_dates_start(F.max("timestamp"), num_days)
    ).scalar()
    hour_counts = (
        history.filter(F.col("timestamp") >= window_start)
        .groupBy("city_name", utc_date("timestamp").alias("date"))
        .agg(F.count_distinct("timestamp").alias("hours"))
    )
    date_spine = locations.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(num_days - 1))).alias("day")
    ).withColumn("date", F.date_add(utc_date(window_start), F.col("day")))
    # Gaps and islands: day minus row number is constant across consecutive incomplete dates.
    island_id = F.col("day") - F.row_number().over(
        Window.partitionBy("city_name").orderBy("day")
    )
    requests = (
        date_spine.join(hour_counts, DAY_KEY, "left")
        .withColumn("missing", 24 - F.coalesce("hours", F.lit(0)))
        .filter(F.col("date").isNotNull() & (F.col("missing") > 0))
        .withColumns({"stretch": island_id, "month": F.trunc("date", "month")})
        .groupBy(*LOCATION.names, "stretch", "month")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.sum("missing").alias("missing_hours"),
        )
        .drop("stretch", "month")
    )
    ranked = with_global_position(
        requests, [F.desc("start_date"), "city_name"], "call_day"
    )
    return ranked.withColumn("call_day", F.floor(F.col("call_day") / calls_per_day) + 1)


def _classify_outcome(policy: RetryPolicy) -> Column:
    status = F.col("http_status")
    error = F.col("error_kind")
    return (
        F.when(status.isNull() & error.isin(*policy.transient_errors), error)
        .when(status.isNull(), "request_error")
        .when(status.isin(*policy.transient_statuses), "retries_exhausted")
        .when(status >= 400, "http_error")
        .otherwise("answered")
    )


def is_transient(policy: RetryPolicy) -> Column:
    """Return whether an attempt failed with a retryable error."""
    return ~_classify_outcome(policy).isin("answered", "http_error", "request_error")


def get_final_attempts(
    attempts: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
    key: Sequence[str] = REQUEST_KEY,
) -> DataFrame:
    """Return the final attempt of each request, with its ``attempts`` count and ``outcome``.

    The final attempt is the first non-retryable one, or else the last one recorded within the
    retry limit. The ``body`` column is not needed and is dropped.
    """
    allowed_attempts = top_n_per_group(
        attempts.drop("body").distinct(),
        key,
        ["attempt", "response_id"],
        policy.max_attempts,
        "attempts",
    ).withColumn("outcome", _classify_outcome(policy))
    order_by = [
        F.when(~is_transient(policy), F.col("attempts")).asc_nulls_last(),
        F.desc("attempts"),
    ]
    return first_per_group(allowed_attempts, key, order_by)


def count_fetch_outcomes(validated_requests: DataFrame) -> DataFrame:
    """Count each run's requests by outcome. ``can_load`` is true if the run has any valid rows."""
    is_fetched = F.col("status").isin(*FETCHED_STATUSES)
    is_valid = F.col("status") == "ok"
    return (
        validated_requests.groupBy("run_id")
        .agg(
            F.count("*").alias("requested"),
            F.count_if(is_fetched).alias("succeeded"),
            F.count_if(~is_fetched).alias("failed"),
            F.count_if(is_valid).alias("usable"),
            F.sum(F.when(is_valid, F.col("records")).otherwise(0)).alias("total_rows"),
        )
        .withColumn("can_load", F.col("total_rows") > 0)
    )


def compute_location_reliability(
    locations: DataFrame, validated_requests: DataFrame
) -> DataFrame:
    """Return each location's valid response rate and the result of its latest request."""
    is_valid = F.col("status") == "ok"
    result = F.when(F.col("outcome") == "answered", F.col("status")).otherwise(
        F.col("outcome")
    )
    city_stats = validated_requests.groupBy("city_name").agg(
        F.count("*").alias("requests"),
        F.count_if(is_valid).alias("usable"),
        safe_divide(F.count_if(is_valid), F.count("*")).alias("usable_share"),
        F.max(F.when(is_valid, F.col("fetched_at"))).alias("last_usable_at"),
        F.max_by(result, F.struct("fetched_at", "run_id")).alias("last_result"),
    )
    reliability = locations.select("city_name").join(city_stats, "city_name", "left")
    return reliability.fillna(
        {"requests": 0, "usable": 0, "last_result": "not_fetched"}
    )


def summarise_quota_usage(
    attempts: DataFrame,
    policy: RetryPolicy = RetryPolicy(),
    daily_quota: int = DAILY_CALL_QUOTA,
) -> DataFrame:
    """Summarise daily API calls against the quota, including calls after the final attempt."""
    attempt_order = F.struct("attempt", "response_id")
    final_attempts = get_final_attempts(attempts, policy).select(
        *REQUEST_KEY, attempt_order.alias("ending")
    )
    return (
        attempts.select(*REQUEST_KEY, "attempt", "response_id", "fetched_at")
        .distinct()
        .join(final_attempts, REQUEST_KEY)
        .groupBy(utc_date("fetched_at").alias("date"))
        .agg(
            F.count("*").alias("calls"),
            F.count_if(attempt_order < F.col("ending")).alias("retried_calls"),
            F.count_if(attempt_order == F.col("ending")).alias("final_calls"),
            F.count_if(attempt_order > F.col("ending")).alias("surplus_calls"),
            (F.count("*") / daily_quota).alias("allowance_share"),
        )
    )
