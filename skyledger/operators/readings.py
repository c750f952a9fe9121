"""Deduplicate appended fetches to the latest reading per city and hour, and add derived columns."""

import math
from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import trailing_dates_start, utc_date, utc_hour
from skyledger.functions.exact import finite, rounded_deviation
from skyledger.functions.weather import heat_index, is_severe
from skyledger.operators.ranking import first_per_group
from skyledger.schemas import (
    DAY_KEY,
    ENRICHED_READING_SCHEMA,
    HOUR_KEY,
    MEASURES,
    READING_SCHEMA,
    VARIABLES,
)

# Sort columns for deduplicating stored rows of the same hour (descending, nulls last).
PRECEDENCE = ("fetched_at", "latitude", "longitude", *VARIABLES)

# Sort columns for deduplicating incoming rows of the same hour (descending, so latest first).
DELIVERY_ORDER = ("fetched_at", "response_id", "position")

# Sorting this many readings takes about 400 MB per task, similar to an advisory-size partition.
ROWS_PER_TASK = 2_000_000

# Above this many shuffle partitions, a map task buffers all its rows in memory before writing.
UNBUFFERED_PARTITIONS = 200


def with_finite_measures(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in the measure columns that are present."""
    measure_cols = [name for name in df.columns if name in MEASURES]
    return df.withColumns({name: finite(F.col(name)) for name in measure_cols})


def with_date(df: DataFrame) -> DataFrame:
    """Add the UTC ``date`` of ``timestamp``."""
    return df.withColumn("date", utc_date("timestamp"))


def repartition_by_city_day(df: DataFrame) -> DataFrame:
    """Range-partition by date and city, keeping each city-day in one partition, and add ``date``.

    Downstream hourly and daily steps and date-partitioned writes all reuse this shuffle. It also
    colocates the hours of a fetch, which roughly doubles the compression ratio.
    """
    return with_date(
        df.drop("date").repartitionByRange(utc_date("timestamp"), "city_name")
    )


def get_hour_key(df: DataFrame) -> list[str]:
    """Return the hourly key, including ``date`` if present to reuse the city-day partitioning."""
    return [*DAY_KEY, "timestamp"] if "date" in df.columns else HOUR_KEY


def filter_date_range(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Filter to UTC dates from ``start_date`` to ``end_date`` inclusive; None means unbounded.

    Filtering on the timestamp rather than a derived date lets the scan skip row groups.
    """
    if start_date:
        df = df.filter(
            F.col("timestamp") >= datetime.combine(start_date, time.min, UTC)
        )
    if end_date:
        df = df.filter(F.col("timestamp") <= datetime.combine(end_date, time.max, UTC))
    return df


def filter_latest_dates(history: DataFrame, num_days: int) -> DataFrame:
    """Filter to the last ``num_days`` calendar days, ending on the latest date in the history."""
    window_start = history.select(
        trailing_dates_start(F.max("timestamp"), num_days)
    ).scalar()
    return history.filter(F.col("timestamp") >= window_start)


def rebalance_by_city_period(df: DataFrame, period: Column) -> DataFrame:
    """Rebalance by city and period to Spark's advisory partition size, splitting skewed partitions.

    Readings take about twenty times their on-disk size in memory, so an input partition is too
    large to sort in one task.
    """
    keyed = df.withColumn("_period", period)
    return keyed.hint("rebalance", "city_name", "_period").drop("_period")


def colocate_city_days(readings: DataFrame) -> DataFrame:
    """Add ``date`` and colocate the rows of each city-day before aggregation.

    Deduplication spreads a day across all partitions, so each task would otherwise hold a partial
    aggregate for nearly every reading. Input with a ``date`` is assumed to be partitioned by it.
    """
    if "date" not in readings.columns:
        readings = rebalance_by_city_period(readings, utc_date("timestamp"))
    return with_date(readings)


def _deduplicate_hours(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row per city and hour, scaling the partition count with the row count.

    Spark sorts a window within the session's shuffle partitions, however large they get. If there
    are too few, both stages are repartitioned explicitly. The first deduplicates within each input
    partition, so even a heavily skewed hour passes on only one row per input partition.
    """
    num_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    rebalanced = rebalance_by_city_period(df, utc_date("timestamp"))
    if num_partitions <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return first_per_group(rebalanced, HOUR_KEY, order_by)
    source = rebalanced if num_partitions > UNBUFFERED_PARTITIONS else df
    df = with_date(source).withColumn("_source", F.spark_partition_id())
    for key in ([*DAY_KEY, "_source"], DAY_KEY):
        df = first_per_group(
            df.repartition(num_partitions, *key), [*key, "timestamp"], order_by
        )
    return df.drop("date", "_source")


def current_readings(
    history: DataFrame, variables: Sequence[str] = VARIABLES
) -> DataFrame:
    """Return the latest fetched row per city and hour, breaking ties by the greatest values.

    Variables after the last requested one cannot affect the result, so they are pruned.
    Input that has a ``date`` and is already partitioned by city and date is not shuffled again.
    Input without one is counted eagerly, then deduplicated in partitions of bounded size.
    """
    pruned_cols = VARIABLES[max(map(VARIABLES.index, variables)) + 1 :]
    order_by = [F.desc(name) for name in PRECEDENCE if name not in pruned_cols]
    fetches = with_finite_measures(history.drop(*pruned_cols))
    if "date" in fetches.columns:
        latest = first_per_group(fetches, get_hour_key(fetches), order_by)
    else:
        latest = _deduplicate_hours(fetches, order_by)
    return latest.drop(*[name for name in VARIABLES if name not in variables])


def newest_deliveries(hours: DataFrame) -> DataFrame:
    """Deduplicate flattened response rows, keeping the latest per city and hour."""
    return first_per_group(
        hours, get_hour_key(hours), [F.desc(name) for name in DELIVERY_ORDER]
    )


def merge_deliveries(stored: DataFrame, hours: DataFrame) -> DataFrame:
    """Upsert flattened rows into stored readings that are unique per city and hour.

    The latest incoming row for an hour replaces the entire stored row if it was fetched strictly
    later. ``action`` records the outcome for each hour: ``inserted``, ``replaced`` or ``kept``.
    The result is partitioned by ``repartition_by_city_day``.
    """
    existing = stored.select(*READING_SCHEMA.names, F.lit(True).alias("is_stored"))
    incoming = hours.select(
        *READING_SCHEMA.names, *DELIVERY_ORDER[1:], F.lit(False).alias("is_stored")
    )
    combined = repartition_by_city_day(
        existing.unionByName(incoming, allowMissingColumns=True)
    )
    is_stored = F.col("is_stored")
    key = get_hour_key(combined)
    # The stored row takes precedence if its fetched_at is null or equals that of the incoming row.
    precedence = (
        is_stored & F.isnull("fetched_at"),
        "fetched_at",
        is_stored,
        *DELIVERY_ORDER[1:],
    )
    has_stored_row = F.max(is_stored).over(Window.partitionBy(key))
    action = (
        F.when(is_stored, "kept").when(has_stored_row, "replaced").otherwise("inserted")
    )
    merged = first_per_group(
        combined.withColumn("action", action), key, [*map(F.desc, precedence)]
    )
    return merged.select(*READING_SCHEMA.names, "action")


def with_hourly_indicators(readings: DataFrame) -> DataFrame:
    """Add the row-level derived columns ``heat_index`` and ``is_severe_weather``."""
    return readings.withColumns(
        {
            "heat_index": heat_index(
                F.col("temperature_2m"), F.col("relative_humidity_2m")
            ),
            "is_severe_weather": is_severe(F.col("weather_code")),
        }
    )


def deviation_from_mean(value: Column, group_cols: Sequence[str]) -> Column:
    """Return a value minus the exact mean of its group, rounded half-even to two decimals."""
    return rounded_deviation(value, Window.partitionBy(*group_cols), 2)


def enrich(
    readings: DataFrame, day: Sequence[str] = DAY_KEY, carry: Sequence[str] = ()
) -> DataFrame:
    """Add derived columns and return the ``carry`` passthrough columns plus the 19 stored ones.

    ``day`` is the grouping key for the daily mean.
    """
    deviation = deviation_from_mean(F.col("temperature_2m"), day)
    return (
        with_hourly_indicators(with_date(readings))
        .withColumns(
            {"hour": utc_hour("timestamp"), "temp_deviation_from_daily_mean": deviation}
        )
        .select(*carry, *ENRICHED_READING_SCHEMA.names)
    )
