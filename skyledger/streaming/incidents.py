"""Sessionize each city's extreme hours into incidents, so one storm produces one notification.

Without a watermark, Spark's session windows re-emit every session in every micro-batch. Instead,
incidents are partitioned by end week, and a micro-batch recomputes only those it could extend or
merge for its own cities. An incident merged into another is marked with a tombstone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import add_micros, utc_date, week_start
from skyledger.operators.extremes import (
    INCIDENT_GAP,
    group_incidents,
    filter_extreme_readings,
)
from skyledger.operators.readings import with_finite_measures
from skyledger.schemas import (
    BIGINT,
    CITY_HOUR_SCHEMA,
    DATE,
    DOUBLE,
    HOUR_KEY,
    STRING,
    TIMESTAMP,
    struct,
)
from skyledger.storage.table import Day, TableSpec, as_day
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.live_table import LiveTable
from skyledger.streaming.runner import start_foreach_batch

_PEAKS_SCHEMA = struct(max_wind_gust_kmh=DOUBLE, max_precipitation_mm=DOUBLE)
_SPAN_SCHEMA = struct(
    city_name=STRING,
    first_timestamp=TIMESTAMP,
    last_timestamp=TIMESTAMP,
    extreme_hours=BIGINT,
)


def _utc_week_start(timestamp: Column | str) -> Column:
    return week_start(utc_date(timestamp))


def _get_overlapping_weeks(
    time_ranges: DataFrame, stored_weeks: list[Day]
) -> list[Day]:
    bounds = (
        F.unix_date(_utc_week_start(bound))
        for bound in (F.min("since"), F.max("until"))
    )
    first_week, last_week = map(as_day, time_ranges.select(*bounds).first())
    return [week for week in stored_weeks if first_week <= week <= last_week]


def _aggregate_peaks(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*HOUR_KEY, "week").agg(
        *[F.max(name).alias(name) for name in _PEAKS_SCHEMA.names]
    )


HOURS = LiveTable(
    TableSpec(
        "live_extreme_hours", struct(CITY_HOUR_SCHEMA, _PEAKS_SCHEMA, week=DATE), "week"
    ),
    _aggregate_peaks,
)
_INCIDENT_KEY = ["city_name", "last_timestamp"]
INCIDENTS = LiveTable.last_write_wins(
    TableSpec(
        "live_incidents", struct(_SPAN_SCHEMA, _PEAKS_SCHEMA, end_week=DATE), "end_week"
    ),
    _INCIDENT_KEY,
)


def _read_current_incidents(warehouse: Warehouse, **filters: object) -> DataFrame:
    return (
        INCIDENTS.read(warehouse, **filters)
        .filter(F.col("extreme_hours") > 0)
        .drop("end_week")
    )


def _apply_batch(batch: DataFrame, warehouse: Warehouse) -> None:
    upserted = HOURS.upsert(_aggregate_peaks(batch), warehouse)
    if not upserted.dates:
        return
    since, until = F.col("since"), F.col("until")
    batch_ranges = upserted.rows.groupBy("city_name").agg(
        F.min("timestamp").alias("since"), F.max("timestamp").alias("until")
    )
    cities = batch_ranges.select("city_name")
    lookback_week = upserted.dates[0] - 7
    incident_weeks = [
        week
        for week in warehouse.table(INCIDENTS.spec).dates()
        if week >= lookback_week
    ]
    affected_incidents = (
        _read_current_incidents(warehouse, dates=incident_weeks, matching=cities)
        .join(batch_ranges, "city_name")
        .filter(add_micros("last_timestamp", INCIDENT_GAP) >= since)
        .filter(add_micros("first_timestamp", -INCIDENT_GAP) <= until)
        .select("city_name", "first_timestamp", "last_timestamp")
    )
    by_city = batch_ranges.union(affected_incidents).groupBy("city_name")
    recompute_ranges = by_city.agg(
        F.min(since).alias("since"), F.max(until).alias("until")
    )
    recompute_weeks = _get_overlapping_weeks(
        recompute_ranges, warehouse.table(HOURS.spec).dates()
    )
    hours = HOURS.read(warehouse, recompute_weeks, cities).join(
        recompute_ranges, "city_name"
    )
    recomputed_incidents = group_incidents(
        hours.filter(F.col("timestamp").between(since, until))
    )
    changes = recomputed_incidents.join(
        affected_incidents.select(_INCIDENT_KEY), _INCIDENT_KEY, "full"
    )
    changes = changes.fillna({"extreme_hours": 0}).withColumn(
        "end_week", _utc_week_start("last_timestamp")
    )
    INCIDENTS.upsert(changes, warehouse)


def start(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates incidents on every micro-batch. Late rows can merge incidents."""
    extreme_readings = filter_extreme_readings(with_finite_measures(readings)).select(
        *HOUR_KEY,
        _utc_week_start("timestamp").alias("week"),
        F.col("wind_gusts_10m").alias("max_wind_gust_kmh"),
        F.col("precipitation").alias("max_precipitation_mm"),
    )
    return start_foreach_batch(
        extreme_readings, warehouse, INCIDENTS.name, _apply_batch, interval
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per incident, including those that may still be ongoing."""
    return _read_current_incidents(warehouse)
