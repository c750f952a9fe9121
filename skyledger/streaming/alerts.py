"""One alert per severe city-hour, withdrawn when a later fetch revises the weather code.

A revision may arrive before the severe reading it supersedes, so a ledger table tracks the
current reading for every hour. Alerts are the ledger hours that were ever reported as severe.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.weather import is_severe
from skyledger.operators.readings import (
    PRECEDENCE,
    repartition_by_city_day,
    with_date,
    with_finite_measures,
)
from skyledger.schemas import (
    BIGINT,
    BOOLEAN,
    CITY_HOUR_SCHEMA,
    DATE,
    DAY_KEY,
    HOUR_KEY,
    READING_SCHEMA,
    TIMESTAMP,
    struct,
)
from skyledger.storage.table import TableSpec
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.live_table import LiveTable
from skyledger.streaming.runner import start_foreach_batch

_SEVERITY_SCHEMA = struct(first_reported_at=TIMESTAMP, max_severe_code=BIGINT)
_LEDGER_ENTRY_SCHEMA = struct(READING_SCHEMA, _SEVERITY_SCHEMA, date=DATE)
_ALERT_SCHEMA = struct(
    CITY_HOUR_SCHEMA,
    _SEVERITY_SCHEMA,
    current_code=BIGINT,
    withdrawn=BOOLEAN,
    month=DATE,
)


def _to_ledger_entries(readings: DataFrame) -> DataFrame:
    severe = is_severe(F.col("weather_code"))
    return with_date(with_finite_measures(readings)).withColumns(
        {
            "first_reported_at": F.when(severe, F.col("fetched_at")),
            "max_severe_code": F.when(severe, F.col("weather_code")),
        }
    )


def _merge_ledger_entries(entries: DataFrame) -> DataFrame:
    return (
        entries.groupBy(*DAY_KEY, "timestamp")
        .agg(
            F.max(F.struct(*PRECEDENCE)).alias("current"),
            F.min("first_reported_at").alias("first_reported_at"),
            F.max("max_severe_code").alias("max_severe_code"),
        )
        .select(*HOUR_KEY, "date", "current.*", *_SEVERITY_SCHEMA.names)
    )


def _build_alerts(ledger: DataFrame) -> DataFrame:
    code = F.col("weather_code")
    return ledger.filter(F.isnotnull("first_reported_at")).withColumns(
        {
            "current_code": code,
            "withdrawn": ~is_severe(code),
            "month": F.trunc("date", "month"),
        }
    )


LEDGER = LiveTable(
    TableSpec("live_alert_ledger", _LEDGER_ENTRY_SCHEMA, "date"), _merge_ledger_entries
)
ALERTS = LiveTable.last_write_wins(
    TableSpec("live_alerts", _ALERT_SCHEMA, "month"), HOUR_KEY
)


def _apply_batch(entries: DataFrame, warehouse: Warehouse) -> None:
    upserted = LEDGER.upsert(
        _merge_ledger_entries(repartition_by_city_day(entries)),
        warehouse,
        arranged=True,
    )
    affected_entries = LEDGER.read(
        warehouse, upserted.dates, upserted.rows.select(DAY_KEY).distinct()
    )
    ALERTS.upsert(_build_alerts(affected_entries), warehouse)


def start(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the alerts table on every micro-batch."""
    return start_foreach_batch(
        _to_ledger_entries(readings), warehouse, ALERTS.name, _apply_batch, interval
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per city-hour that was ever reported as severe."""
    return ALERTS.read(warehouse).drop("month")
