"""The daily summary, updated incrementally as late and revised readings arrive.

A revision can lower a maximum, so running aggregates are not enough: the stream stores the current
readings and re-aggregates the city-days affected by each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.readings import repartition_by_city_day, current_readings
from skyledger.operators.reports import summarise_days
from skyledger.schemas import DATE, DAY_KEY, struct
from skyledger.storage.layout import DATED_READING_SCHEMA, DAY_SUMMARY_SCHEMA
from skyledger.storage.table import TableSpec
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.live_table import LiveTable
from skyledger.streaming.runner import start_foreach_batch

READINGS = LiveTable(
    TableSpec("live_readings", DATED_READING_SCHEMA, "date"), current_readings
)
SUMMARY = LiveTable.last_write_wins(
    TableSpec("live_daily_summary", struct(DAY_SUMMARY_SCHEMA, month=DATE), "month"),
    DAY_KEY,
)


def _apply_batch(batch: DataFrame, warehouse: Warehouse) -> None:
    upserted = READINGS.upsert(
        current_readings(repartition_by_city_day(batch)), warehouse, arranged=True
    )
    affected_readings = READINGS.read(
        warehouse, upserted.dates, upserted.rows.select(DAY_KEY).distinct()
    )
    SUMMARY.upsert(
        summarise_days(affected_readings).withColumn("month", F.trunc("date", "month")),
        warehouse,
    )


def start(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates the summary table on every micro-batch."""
    return start_foreach_batch(
        readings, warehouse, SUMMARY.name, _apply_batch, interval
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per city and date."""
    return SUMMARY.read(warehouse).drop("month")
