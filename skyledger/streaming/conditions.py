"""The latest known weather conditions for each city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.readings import (
    PRECEDENCE,
    with_finite_measures,
    with_hourly_indicators,
)
from skyledger.schemas import READING_WITH_INDICATORS_SCHEMA
from skyledger.storage.table import TableSpec
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.live_table import LiveTable
from skyledger.streaming.runner import start_foreach_batch

CONDITIONS = LiveTable.last_write_wins(
    TableSpec("live_conditions", READING_WITH_INDICATORS_SCHEMA), ["city_name"]
)


def start(
    readings: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Track each city's latest hourly reading. Refetching an earlier hour never overwrites it."""
    latest_readings = (
        with_finite_measures(readings)
        .groupBy("city_name")
        .agg(F.max(F.struct("timestamp", *PRECEDENCE)).alias("newest"))
        .select("city_name", "newest.*")
    )
    updates = with_hourly_indicators(latest_readings)
    return start_foreach_batch(
        updates, warehouse, CONDITIONS.name, CONDITIONS.upsert, interval
    )


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per city."""
    return CONDITIONS.read(warehouse)
