"""Validate, flatten and upsert API responses as they arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.clock import utc_month_start
from skyledger.operators.readings import (
    newest_deliveries,
    with_date,
    with_hourly_indicators,
)
from skyledger.operators.responses import (
    flatten_accepted_responses,
    filter_rejected_responses,
    screen_responses,
)
from skyledger.schemas import BIGINT, DATE, READING_WITH_INDICATORS_SCHEMA, INT, struct
from skyledger.storage.layout import REJECTION_SCHEMA
from skyledger.storage.scratch import cached
from skyledger.storage.table import TableSpec
from skyledger.storage.warehouse import Warehouse
from skyledger.streaming.live_table import LiveTable
from skyledger.streaming.runner import start_foreach_batch

# Keep each row's response ID and position so ties break the same way within and across batches.
_DELIVERY_SCHEMA = struct(
    READING_WITH_INDICATORS_SCHEMA, response_id=BIGINT, position=INT, date=DATE
)

HOURS = LiveTable(TableSpec("live_hours", _DELIVERY_SCHEMA, "date"), newest_deliveries)
QUARANTINE = LiveTable.last_write_wins(
    TableSpec("live_rejected_responses", struct(REJECTION_SCHEMA, month=DATE), "month"),
    ["response_id"],
)


def _apply_batch(batch: DataFrame, warehouse: Warehouse, locations: DataFrame) -> None:
    with cached(screen_responses(batch, locations)) as screened:
        rejected = filter_rejected_responses(screened).withColumn(
            "month", utc_month_start("fetched_at")
        )
        QUARANTINE.upsert(rejected, warehouse)
        latest_readings = newest_deliveries(flatten_accepted_responses(screened))
        HOURS.upsert(with_hourly_indicators(with_date(latest_readings)), warehouse)


def start(
    responses: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    *,
    locations: DataFrame
) -> StreamingQuery:
    """Upsert the latest reading for each city and hour, and quarantine invalid responses."""
    apply_batch = partial(_apply_batch, locations=locations)
    return start_foreach_batch(responses, warehouse, HOURS.name, apply_batch, interval)


def read(warehouse: Warehouse) -> DataFrame:
    """Return one row per city and hour."""
    return HOURS.read(warehouse).select(READING_WITH_INDICATORS_SCHEMA.names)
