"""Scheduled health checks on the snapshot and history tables to detect silent run failures."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.audits import check_freshness, is_stale, reconcile_locations
from skyledger.settings import RequestSettings
from skyledger.storage.layout import HISTORY, SNAPSHOT
from skyledger.storage.tiers import TieredHistory
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class HealthReport(NamedTuple):
    """Whether the table is stale, and the number of locations with each status."""

    is_stale: bool
    locations: dict[str, int]


def check_snapshot(
    locations: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
    settings: RequestSettings = RequestSettings(),
) -> HealthReport:
    """Log an error if the snapshot is stale or missing, and a warning for incomplete locations."""
    snapshot = warehouse.table(SNAPSHOT).read()
    by_status = reconcile_locations(
        locations, snapshot, settings.expected_hours
    ).groupBy("status")
    report = HealthReport(
        snapshot.select(is_stale(F.max("fetched_at"), as_of)).first()[0],
        dict(by_status.count().collect()),
    )
    if report.is_stale:
        log.error("%s is stale as of %s", SNAPSHOT.name, as_of)
    level = logging.WARNING if report.locations.keys() - {"complete"} else logging.INFO
    log.log(level, "locations by completeness: %s", report.locations)
    return report


def check_history(
    locations: DataFrame, warehouse: Warehouse, as_of: datetime
) -> HealthReport:
    """Log an error if the history is stale or missing, and a warning for stale locations."""
    history = TieredHistory(warehouse).read()
    by_freshness = check_freshness(locations, history, as_of).groupBy(
        F.when(F.col("is_stale"), "stale").otherwise("fresh")
    )
    report = HealthReport(
        history.select(is_stale(F.max("fetched_at"), as_of)).first()[0],
        dict(by_freshness.count().collect()),
    )
    if report.is_stale:
        log.error("%s is stale as of %s", HISTORY.name, as_of)
    level = logging.WARNING if "stale" in report.locations else logging.INFO
    log.log(level, "locations by freshness: %s", report.locations)
    return report
