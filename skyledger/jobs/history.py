"""Jobs that load, compact and archive the history tables. They can run in any order."""

import logging
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, period_start
from skyledger.operators.readings import (
    repartition_by_city_day,
    current_readings,
    with_date,
)
from skyledger.operators.rules import Rules, split_by_rules
from skyledger.schemas import HOUR_KEY, READING_SCHEMA
from skyledger.storage import layout
from skyledger.storage.table import (
    Day,
    LoadError,
    StoredTable,
    as_day,
    to_epoch_days,
    folder_date,
)
from skyledger.storage.tiers import TieredHistory, compaction_mark, filter_by_dates
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

_FETCH_KEY = [*HOUR_KEY, "fetched_at"]


class CompactionReport(NamedTuple):
    """Row counts before and after compaction."""

    rows_read: int
    rows_kept: int


class ValidationReport(NamedTuple):
    """Counts of rows that passed and failed the range rules."""

    rows_passed: int
    rows_quarantined: int


def _fingerprint_dates(readings: DataFrame) -> tuple[dict[Day, int], dict[Day, str]]:
    """Return each date's row count and a load ID based on an order-independent content hash."""
    hash_columns = [
        column for name in READING_SCHEMA.names for column in (name, F.isnull(name))
    ]
    checksum_expr = F.sum(F.xxhash64(*hash_columns).cast("decimal(20,0)"))
    date_stats = (
        readings.groupBy(F.unix_date("date")).agg(F.count("*"), checksum_expr).collect()
    )
    return (
        {as_day(day): count for day, count, _ in date_stats},
        {
            as_day(day): f"history/{as_day(day)}/{count}/{checksum}"
            for day, count, checksum in date_stats
        },
    )


def _exclude_incoming_fetches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return stored.join(incoming.select(_FETCH_KEY).distinct(), _FETCH_KEY, "left_anti")


def _upsert_fetches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    return _exclude_incoming_fetches(stored, incoming).unionByName(incoming)


def write_history(
    readings: DataFrame, warehouse: Warehouse, dates_per_chunk: int = 31
) -> list[Day]:
    """Write historical readings in chunks of dates and return the dates written.

    A chunk is committed, along with a checksum per date, only if its row counts reconcile. A
    restart skips dates whose checksum is already recorded. Changed dates are upserted by city,
    hour and fetch time, preserving rows added by other jobs.
    """
    history = TieredHistory(warehouse)
    dated_readings = with_date(readings.select(READING_SCHEMA.names))
    source_counts, load_ids = _fingerprint_dates(dated_readings)
    completed_loads = history.served.version().loads
    pending_dates = sorted(
        day for day in source_counts if load_ids[day] not in completed_loads
    )

    def verify_row_count(
        incoming: DataFrame, written: DataFrame, days: set[Day]
    ) -> None:
        retained_count = _exclude_incoming_fetches(
            history.read(days), filter_by_dates(incoming, days)
        ).count()
        expected = sum(source_counts[day] for day in days)
        actual = written.count() - retained_count
        if actual != expected:
            raise LoadError(
                f"{expected} rows from {min(days)} on were sent but {actual} arrived"
            )

    for chunk in batched(pending_dates, dates_per_chunk):
        # Filter on the timestamp rather than the derived date so the scan can skip row groups.
        bounds = (
            period_start(F.lit(to_epoch_days(day)), DAY)
            for day in (chunk[0], chunk[-1] + 1)
        )
        chunk_rows = dated_readings.filter(F.col("timestamp").between(*bounds))
        chunk_load_ids = [load_ids[day] for day in chunk]
        history.merge(
            chunk_rows,
            chunk,
            _upsert_fetches,
            chunk_load_ids,
            partial(verify_row_count, chunk_rows),
        )
        log.info("stored %s to %s", chunk[0], chunk[-1])
    return pending_dates


def describe_dates(table: StoredTable) -> DataFrame:
    """Return row, city, timestamp and file statistics for each date in a readings table."""
    readings = table.read()
    row_stats = readings.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("city_name").alias("cities"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    file_stats = (
        readings.select("date", F.input_file_name().alias("file"))
        .groupBy("date", "file")
        .count()
        .groupBy("date")
        .agg(F.count("*").alias("files"), F.max("count").alias("largest_file_rows"))
    )
    return row_stats.join(file_stats, "date")


def compact_history(warehouse: Warehouse) -> CompactionReport:
    """Deduplicate both tiers in place, keeping the current reading per city and hour.

    Only dates that have changed since their last compaction are read.
    """
    history = TieredHistory(warehouse)
    rows_read = 0
    rows_kept = 0
    history.settle()
    for tier in (history.long_term, history.served):
        base_version = tier.version()
        changed_dates = {
            folder_date(f)
            for f in base_version.folders
            if compaction_mark(f) not in base_version.loads
        }
        if folders := base_version.folders_of(changed_dates):
            readings = tier.read_folders(folders)
            staged_folders = tier.stage(
                current_readings(repartition_by_city_day(readings)), arranged=True
            )
            rows_read = rows_read + readings.count()
            rows_kept = rows_kept + tier.read_folders(staged_folders).count()
            tier.publish(
                base_version,
                staged_folders,
                folders,
                map(compaction_mark, staged_folders),
            )
    log.info("%s", report := CompactionReport(rows_read, rows_kept))
    return report


def write_compacted(history: DataFrame, table: StoredTable) -> CompactionReport:
    """Overwrite ``table`` with the current readings from a history stored elsewhere."""
    table.replace(current_readings(repartition_by_city_day(history)), arranged=True)
    log.info("%s", report := CompactionReport(history.count(), table.read().count()))
    return report


def load_validated(
    readings: DataFrame, rules: Rules, warehouse: Warehouse
) -> ValidationReport:
    """Publish valid rows and quarantine invalid rows along with the rules they violate.

    Both tables are overwritten, but the valid table is left unchanged if no row passes.
    """
    valid_rows, invalid_rows = split_by_rules(readings, rules)
    quarantine_table = warehouse.table(layout.QUARANTINED_READINGS)
    quarantine_table.replace(invalid_rows)

    valid_table = warehouse.table(layout.VALID_READINGS)
    base_version = valid_table.version()
    staged_folders = valid_table.stage(valid_rows)
    report = ValidationReport(
        valid_table.read_folders(staged_folders).count(),
        quarantine_table.read().count(),
    )
    if report.rows_passed:
        valid_table.publish(base_version, staged_folders, base_version.folders)
    log.log(logging.INFO if report.rows_passed else logging.ERROR, "%s", report)
    return report


def archive_old_dates(warehouse: Warehouse, retention_days: int = 7) -> list[Day]:
    """Move dates before the latest ``retention_days`` days to the long-term tier; return them."""
    history = TieredHistory(warehouse)
    dates = history.served.dates()
    expired_dates = [day for day in dates if day + retention_days <= dates[-1]]
    history.retire(expired_dates)
    log.info("moved %d dates to the long-term table", len(expired_dates))
    return expired_dates


def merge_files(warehouse: Warehouse) -> None:
    """Compact all batch table partitions that appends have fragmented across multiple folders."""
    # Finish any interrupted archival first, or its folders would be copied again once renamed.
    TieredHistory(warehouse).settle()
    for spec in layout.TABLES:
        if folder_count := warehouse.table(spec).compact():
            log.info("merged %d folders of %s", folder_count, spec.name)


def read_tiers(warehouse: Warehouse) -> DataFrame:
    """Return all history rows with a ``tier`` column set to ``served`` or ``long_term``."""
    history = TieredHistory(warehouse)
    served = history.served.read().select(F.lit("served").alias("tier"), "*")
    return served.union(history.long_term.read().select(F.lit("long_term"), "*"))


def describe_tiers(warehouse: Warehouse) -> DataFrame:
    """Return the row count and timestamp range for each tier and city."""
    return (
        read_tiers(warehouse)
        .groupBy("tier", "city_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("timestamp").alias("first_timestamp"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )
