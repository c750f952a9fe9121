"""Upsert overlapping runs into the enriched table and keep its daily summary in sync."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.intake import extract_hourly_rows, screen_and_record_rejects
from skyledger.operators.readings import (
    repartition_by_city_day,
    enrich,
    merge_deliveries,
    with_date,
)
from skyledger.operators.reports import summarise_days, summarise_enriched_days
from skyledger.schemas import DAY_KEY
from skyledger.storage.layout import (
    DAILY_SUMMARY,
    ENRICHED_READINGS,
    REJECTED_RESPONSES,
)
from skyledger.storage.scratch import materialize
from skyledger.storage.table import Day
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class MergeReport(NamedTuple):
    """Counts of rows inserted, replaced and left unchanged by a merge."""

    inserted: int
    replaced: int
    kept: int


def initialize_tables(
    readings: DataFrame, warehouse: Warehouse, arranged: bool = False
) -> None:
    """Overwrite the enriched table and its daily summary from deduplicated readings.

    Set ``arranged`` if ``repartition_by_city_day`` was already applied, to avoid another shuffle.
    """
    table = warehouse.table(ENRICHED_READINGS)
    table.replace(enrich(readings), arranged)
    warehouse.table(DAILY_SUMMARY).replace(summarise_enriched_days(table.read()))


def _merge_affected_dates(
    responses: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, list[Day]]:
    """Return the merged readings for the dates affected by the responses, and those dates."""
    table = warehouse.table(ENRICHED_READINGS)
    rejects_table = warehouse.table(REJECTED_RESPONSES)
    incoming = extract_hourly_rows(
        screen_and_record_rejects(responses, locations, rejects_table)
    )
    dates = table.dates_of(incoming)
    return materialize(merge_deliveries(table.read(dates), incoming), "merged"), dates


def upsert_responses(
    responses: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> MergeReport:
    """Upsert hourly readings, replacing a stored row only if the incoming row was fetched later.

    Only affected date partitions are rewritten. Daily means never span dates, so recomputing the
    derived columns for those partitions keeps the whole table consistent.
    """
    table = warehouse.table(ENRICHED_READINGS)
    merged, dates = _merge_affected_dates(responses, locations, warehouse)
    action_counts = dict(merged.groupBy("action").count().collect())
    table.replace_dates(enrich(repartition_by_city_day(merged)), dates, arranged=True)
    inserted = action_counts.get("inserted", 0)
    replaced = action_counts.get("replaced", 0)
    report = MergeReport(inserted, replaced, table.read().count() - inserted - replaced)
    log.info("%s", report)
    return report


def _classify_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    summary_struct = F.struct(*DAILY_SUMMARY.schema.names)
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("updated")
    )
    return (
        after.select(*DAY_KEY, summary_struct.alias("after"))
        .join(before.select(*DAY_KEY, summary_struct.alias("before")), DAY_KEY, "left")
        .select(*DAY_KEY, change_type.alias("change"))
    )


def upsert_and_refresh_summary(
    responses: DataFrame, locations: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Upsert as in ``upsert_responses`` and refresh the summary for the changed city-days.

    Returns the refreshed summary rows as read from storage, with a ``change`` column. The summary
    is published before the readings, so if the job fails between the two writes, a rerun still
    detects the same changed days.
    """
    summary_table = warehouse.table(DAILY_SUMMARY)
    merged, dates = _merge_affected_dates(responses, locations, warehouse)
    dated_readings = with_date(merged)
    previous = summary_table.read(dates)
    changed_keys = (
        dated_readings.filter(F.col("action") != "kept").select(DAY_KEY).distinct()
    )
    refreshed = materialize(
        summarise_days(dated_readings).join(changed_keys, DAY_KEY), "revised-days"
    )
    summary_table.replace_dates(
        previous.join(refreshed, DAY_KEY, "left_anti").union(refreshed), dates
    )
    enriched = enrich(repartition_by_city_day(merged))
    warehouse.table(ENRICHED_READINGS).replace_dates(enriched, dates, arranged=True)
    return summary_table.read(dates).join(
        _classify_changes(previous, refreshed), DAY_KEY
    )
