"""Shared ingestion steps for jobs that load responses into readings tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.jobs.runs import RunReport
from skyledger.operators.readings import with_date
from skyledger.operators.responses import (
    accepted,
    flatten_hours,
    filter_rejected_responses,
    screen_responses,
)
from skyledger.schemas import VARIABLES
from skyledger.storage.scratch import materialize
from skyledger.storage.table import StoredTable


def screen_and_record_rejects(
    responses: DataFrame,
    locations: DataFrame,
    rejects_table: StoredTable,
    variables: Collection[str] = VARIABLES,
) -> DataFrame:
    """Validate responses and record each rejected response once, with its reason.

    The result is materialized, so reusing it does not parse the bodies again.
    """
    screened = materialize(
        screen_responses(responses, locations, variables), "screened"
    )
    rejects_table.append_missing(filter_rejected_responses(screened), ["response_id"])
    return screened


def extract_hourly_rows(screened: DataFrame) -> DataFrame:
    """Flatten accepted responses into hourly rows with ``date``, response and location columns."""
    return with_date(flatten_hours(accepted(screened)))


def record_location_counts(screened: DataFrame, report: RunReport) -> None:
    """Update ``report`` with the number of distinct cities and how many had no valid response."""
    valid_city = F.when(F.isnull("reason"), F.col("city_name"))
    total_count, valid_count = screened.select(
        *map(F.count_distinct, ("city_name", valid_city))
    ).first()
    report.locations, report.failed_locations = total_count, total_count - valid_count
