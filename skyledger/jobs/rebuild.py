"""Rebuild the typed table from saved raw responses without calling the service."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.readings import enrich
from skyledger.operators.responses import (
    flatten_accepted_responses,
    filter_rejected_responses,
    screen_responses,
)
from skyledger.schemas import VARIABLES
from skyledger.sources.raw_files import read_raw_files
from skyledger.storage.layout import REBUILT_HOURS, REJECTED_RAW_LINES
from skyledger.storage.scratch import cached
from skyledger.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class RebuildReport(NamedTuple):
    """Response and row counts for a rebuilt table."""

    responses_used: int
    rows_written: int


def rebuild_hours(
    input_dir: str,
    locations: DataFrame,
    warehouse: Warehouse,
    variables: Collection[str] = VARIABLES,
) -> RebuildReport:
    """Overwrite the rebuilt table with the hourly rows of all valid responses in ``input_dir``.

    Hours are not deduplicated, and daily means are computed per response. The quarantine table
    is overwritten with malformed lines, rejected responses and responses for unknown cities.
    """
    table = warehouse.table(REBUILT_HOURS)
    is_malformed = F.col("unreadable_line").isNotNull()
    with (
        cached(read_raw_files(warehouse.spark, input_dir)) as lines,
        cached(
            screen_responses(lines.filter(~is_malformed), locations, variables)
        ) as screened,
    ):
        malformed_lines = lines.filter(is_malformed).withColumn(
            "reason", F.lit("unreadable_line")
        )
        columns = REJECTED_RAW_LINES.schema.names
        rejected = (
            filter_rejected_responses(screened)
            .select(columns)
            .union(malformed_lines.select(columns))
        )
        warehouse.table(REJECTED_RAW_LINES).replace(rejected)
        hours = flatten_accepted_responses(screened)
        table.replace(
            enrich(hours, ["response_id", "date"], carry=["response_id", "position"])
        )

    totals = (
        table.read().select(F.count_if(F.col("position") == 0), F.count("*")).first()
    )
    report = RebuildReport(*totals)
    log.info("%s", report)
    return report
