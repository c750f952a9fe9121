"""Input tables of a data directory, and derived views shared across queries."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.jobs.snapshot import fetch_locations
from skyledger.operators.channels import FeedDataFrames, build_campaign_days
from skyledger.operators.readings import (
    filter_date_range,
    repartition_by_city_day,
    current_readings,
)
from skyledger.operators.responses import flatten_accepted_responses, validate_responses
from skyledger.operators.rules import Rules, load_rules, mask_implausible
from skyledger.schemas import INPUT_SCHEMAS, VARIABLES
from skyledger.settings import DAILY_CALL_QUOTA, Run
from skyledger.sources.ad_feeds import FEEDS
from skyledger.sources.reply_table import ReplyTable
from skyledger.sources.service import LiveService, RecordedService
from skyledger.sources.tables import read_table
from skyledger.storage import layout
from skyledger.storage.tiers import TieredHistory
from skyledger.storage.warehouse import Warehouse

# A fixed timestamp keeps the named queries reproducible. Scheduled jobs pass the current time.
DEFAULT_AS_OF = datetime(2025, 1, 14, 7, 30, tzinfo=UTC)

_JOB_MANAGED_TABLES = {
    "api_responses": layout.CALL_LOG,
    "ingest_runs": layout.RUNS,
    "run_logs": layout.RUN_LOGS,
}


@dataclass(frozen=True)
class Inputs:
    """Reader for the input tables at ``<data_dir>/<name>.parquet``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Read an input table, or its job-managed equivalent if ``data_dir`` is a warehouse."""
        if name == "hourly_history":
            return self.history()
        if name in _JOB_MANAGED_TABLES:
            job_table = Warehouse(self.spark, self.data_dir).table(
                _JOB_MANAGED_TABLES[name]
            )
            if job_table.version().number:
                return job_table.read().select(INPUT_SCHEMAS[name].names)
        return read_table(self.spark, self.data_dir, name)

    def history(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read the history for an inclusive date range, with partition pruning for a warehouse."""
        tiers = TieredHistory(Warehouse(self.spark, self.data_dir))
        if not tiers.served.version().number:
            history_df = read_table(self.spark, self.data_dir, "hourly_history")
            return filter_date_range(history_df, start_date, end_date)
        dates = [
            day
            for day in tiers.dates()
            if (start_date or day) <= day <= (end_date or day)
        ]
        return tiers.read(dates).drop("date")

    def rules(self) -> Rules:
        """Return the range validation rules."""
        return load_rules(self.table("range_rules"))

    def current_readings(self, *variables: str, by_day: bool = False) -> DataFrame:
        """Return the latest reading per city and hour, with the given variables or all nine.

        With ``by_day``, the result has a ``date`` column and is partitioned using
        ``repartition_by_city_day``.
        """
        history = self.table("hourly_history")
        return current_readings(
            repartition_by_city_day(history) if by_day else history,
            variables or VARIABLES,
        )

    def plausible_readings(self, *variables: str) -> DataFrame:
        """Return the current readings with out-of-range values set to null."""
        return mask_implausible(self.current_readings(*variables), self.rules())

    def rated_responses(self) -> DataFrame:
        """Parse the recorded responses and add their validation status, keeping duplicates."""
        return validate_responses(self.table("api_responses"))

    def service(self) -> RecordedService:
        """Return a weather service that replays the recorded responses."""
        return RecordedService(self.table("api_responses"))

    def rehearsed_service(
        self, warehouse: Warehouse, run: Run, daily_quota: int = DAILY_CALL_QUOTA
    ) -> LiveService:
        """Return the live service with network calls stubbed by the ``service_replies`` table."""
        replies = ReplyTable(self.table("service_replies"))
        return LiveService(replies, warehouse.table(layout.CALL_LOG), run, daily_quota)

    def replayed_run(self) -> Run:
        """Return a run with the timestamp of the latest recorded response."""
        (micros,) = (
            self.table("api_responses")
            .select(F.unix_micros(F.max("fetched_at")))
            .first()
        )
        return Run.stamped(
            datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros or 0)
        )

    def snapshot_hours(self) -> DataFrame:
        """Return the hourly rows that the daily job would publish from the recorded responses."""
        return flatten_accepted_responses(
            fetch_locations(self.table("locations"), self.service())
        )

    def feeds(self) -> FeedDataFrames:
        """Return each ad platform's feed in its source schema."""
        return {feed: self.table(feed.table) for feed in FEEDS}

    def campaign_days(self) -> DataFrame:
        """Return the latest sync per channel, campaign and date in the standard schema."""
        return build_campaign_days(self.feeds(), self.table("ad_accounts"))
