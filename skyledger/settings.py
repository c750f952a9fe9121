"""Weather API request settings, retry policy and run metadata."""

from dataclasses import dataclass
from datetime import UTC, datetime

DAILY_CALL_QUOTA = 10_000

# Lookback window, in days, over which the history should be complete.
BACKFILL_DATES = 90

# A daily job has a one-hour grace period before its data is considered stale.
STALE_AFTER_HOURS = 25


@dataclass(frozen=True)
class RequestSettings:
    """Query parameters shared by all locations."""

    # API names of the hourly variables, in request order.
    variables: tuple[str, ...] = (
        "temperature_2m",
        "relative_humidity_2m",
        "apparent_temperature",
        "precipitation",
        "wind_speed_10m",
        "wind_gusts_10m",
        "pressure_msl",
        "cloud_cover",
        "weather_code",
    )
    past_days: int = 7
    forecast_days: int = 0
    timezone: str = "auto"

    @property
    def expected_hours(self) -> int:
        """The number of hours in a complete response."""
        return 24 * (self.past_days + self.forecast_days)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit, timeout, backoff and retryable failures for API calls."""

    retries: int = 3
    timeout_seconds: float = 30.0
    backoff_factor: float = 0.5
    transient_statuses: tuple[int, ...] = (429, 500, 502, 503, 504)
    transient_errors: tuple[str, ...] = ("timeout", "connection")
    max_wait_seconds: float = 120.0

    @property
    def max_attempts(self) -> int:
        """The maximum number of attempts: the initial call plus all retries."""
        return 1 + self.retries

    def wait_seconds(
        self, failed_attempts: int, retry_after_seconds: float = 0.0
    ) -> float:
        """Return the longer of exponential backoff and Retry-After, up to ``max_wait_seconds``."""
        backoff = self.backoff_factor * 2 ** (failed_attempts - 1)
        return min(max(backoff, retry_after_seconds), self.max_wait_seconds)

    def is_transient(self, http_status: int | None, error_kind: str | None) -> bool:
        """Return whether an attempt failed with a retryable status or error."""
        if http_status is None:
            return error_kind in self.transient_errors
        return http_status in self.transient_statuses


@dataclass(frozen=True)
class Run:
    """One execution of the ingest job.

    The timestamp is captured once and reused, because ``current_timestamp()`` would differ
    between the actions of a job. ``fetched_at`` must be timezone-aware.
    """

    run_id: int
    fetched_at: datetime
    job_name: str = "ingest"

    @classmethod
    def stamped(
        cls, fetched_at: datetime | None = None, job_name: str = "ingest"
    ) -> "Run":
        """Create a run at ``fetched_at`` (default: now), using its epoch milliseconds as the ID."""
        fetched_at = fetched_at or datetime.now(UTC)
        return cls(int(fetched_at.timestamp() * 1000), fetched_at, job_name)
