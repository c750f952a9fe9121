"""The weather service as a function from a table of requests to a table of attempts.

Jobs take a ``WeatherService`` and do not care whether it calls out or replays a recording.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.operators.ranking import with_global_position
from skyledger.operators.requests import is_transient
from skyledger.schemas import (
    ATTEMPT_SCHEMA,
    DATE,
    DATE_RANGE_SCHEMA,
    INT,
    REQUEST_KEY,
    STRING,
    struct,
)
from skyledger.settings import DAILY_CALL_QUOTA, RetryPolicy, Run
from skyledger.storage.scratch import materialize
from skyledger.storage.table import StoredTable

# What tells the requests of a run apart. Only those to the archive have a date range.
_REQUEST_SCOPE_SCHEMA = struct(struct(city_name=STRING), DATE_RANGE_SCHEMA)
CALL_SCHEMA = struct(
    _REQUEST_SCOPE_SCHEMA,
    attempt=INT,
    elapsed_ms=INT,
    http_status=INT,
    error_kind=STRING,
    body=STRING,
)
_METADATA_COLUMNS = [name for name in ATTEMPT_SCHEMA.names if name != "body"]

DEFERRED = "deferred"

# Makes each request's calls from ``first_attempt`` until one is conclusive, or to ``last_attempt``.
Sender = Callable[[DataFrame, RetryPolicy], DataFrame]


class WeatherService(Protocol):
    """Anything that can answer a table of requests.

    Bodies are a hundred times larger than the rest, so they are kept apart until a job knows
    which of them it needs.
    """

    # The reason to give for a request that comes back without attempts.
    unattempted: ClassVar[str]

    def call(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return the attempts made, without their bodies. Reading them again calls nothing."""

    def bodies(self) -> DataFrame:
        """Return rows with the ``response_id`` and ``body`` of at least those attempts."""


@dataclass(frozen=True)
class RecordedService:
    """Answers from recorded attempts, without waiting."""

    recording: DataFrame
    unattempted: ClassVar[str] = "not_fetched"

    def call(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Replay the run that each request names or, without ``run_id``, its city's newest."""
        attempts = self.recording.select(_METADATA_COLUMNS)
        if "run_id" not in requests.columns:
            newest = F.max(F.struct("fetched_at", "run_id"))["run_id"].alias("run_id")
            requests = (
                attempts.groupBy("city_name").agg(newest).join(requests, "city_name")
            )
        return attempts.join(requests.select(REQUEST_KEY), REQUEST_KEY, "left_semi")

    def bodies(self) -> DataFrame:
        """Return the whole recording."""
        return self.recording


def _request_scope_key() -> Column:
    """Inside a struct, absent date ranges count as equal."""
    return F.struct(*_REQUEST_SCOPE_SCHEMA.names).alias("subject")


@dataclass(frozen=True)
class LiveService:
    """Makes calls through ``send`` within a daily allowance, and saves each in ``call_log``.

    All runs of a UTC date share the allowance. It is spent in rounds that give every unfinished
    request an equal share, so first attempts come before retries. Where that is less than one
    call each, those that were called longest ago go first. A request that the allowance stops
    is deferred: a later call with the same run id, on any date, takes it up at its next attempt.
    """

    send: Sender
    call_log: StoredTable
    run: Run
    daily_allowance: int = DAILY_CALL_QUOTA
    unattempted: ClassVar[str] = DEFERRED

    def call(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Work on the requests that this run has not finished, and return those that it has.

        The calls happen inside writes, so later actions never repeat them. A task that is lost
        repeats its own calls, and only its second attempt is logged.
        """
        ranges = [name for name in DATE_RANGE_SCHEMA.names if name in requests.columns]
        if not ranges:
            requests = requests.withColumns(
                dict.fromkeys(DATE_RANGE_SCHEMA.names, F.lit(None).cast(DATE))
            )
        requests = requests.select("*", _request_scope_key())
        while self._spend_a_round(requests, policy):
            pass
        finished = (
            self._progress(policy)
            .filter("finished")
            .join(requests, "subject", "left_semi")
        )
        attempts = (
            self.bodies()
            .select("*", _request_scope_key())
            .join(finished, "subject", "left_semi")
        )
        return attempts.select(*_METADATA_COLUMNS, *ranges)

    def bodies(self) -> DataFrame:
        """Return the logged calls of this run."""
        return self.call_log.read().filter(F.col("run_id") == self.run.run_id)

    def _progress(self, policy: RetryPolicy) -> DataFrame:
        ends = ~is_transient(policy) | (F.col("attempt") >= policy.max_attempts)
        by_request = self.bodies().groupBy(_request_scope_key())
        return by_request.agg(
            F.max("attempt").alias("made"), F.bool_or(ends).alias("finished")
        )

    def _spend_a_round(self, requests: DataFrame, policy: RetryPolicy) -> bool:
        """Share out what is left of the allowance. Returns whether another round may do more."""
        today = [self.run.fetched_at.astimezone(UTC).date()]
        calls_left = self.daily_allowance - self.call_log.read(today).count()
        if calls_left <= 0:
            return False
        pending = (
            requests.join(self._progress(policy), "subject", "left")
            .filter(~F.col("finished").eqNullSafe(True))
            .withColumn("first_attempt", F.coalesce("made", F.lit(0)) + 1)
        )
        pending = materialize(pending.drop("subject", "made", "finished"), "pending")
        waiting = pending.count()
        if waiting == 0:
            return False
        if waiting > calls_left:
            pending = self._first_in_line(pending, calls_left)
        share = min(max(calls_left // waiting, 1), policy.max_attempts)
        last = F.least(F.col("first_attempt") + share - 1, F.lit(policy.max_attempts))
        calls = self.send(pending.withColumn("last_attempt", last), policy)
        self.call_log.append(self._stamp(calls))
        return share < policy.max_attempts

    def _first_in_line(self, pending: DataFrame, count: int) -> DataFrame:
        by_city = self.call_log.read().groupBy("city_name")
        called = by_city.agg(F.max("fetched_at").alias("called_at"))
        order = [
            "first_attempt",
            "called_at",
            F.desc("start_date"),
            "city_name",
            "end_date",
        ]
        queue = with_global_position(
            pending.join(called, "city_name", "left"), order, "turn"
        )
        return queue.filter(F.col("turn") < count).select(pending.columns)

    def _stamp(self, calls: DataFrame) -> DataFrame:
        run_id = F.lit(self.run.run_id)
        fetched_at = F.lit(self.run.fetched_at)
        return calls.withColumns(
            {
                "response_id": F.xxhash64(
                    run_id, *_REQUEST_SCOPE_SCHEMA.names, "attempt"
                ),
                "run_id": run_id,
                "fetched_at": fetched_at,
                "date": utc_date(fetched_at),
            }
        )
