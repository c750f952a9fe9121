"""HTTP client that calls the weather API from the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import batched
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.settings import RetryPolicy
from skyledger.shipping import ship_library
from skyledger.sources.service import CALL_SCHEMA

_REQUESTS_PER_BATCH = 256
_NON_PARAMETER_COLUMNS = ("run_id", "city_name", "first_attempt", "last_attempt")


class Reply(NamedTuple):
    """The result of one call: an HTTP status and body, or the kind of transport error."""

    http_status: int | None = None
    body: str | None = None
    error_kind: str | None = None
    retry_after_seconds: float = 0.0


# A Connection sends query parameters with a timeout. A Transport opens a Connection to an endpoint.
Connection = Callable[[Mapping[str, object], float], Reply]
Transport = Callable[[str], AbstractContextManager[Connection]]


@contextmanager
def http_transport(endpoint: str) -> Iterator[Connection]:
    """Send GET requests over one keep-alive session. Requires the ``requests`` package."""
    import requests

    def send(params: Mapping[str, object], timeout: float) -> Reply:
        try:
            response = session.get(endpoint, params=params, timeout=timeout)
        except requests.RequestException as exc:
            error_kinds = {
                requests.Timeout: "timeout",
                requests.ConnectionError: "connection",
            }
            matches = (
                kind
                for exc_type, kind in error_kinds.items()
                if isinstance(exc, exc_type)
            )
            return Reply(error_kind=next(matches, "other"))
        body = response.content.decode("utf-8-sig", "replace")
        retry_after = response.headers.get("Retry-After", "")
        retry_after_seconds = float(retry_after) if retry_after.isdecimal() else 0.0
        return Reply(
            response.status_code, body, retry_after_seconds=retry_after_seconds
        )

    with requests.Session() as session:
        yield send


def call_with_retries(
    send: Connection, request: dict, policy: RetryPolicy
) -> Iterator[dict]:
    """Send a request, retrying transient failures, and yield one record per attempt.

    Uses the request's attempt range if it has one, otherwise every attempt the policy allows.
    """
    params = {
        name: value
        for name, value in request.items()
        if name not in _NON_PARAMETER_COLUMNS and value is not None
    }
    first = request.get("first_attempt", 1)
    last = request.get("last_attempt", policy.max_attempts)
    reply = Reply()
    for attempt in range(first, last + 1):
        if attempt > 1:
            time.sleep(policy.wait_seconds(attempt - 1, reply.retry_after_seconds))
        start_time = time.monotonic()
        reply = send(params, policy.timeout_seconds)
        elapsed_ms = round((time.monotonic() - start_time) * 1000)
        yield {
            **request,
            **reply._asdict(),
            "attempt": attempt,
            "elapsed_ms": elapsed_ms,
        }
        if not policy.is_transient(reply.http_status, reply.error_kind):
            return


@dataclass(frozen=True)
class Endpoint:
    """A ``Sender`` that calls ``url``, with at most ``parallel_calls`` calls in flight."""

    url: str
    parallel_calls: int = 8
    transport: Transport = http_transport

    def __call__(self, requests: DataFrame, policy: RetryPolicy) -> DataFrame:
        schema = to_arrow_schema(CALL_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            pending = (request for batch in batches for request in batch.to_pylist())
            with self.transport(self.url) as send:
                for chunk in batched(pending, _REQUESTS_PER_BATCH):
                    calls = [
                        call
                        for req in chunk
                        for call in call_with_retries(send, req, policy)
                    ]
                    yield pa.RecordBatch.from_pylist(calls, schema)

        ship_library(requests.sparkSession)
        return requests.repartition(self.parallel_calls).mapInArrow(
            fetch_partition, CALL_SCHEMA
        )
