"""Fetch API responses, either within another job or as a standalone job that stores raw bodies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.requests import get_final_attempts
from skyledger.operators.responses import validate_responses, with_bodies
from skyledger.schemas import REQUEST_KEY
from skyledger.settings import RequestSettings, RetryPolicy, Run
from skyledger.sources.service import DEFERRED, WeatherService
from skyledger.storage.layout import (
    ANSWERED_REQUESTS,
    FAILED_REQUESTS,
    REQUEST_OUTCOME_SCHEMA,
)
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse


def fetch_responses(
    requests: DataFrame,
    locations: DataFrame,
    service: WeatherService,
    settings: RequestSettings,
    policy: RetryPolicy,
) -> DataFrame:
    """Return each location's validated final attempt, if any, joined with the location columns.

    ``reason`` is null for a valid response; otherwise it says why the request or its body failed.
    Final attempts are selected before joining the bodies, so the bodies are shuffled only once.
    """
    final_attempts = get_final_attempts(service.call(requests, policy), policy).join(
        locations, "city_name"
    )
    validated = validate_responses(
        with_bodies(final_attempts, service.bodies()), settings.variables
    )
    reason = F.when(F.col("outcome") != "answered", F.col("outcome")).when(
        F.col("status") != "ok", F.col("status")
    )
    return validated.withColumn("reason", reason).drop("body")


def fetch_requests(
    requests: DataFrame,
    service: WeatherService,
    warehouse: Warehouse,
    policy: RetryPolicy = RetryPolicy(),
) -> None:
    """Idempotently store the bodies of answered requests and the outcomes of failed requests."""
    attempts = service.call(requests, policy)
    answered_table = warehouse.table(ANSWERED_REQUESTS)
    final_attempts = materialize(get_final_attempts(attempts, policy), "settled")
    is_answered = F.col("outcome") == "answered"
    new_responses = final_attempts.filter(is_answered).join(
        answered_table.read(), REQUEST_KEY, "left_anti"
    )
    answered_table.append(with_bodies(new_responses, service.bodies()))
    warehouse.table(FAILED_REQUESTS).append_missing(
        final_attempts.filter(~is_answered), REQUEST_KEY
    )


def get_request_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the outcome of every stored request. A success supersedes an earlier failure."""
    answered = (
        warehouse.table(ANSWERED_REQUESTS).read().select(REQUEST_OUTCOME_SCHEMA.names)
    )
    failed = (
        warehouse.table(FAILED_REQUESTS).read().select(REQUEST_OUTCOME_SCHEMA.names)
    )
    return answered.unionByName(failed.join(answered, REQUEST_KEY, "left_anti"))


def get_run_progress(requests: DataFrame, run: Run, warehouse: Warehouse) -> DataFrame:
    """Return the outcome of each request in a run, or ``deferred`` if it is still pending."""
    planned = requests.select(
        F.lit(run.run_id).cast("bigint").alias("run_id"), "city_name"
    )
    outcomes = planned.join(get_request_outcomes(warehouse), REQUEST_KEY, "left")
    return outcomes.fillna({"attempts": 0, "outcome": DEFERRED})
