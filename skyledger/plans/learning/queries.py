"""Train models on the input tables. Forecast models use the latest week as the holdout set.

Fitted models are saved to ``warehouse``, which defaults to a scratch warehouse.
"""

from pyspark.sql import DataFrame, SparkSession

from skyledger.models import (
    climate,
    feels_like,
    question_risk,
    severe_risk,
    temperature,
)
from skyledger.models.holdout import latest_week_start
from skyledger.plans.inputs import Inputs
from skyledger.storage.warehouse import Warehouse

SAVED_MODELS = (
    "climate_clusters",
    "next_day_temperature_model",
    "severe_risk_model",
    "question_confidence_model",
)


def climate_clusters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each city to one of six climate clusters, with its distance to the centroid."""
    readings = Inputs(spark, data_dir).plausible_readings(*climate.VARIABLES)
    return climate.train(readings, warehouse or Warehouse.trial(spark))


def next_day_temperature_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return 24-hour-ahead temperature predictions and actuals for the latest week."""
    inputs = Inputs(spark, data_dir)
    holdout_start = latest_week_start(inputs.table("hourly_history"), "timestamp")
    readings = inputs.plausible_readings(*temperature.VARIABLES)
    return temperature.train(
        readings, warehouse or Warehouse.trial(spark), holdout_start
    )


def severe_risk_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return 3-hour-ahead severe weather risk predictions and actuals for the latest week."""
    inputs = Inputs(spark, data_dir)
    holdout_start = latest_week_start(inputs.table("hourly_history"), "timestamp")
    readings = inputs.plausible_readings(*severe_risk.VARIABLES)
    return severe_risk.train(
        readings, warehouse or Warehouse.trial(spark), holdout_start
    )


def impute_apparent_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute apparent temperatures that are missing from the API data."""
    return feels_like.impute(
        Inputs(spark, data_dir).plausible_readings(*feels_like.VARIABLES)
    )


def question_confidence_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return predicted assistant failure risk and actuals for the latest week's questions."""
    questions = Inputs(spark, data_dir).table("assistant_questions")
    holdout_start = latest_week_start(questions, "asked_at")
    return question_risk.train(
        questions, warehouse or Warehouse.trial(spark), holdout_start
    )
