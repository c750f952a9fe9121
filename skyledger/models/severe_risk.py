"""Predict the probability of severe weather in each city three hours ahead."""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, add_micros
from skyledger.functions.weather import is_severe
from skyledger.models.holdout import RISK_PLACES, evaluate_risk_scores
from skyledger.models.linear import LinearModel, fit_classifier
from skyledger.models.registry import ModelCard, load_card, save_card
from skyledger.operators.series import with_trailing_windows
from skyledger.schemas import HOUR_KEY
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

NAME = "severe_risk"
VARIABLES = (
    "precipitation",
    "wind_gusts_10m",
    "pressure_msl",
    "cloud_cover",
    "weather_code",
)
FEATURES = (
    "severe",
    "severe_lately",
    "rain",
    "cloud",
    "pressure",
    "pressure_rise",
    "gust_rise",
)
HORIZON = 3 * HOUR
LOOKBACK = 6 * HOUR
STANDARD_PRESSURE_HPA = 1013.25


def _with_features(readings: DataFrame, ago: int) -> DataFrame:
    """Add features lagged by ``ago`` microseconds, dropping rows with no reading at that lag."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        def lagged(column: Column | str) -> Column:
            return F.first(column).over(window.rangeBetween(-ago, -ago))

        def rolling_avg(column: Column | str) -> Column:
            return F.avg(column).over(window.rangeBetween(-ago - LOOKBACK, -ago))

        severe = F.col("is_severe_weather").cast("double")
        return {
            "severe": lagged(severe),
            "severe_lately": rolling_avg(severe),
            "rain": F.log1p(F.greatest(lagged("precipitation"), F.lit(0.0))),
            "cloud": lagged("cloud_cover") / 100 - 0.5,
            "pressure": rolling_avg("pressure_msl") - STANDARD_PRESSURE_HPA,
            "pressure_rise": lagged("pressure_msl") - rolling_avg("pressure_msl"),
            "gust_rise": lagged("wind_gusts_10m") - rolling_avg("wind_gusts_10m"),
        }

    flagged_df = readings.withColumn(
        "is_severe_weather", is_severe(F.col("weather_code"))
    )
    return (
        with_trailing_windows(flagged_df, ["city_name"], ago + LOOKBACK, build_features)
        .filter(F.col("severe").isNotNull())
        .select(*HOUR_KEY, "weather_code", "is_severe_weather", *FEATURES)
    )


def _predict_risk(model: LinearModel) -> Column:
    return F.round(model.probability(), RISK_PLACES).alias("risk")


def train(readings: DataFrame, warehouse: Warehouse, test_from: datetime) -> DataFrame:
    """Fit and save the model, and return risk scores and labels from ``test_from`` onwards.

    Training data ends three hours before ``test_from`` to avoid leaking readings that would not
    have been available at prediction time.
    """
    labelled_df = _with_features(readings, HORIZON).filter(
        F.col("weather_code").isNotNull()
    )
    examples_df = materialize(labelled_df, "examples")

    train_df = examples_df.filter(add_micros("timestamp", HORIZON) <= test_from)
    model = fit_classifier(train_df, F.col("is_severe_weather"), FEATURES)
    predictions_df = examples_df.filter(F.col("timestamp") >= test_from).select(
        *HOUR_KEY, "is_severe_weather", _predict_risk(model)
    )
    metrics = evaluate_risk_scores(predictions_df, "is_severe_weather", "risk")
    save_card(warehouse, NAME, ModelCard(asdict(model), metrics))
    return predictions_df


def forecast(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Use the saved model to predict the risk three hours after each reading."""
    model = LinearModel(**load_card(warehouse, NAME).parameters)
    return _with_features(readings, ago=0).select(
        "city_name",
        add_micros("timestamp", HORIZON).alias("timestamp"),
        _predict_risk(model),
    )
