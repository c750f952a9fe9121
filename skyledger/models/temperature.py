"""Forecast each city's temperature 24 hours ahead.

The baseline is a persistence forecast: the temperature stays unchanged. An autoregressive model
corrects it using the differences between the current reading and the same hour on previous days,
which captures mean reversion and slow trends.
"""

from dataclasses import asdict
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, period_index, add_micros, time_of_day
from skyledger.functions.exact import finite
from skyledger.models.linear import LinearModel, fit_regression
from skyledger.models.registry import ModelCard, load_card, save_card
from skyledger.operators.series import with_trailing_windows
from skyledger.schemas import HOUR_KEY
from skyledger.storage.scratch import materialize
from skyledger.storage.warehouse import Warehouse

NAME = "next_day_temperature"
VARIABLES = ("temperature_2m",)
FEATURES = {f"departure_{days}d": days for days in range(1, 14)}


def _with_features(readings: DataFrame, days_ago: int) -> DataFrame:
    """Add ``previous_temp_c`` and the features as of ``days_ago`` days before each reading."""
    max_lag_days = days_ago + max(FEATURES.values())

    def build_lag_arrays(window: WindowSpec) -> dict[str, Column]:
        return {
            f"latest_{name}": F.array(
                [F.lag(name, offset).over(window) for offset in range(max_lag_days + 1)]
            )
            for name in ("day", "temperature_2m")
        }

    def get_lagged_temp(days: int) -> Column:
        # Days can be missing, so look up the value by day index rather than by row offset.
        position = F.array_position("latest_day", F.col("day") - (days_ago + days))
        return F.get("latest_temperature_2m", position.cast("int") - 1)

    temperatures_df = readings.select(
        *HOUR_KEY,
        *VARIABLES,
        period_index("timestamp", DAY).alias("day"),
        time_of_day("timestamp").alias("time_of_day"),
    ).dropna()
    previous = F.col("previous_temp_c")
    departures = [
        (get_lagged_temp(days) - previous).alias(name)
        for name, days in FEATURES.items()
    ]
    return (
        with_trailing_windows(
            temperatures_df,
            ["city_name", "time_of_day"],
            max_lag_days * DAY,
            build_lag_arrays,
        )
        .withColumn("previous_temp_c", get_lagged_temp(0))
        .select(
            *HOUR_KEY,
            F.col("temperature_2m").alias("actual_temp_c"),
            previous,
            *departures,
        )
    )


def _predict_temperature(model: LinearModel) -> Column:
    corrected = finite(F.col("previous_temp_c") + model.value())
    return F.coalesce(corrected, "previous_temp_c").alias("predicted_temp_c")


def train(readings: DataFrame, warehouse: Warehouse, test_from: datetime) -> DataFrame:
    """Fit and save the model, and return predictions and actuals from ``test_from`` onwards.

    Training data ends one day before ``test_from`` to avoid leaking readings that would not have
    been available at prediction time.
    """
    actual = F.col("actual_temp_c")
    previous = F.col("previous_temp_c")
    timestamp = F.col("timestamp")
    examples_df = materialize(_with_features(readings, days_ago=1), "examples")
    examples_df = examples_df.filter(previous.isNotNull())

    train_df = examples_df.filter(timestamp <= test_from - timedelta(days=1))
    model = fit_regression(train_df, actual - previous, list(FEATURES))
    test_df = examples_df.filter(timestamp >= test_from)
    predictions_df = test_df.select(
        *HOUR_KEY, actual, previous, _predict_temperature(model)
    )
    metrics_df = predictions_df.select(
        F.count("*").alias("test_rows"),
        F.sqrt(F.avg((F.col("predicted_temp_c") - actual) ** 2)).alias("rmse"),
        F.sqrt(F.avg((previous - actual) ** 2)).alias("baseline_rmse"),
    )
    save_card(warehouse, NAME, ModelCard(asdict(model), metrics_df.first().asDict()))
    return predictions_df


def forecast(readings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Use the saved model to predict the temperature 24 hours after each non-null reading."""
    model = LinearModel(**load_card(warehouse, NAME).parameters)
    return _with_features(readings, days_ago=0).select(
        "city_name",
        add_micros("timestamp", DAY).alias("timestamp"),
        _predict_temperature(model),
    )
