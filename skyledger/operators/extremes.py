"""Find extreme weather readings and group them into episodes and incidents."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, add_micros
from skyledger.functions.weather import is_extreme, is_severe
from skyledger.operators.ranking import top_n_per_group
from skyledger.operators.readings import with_hourly_indicators
from skyledger.operators.series import (
    collapse_runs,
    previous_timestamp,
    with_trailing_windows,
)

EXTREME_COLUMNS = [
    "city_name",
    "timestamp",
    "temperature_2m",
    "apparent_temperature",
    "wind_gusts_10m",
    "precipitation",
    "weather_code",
    "heat_index",
    "is_severe_weather",
]
INCIDENT_GAP = 3 * HOUR


def filter_extreme_readings(readings: DataFrame) -> DataFrame:
    """Keep the rows with severe weather, strong gusts or heavy precipitation."""
    return readings.filter(
        is_extreme(
            F.col("weather_code"), F.col("wind_gusts_10m"), F.col("precipitation")
        )
    )


def list_extremes(readings: DataFrame) -> DataFrame:
    """Return the extreme readings, projected to the report columns."""
    return with_hourly_indicators(filter_extreme_readings(readings)).select(
        EXTREME_COLUMNS
    )


def _severity_order() -> list[Column]:
    return [
        F.desc_nulls_last("precipitation"),
        F.desc_nulls_last("wind_gusts_10m"),
        F.asc("city_name"),
        F.asc("timestamp"),
    ]


def get_top_extremes(readings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` extreme readings overall, ranked by precipitation, then gust speed."""
    return list_extremes(readings).orderBy(_severity_order()).limit(n)


def get_top_extremes_per_city(readings: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` extreme readings per city, with their rank in ``place``."""
    return top_n_per_group(list_extremes(readings), ["city_name"], _severity_order(), n)


def severe_episodes(readings: DataFrame) -> DataFrame:
    """Group consecutive severe hours into episodes, split by any non-severe or missing hour."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {"reach": previous_timestamp(window, HOUR)}

    severe_hours = (
        with_trailing_windows(readings, ["city_name"], HOUR, build_lag_columns)
        .filter(is_severe(F.col("weather_code")))
        .withColumns(
            {
                "severe_hours": F.lit(1),
                "max_weather_code": F.col("weather_code"),
                "total_precipitation_mm": F.col("precipitation"),
                "max_wind_gust_kmh": F.col("wind_gusts_10m"),
            }
        )
    )
    agg_funcs = {
        "severe_hours": F.sum,
        "max_weather_code": F.max,
        "total_precipitation_mm": F.sum,
        "max_wind_gust_kmh": F.max,
    }
    return collapse_runs(severe_hours, ["city_name"], agg_funcs)


def group_incidents(extreme_hours: DataFrame) -> DataFrame:
    """Sessionise each city's extreme hours into incidents, merging those up to three hours apart.

    Input hours must be distinct and include ``max_wind_gust_kmh`` and ``max_precipitation_mm``.
    """
    agg_funcs = {
        "extreme_hours": F.sum,
        "max_wind_gust_kmh": F.max,
        "max_precipitation_mm": F.max,
    }
    hours = extreme_hours.withColumns(
        {"extreme_hours": F.lit(1), "reach": add_micros("timestamp", -INCIDENT_GAP)}
    )
    return collapse_runs(hours, ["city_name"], agg_funcs)
