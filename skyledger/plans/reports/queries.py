"""Reports on the current readings. Analytical reports exclude implausible values.

The two main reports accept an inclusive date range and default to all dates.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import extremes, reports, sketches, trends
from skyledger.operators.readings import current_readings
from skyledger.plans.inputs import Inputs
from skyledger.schemas import DAY_KEY, MEASURES
from skyledger.storage.layout import AFFECTED_CITY_SKETCHES
from skyledger.storage.warehouse import Warehouse


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Temperature, humidity, precipitation, wind, severe hours and heat index per city and day."""
    history = Inputs(spark, data_dir).history(start_date, end_date)
    return reports.summarise_days(current_readings(history)).orderBy(DAY_KEY)


def extreme_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hour with severe weather, strong gusts or heavy precipitation."""
    return extremes.list_extremes(Inputs(spark, data_dir).current_readings())


def extreme_top10(
    spark: SparkSession,
    data_dir: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """The ten most extreme hours across all cities."""
    history = Inputs(spark, data_dir).history(start_date, end_date)
    return extremes.get_top_extremes(current_readings(history))


def extreme_top_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most extreme hours per city."""
    return extremes.get_top_extremes_per_city(
        Inputs(spark, data_dir).current_readings()
    )


def severe_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Episodes of consecutive severe hours with their duration, precipitation and peak gust."""
    variables = ("precipitation", "wind_gusts_10m", "weather_code")
    return extremes.severe_episodes(
        Inputs(spark, data_dir).plausible_readings(*variables)
    )


def daily_comfort_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap between heat index and temperature per city-day, and when the heat index peaked."""
    variables = ("temperature_2m", "relative_humidity_2m")
    return reports.compute_comfort_gaps(
        Inputs(spark, data_dir).plausible_readings(*variables)
    )


def daily_city_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top three cities by precipitation, heat, variability, wind and severe weather."""
    return reports.rank_daily_leaders(Inputs(spark, data_dir).plausible_readings())


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical deviation from the daily mean temperature per city and hour of day."""
    return reports.compute_diurnal_profiles(
        Inputs(spark, data_dir).plausible_readings("temperature_2m")
    )


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per city and week, with subtotals per city, per week and overall."""
    variables = ("temperature_2m", "precipitation", "weather_code")
    return reports.roll_up_weeks(Inputs(spark, data_dir).plausible_readings(*variables))


def weather_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distribution of hours by weather code for each city."""
    return reports.summarise_weather_codes(
        Inputs(spark, data_dir).current_readings("weather_code")
    )


def true_utc_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """An hourly summary across all cities, with local timestamps converted to UTC."""
    inputs = Inputs(spark, data_dir)
    readings = inputs.plausible_readings(
        "temperature_2m", "wind_gusts_10m", "weather_code"
    )
    return reports.summarise_by_utc_hour(
        readings, reports.get_latest_utc_offsets(inputs.rated_responses())
    )


def rolling_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling 24-hour and 72-hour precipitation totals for every hour."""
    variables = ("precipitation", "wind_gusts_10m")
    return trends.rolling_precipitation(
        Inputs(spark, data_dir).plausible_readings(*variables)
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change and rolling seven-day metrics per city and day."""
    variables = ("temperature_2m", "precipitation")
    return trends.compute_daily_trends(
        Inputs(spark, data_dir).plausible_readings(*variables)
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours that are unusually warm or cool for their city and time of day."""
    readings = Inputs(spark, data_dir).plausible_readings("temperature_2m")
    return trends.temperature_anomalies(readings)


def approx_daily_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily quantiles of every measure across all cities."""
    return sketches.compute_daily_quantiles(
        Inputs(spark, data_dir).current_readings(*MEASURES)
    )


def approx_affected_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with severe weather per day, week and to date, estimated from stored sketches."""
    table = Warehouse.trial(spark).table(AFFECTED_CITY_SKETCHES)
    table.replace(
        sketches.sketch_affected_cities(Inputs(spark, data_dir).table("hourly_history"))
    )
    return sketches.estimate_affected_cities_by_date(table.read())
