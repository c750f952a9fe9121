"""Nearest-neighbour search, near-duplicate detection and storm clustering across locations."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import regions
from skyledger.operators.proximity import find_nearest_neighbours
from skyledger.plans.inputs import Inputs


def nearest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's five nearest neighbours within 150 km."""
    return find_nearest_neighbours(Inputs(spark, data_dir).table("locations"))


def location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate locations into connected components, linking pairs within 15 km."""
    return regions.group_locations(Inputs(spark, data_dir).table("locations"))


def moved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rows whose coordinates differ from the configured ones, with the distance."""
    inputs = Inputs(spark, data_dir)
    return regions.find_moved_locations(
        inputs.table("hourly_history"), inputs.table("locations")
    )


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find in-range temperatures more than 6 degrees Celsius from their neighbours' median."""
    readings = Inputs(spark, data_dir).plausible_readings("temperature_2m")
    return regions.check_against_neighbours(
        readings, nearest_locations(spark, data_dir)
    )


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster severe weather hours into storms, linked across time and locations within 50 km."""
    inputs = Inputs(spark, data_dir)
    return regions.find_storms(
        inputs.current_readings("weather_code"), inputs.table("locations")
    )
