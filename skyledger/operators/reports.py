"""Reports that summarise readings by city and period."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    SECOND,
    floor_to_hour,
    add_micros,
    utc_date,
    utc_hour,
    week_start,
)
from skyledger.functions.evaluation import with_pushdown_barrier
from skyledger.functions.exact import (
    half_away,
    to_millionths,
    round_half_up,
    rounded_difference,
    rounded_mean,
    rounded_sum,
    rounded_total,
    subtotal,
)
from skyledger.functions.weather import heat_index, heat_index_applies, is_severe
from skyledger.operators.decoding import parse_json
from skyledger.operators.ranking import first_per_group, top_n_per_group
from skyledger.operators.readings import (
    deviation_from_mean,
    rebalance_by_city_period,
    with_date,
    colocate_city_days,
    with_hourly_indicators,
)
from skyledger.schemas import DAY_KEY

LEADER_MEASURES = (
    "total_precipitation_mm",
    "max_temp_c",
    "temp_range_c",
    "max_wind_gust_kmh",
    "severe_weather_hours",
)
MAX_UTC_OFFSET_SECONDS = 86_400


def summarise_enriched_days(enriched: DataFrame) -> DataFrame:
    """Aggregate enriched readings into the ten daily measures per city and date.

    Nulls are ignored, so a measure without values is null rather than zero.
    """
    temperature = F.col("temperature_2m")
    min_temp = F.min(temperature)
    max_temp = F.max(temperature)
    return enriched.groupBy(DAY_KEY).agg(
        rounded_mean(temperature, 1).alias("avg_temp_c"),
        round_half_up(min_temp, 1).alias("min_temp_c"),
        round_half_up(max_temp, 1).alias("max_temp_c"),
        rounded_difference(max_temp, min_temp, 1).alias("temp_range_c"),
        rounded_mean(F.col("relative_humidity_2m"), 1).alias("avg_humidity_pct"),
        rounded_sum(F.col("precipitation"), 2).alias("total_precipitation_mm"),
        rounded_mean(F.col("wind_speed_10m"), 1).alias("avg_wind_speed_kmh"),
        round_half_up(F.max("wind_gusts_10m"), 1).alias("max_wind_gust_kmh"),
        F.count_if("is_severe_weather").alias("severe_weather_hours"),
        rounded_mean(F.col("heat_index"), 1).alias("avg_heat_index"),
    )


def summarise_days(readings: DataFrame) -> DataFrame:
    """Aggregate unenriched readings into the ten daily measures per city and date."""
    return summarise_enriched_days(with_hourly_indicators(colocate_city_days(readings)))


def rank_daily_leaders(readings: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top cities per date for five measures, breaking ties by ascending city name."""
    measure_cols = [F.col(name).cast("double").alias(name) for name in LEADER_MEASURES]
    unpivoted = (
        summarise_days(readings)
        .unpivot(DAY_KEY, measure_cols, "measure", "measure_value")
        .filter(F.col("measure_value").isNotNull())
    )
    order_by = [F.desc("measure_value"), "city_name"]
    leaders = top_n_per_group(unpivoted, ["date", "measure"], order_by, top_n)
    return leaders.select("date", "measure", "place", "city_name", "measure_value")


def compute_comfort_gaps(readings: DataFrame) -> DataFrame:
    """Summarise heat index minus temperature per city-day, for hours where the index applies."""
    temperature = F.col("temperature_2m")
    humidity = F.col("relative_humidity_2m")
    gap = to_millionths(F.col("heat_index")) - to_millionths(temperature)
    earliest_peak = F.min(F.struct(-F.col("heat_index"), "timestamp"))["timestamp"]
    return (
        colocate_city_days(readings.filter(heat_index_applies(temperature, humidity)))
        .withColumn("heat_index", heat_index(temperature, humidity))
        .groupBy(DAY_KEY)
        .agg(
            F.count("*").alias("muggy_hours"),
            half_away(F.sum(gap), 2, F.count("*")).alias("avg_gap_c"),
            half_away(F.max(gap), 2).alias("max_gap_c"),
            F.max("heat_index").alias("peak_heat_index"),
            earliest_peak.alias("peak_timestamp"),
        )
    )


def compute_diurnal_profiles(readings: DataFrame) -> DataFrame:
    """Summarise the deviation from the daily mean temperature per city and hour of the day."""
    temperature = F.col("temperature_2m")
    deviation = F.col("deviation")
    return (
        with_date(readings.filter(temperature.isNotNull()))
        .withColumn("deviation", deviation_from_mean(temperature, DAY_KEY))
        .groupBy("city_name", utc_hour("timestamp").alias("hour"))
        .agg(
            F.count("*").alias("readings"),
            rounded_mean(deviation, 2).alias("avg_deviation_c"),
            F.min(deviation).alias("min_deviation_c"),
            F.max(deviation).alias("max_deviation_c"),
            F.stddev_samp(deviation).alias("stddev_deviation_c"),
        )
    )


def roll_up_weeks(readings: DataFrame) -> DataFrame:
    """Aggregate the readings per city and week, per city, per week and overall.

    Exact sums and counts are pre-aggregated per city-week, so the cube expands one row per
    city-week instead of every reading, and no level is a mean of means. The input is rebalanced
    by city-week first; otherwise every task would hold partial aggregates for all city-weeks.
    """
    temperature = F.col("temperature_2m")
    week = week_start(utc_date("timestamp"))
    rebalanced = rebalance_by_city_period(readings, week)
    city_weeks = rebalanced.groupBy("city_name", week.alias("week_start")).agg(
        F.count("*").alias("readings"),
        F.count_if(is_severe(F.col("weather_code"))).alias("severe"),
        F.count(temperature).alias("temperatures"),
        subtotal(temperature).alias("warmth"),
        F.min(temperature).alias("coldest"),
        F.max(temperature).alias("warmest"),
        subtotal(F.col("precipitation")).alias("rain"),
    )
    level = F.get(
        F.lit(["city_week", "city", "week", "all"]), F.grouping_id().cast("int")
    )
    totals = city_weeks.cube("city_name", "week_start").agg(
        F.sum("readings").alias("readings"),
        F.count_distinct("city_name").alias("cities"),
        F.sum("severe").alias("severe_weather_hours"),
        rounded_total(F.col("warmth"), 1, F.sum("temperatures")).alias("avg_temp_c"),
        round_half_up(F.min("coldest"), 1).alias("min_temp_c"),
        round_half_up(F.max("warmest"), 1).alias("max_temp_c"),
        rounded_total(F.col("rain"), 2).alias("total_precipitation_mm"),
        level.alias("level"),
    )
    return totals.select("level", *totals.columns[:-1])


def summarise_weather_codes(readings: DataFrame) -> DataFrame:
    """Count each city's hours by weather code; ties for most common go to the higher code."""
    code = F.col("weather_code")
    city_window = Window.partitionBy("city_name")
    frequency_window = city_window.orderBy(F.desc("hours"), code.desc())
    return (
        readings.filter(code.isNotNull())
        .groupBy("city_name", "weather_code")
        .agg(
            F.count("*").alias("hours"),
            F.count_distinct(utc_date("timestamp")).alias("days"),
        )
        .withColumns(
            {
                "share": F.col("hours") / F.sum("hours").over(city_window),
                "is_severe_weather": is_severe(code),
                "is_most_common": F.row_number().over(frequency_window) == 1,
            }
        )
    )


def _parse_json_integer(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def get_latest_utc_offsets(validated: DataFrame) -> DataFrame:
    """Return ``offset_seconds`` from each city's latest valid response that has a UTC offset."""
    raw_offset = parse_json("body", "utc_offset_seconds variant")["utc_offset_seconds"]
    offsets = (
        validated.filter(F.col("status") == "ok")
        .select(
            "city_name",
            "fetched_at",
            "response_id",
            with_pushdown_barrier(raw_offset.alias("json")),
        )
        .withColumn("offset_seconds", _parse_json_integer(F.col("json")))
        .filter(
            F.col("offset_seconds").between(
                -MAX_UTC_OFFSET_SECONDS, MAX_UTC_OFFSET_SECONDS
            )
        )
    )
    latest = first_per_group(
        offsets, ["city_name"], [F.desc("fetched_at"), F.desc("response_id")]
    )
    return latest.select("city_name", "offset_seconds")


def summarise_by_utc_hour(readings: DataFrame, offsets: DataFrame) -> DataFrame:
    """Aggregate across cities by UTC hour. Stored timestamps are in each city's local time."""
    utc_timestamp = add_micros("timestamp", -F.col("offset_seconds") * SECOND)
    return (
        readings.join(offsets, "city_name")
        .groupBy("city_name", floor_to_hour(utc_timestamp).alias("utc_hour"))
        .agg(
            F.bool_or(is_severe(F.col("weather_code"))).alias("severe"),
            F.min("temperature_2m").alias("coldest"),
            F.max("temperature_2m").alias("warmest"),
            F.max("wind_gusts_10m").alias("gust"),
        )
        .groupBy("utc_hour")
        .agg(
            F.count("*").alias("cities"),
            F.count_if("severe").alias("severe_cities"),
            F.min("coldest").alias("min_temp_c"),
            F.max("warmest").alias("max_temp_c"),
            F.max("gust").alias("max_wind_gust_kmh"),
        )
    )
