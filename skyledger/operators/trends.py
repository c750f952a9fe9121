"""Rolling aggregates, daily trends and anomaly detection per city."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR, time_of_day
from skyledger.functions.exact import (
    TIE_MARGIN,
    half_away,
    to_millionths,
    rounded_difference,
    rounded_mean,
    rounded_sum,
)
from skyledger.operators.readings import colocate_city_days
from skyledger.operators.series import trailing_total, with_trailing_windows
from skyledger.schemas import DAY_KEY, HOUR_KEY

# Values above this limit use a separate running total to avoid precision loss in later values.
_PRECIPITATION_LIMIT_MM = 1e6


def rolling_precipitation(readings: DataFrame) -> DataFrame:
    """Compute rolling 24-hour and 72-hour precipitation totals for each reading.

    Windows are time-based: missing hours reduce the row count and never pull in older readings.
    """
    scaled_precip = to_millionths(F.col("precipitation"))
    is_outlier = F.abs("precipitation") > _PRECIPITATION_LIMIT_MM
    sums = (
        F.sum(F.when(~is_outlier, scaled_precip)),
        F.sum(F.when(is_outlier, scaled_precip)),
    )

    def build_rolling_columns(window: WindowSpec) -> dict[str, Column]:
        columns = {}
        for hours in (24, 72):
            count = trailing_total(F.count("precipitation"), window, hours * HOUR)
            total = sum(
                trailing_total(partial_sum, window, hours * HOUR)
                for partial_sum in sums
            )
            columns[f"precipitation_{hours}h_mm"] = F.when(
                count > 0, half_away(total, 2)
            )
            columns[f"hours_{hours}h"] = count
        columns["max_gust_24h_kmh"] = F.max("wind_gusts_10m").over(
            window.rangeBetween(1 - DAY, 0)
        )
        return columns

    cols = ("precipitation", "wind_gusts_10m")
    df = readings.select(*HOUR_KEY, *cols)
    return with_trailing_windows(
        df, ["city_name"], 72 * HOUR, build_rolling_columns
    ).drop(*cols)


def compute_daily_trends(readings: DataFrame) -> DataFrame:
    """Compute day-over-day temperature change and rolling 7-day metrics per city and date.

    Each window partition has one row per date, so its size is bounded by the number of dates.
    """
    daily_df = (
        colocate_city_days(readings)
        .groupBy(DAY_KEY)
        .agg(
            rounded_mean(F.col("temperature_2m"), 1).alias("avg_temp_c"),
            rounded_sum(F.col("precipitation"), 2).alias("total_precipitation_mm"),
        )
        .withColumn("day", F.unix_date("date"))
    )
    city_window = Window.partitionBy("city_name").orderBy("day")
    prev_day_window = city_window.rangeBetween(-1, -1)
    week_window = city_window.rangeBetween(-6, 0)
    avg_temp = F.col("avg_temp_c")
    total_precip = F.col("total_precipitation_mm")
    return daily_df.withColumns(
        {
            "temp_change_c": rounded_difference(
                avg_temp, F.max(avg_temp).over(prev_day_window), 1
            ),
            "days_7d": F.count(avg_temp).over(week_window),
            "avg_temp_7d_c": rounded_mean(avg_temp, 2, over=week_window),
            "precipitation_7d_mm": rounded_sum(total_precip, 2, over=week_window),
        }
    ).drop("day")


def temperature_anomalies(
    readings: DataFrame, days: int = 14, min_days: int = 7, z_threshold: float = 3.0
) -> DataFrame:
    """Find temperature outliers by z-score against the same time of day in the prior ``days``."""
    temperature = F.col("temperature_2m")
    z_score = F.col("z_score")

    def build_baseline_columns(window: WindowSpec) -> dict[str, Column]:
        baseline = window.rangeBetween(-days * DAY, -DAY)
        stddev = F.stddev_samp(temperature).over(baseline)
        return {
            "baseline_days": F.count(temperature).over(baseline),
            "baseline_stddev": stddev,
            "z_score": F.try_divide(
                temperature - F.avg(temperature).over(baseline), stddev
            ),
        }

    df = readings.filter(temperature.isNotNull()).select(
        *HOUR_KEY, temperature, time_of_day("timestamp").alias("time_of_day")
    )
    return (
        with_trailing_windows(
            df, ["city_name", "time_of_day"], days * DAY, build_baseline_columns
        )
        .filter(
            (F.col("baseline_days") >= min_days)
            & (F.abs(z_score) > z_threshold * TIE_MARGIN)
        )
        .withColumn("direction", F.when(z_score > 0, "warm").otherwise("cool"))
        .drop("time_of_day")
    )
