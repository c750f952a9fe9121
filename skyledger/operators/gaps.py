"""Gap detection, interpolation and stuck-value checks for each city's hourly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import (
    HOUR,
    SECOND,
    floor_to_hour,
    hours_between,
    micros_between,
    period_index,
    period_start,
    add_micros,
)
from skyledger.functions.exact import half_away, to_millionths
from skyledger.operators.series import (
    BLOCK,
    collapse_runs,
    previous_timestamp,
    with_trailing_windows,
)
from skyledger.schemas import HOUR_KEY

INTERPOLATION_VARIABLES = ("temperature_2m", "relative_humidity_2m", "pressure_msl")
STUCK_CHECK_VARIABLES = ("temperature_2m", "wind_speed_10m", "pressure_msl")


def find_gaps(history: DataFrame) -> DataFrame:
    """Return each city's pairs of consecutive timestamps that are more than an hour apart.

    A gap cannot fit inside a clock hour, so each hour is aggregated to its first and last
    timestamp. Rebalancing first bounds the partition size; otherwise a task would hold every hour
    in its input files. Gaps are then detected within time blocks. Only the first hour of each
    block enters the city-wide window, where it is compared with the end of the previous block.
    """
    block_window = Window.partitionBy("city_name", "block").orderBy("first_after")
    full_block = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.isnull("previous")
    city_window = Window.partitionBy(
        "city_name", F.when(~is_first, F.col("block"))
    ).orderBy("block")
    last_before = F.coalesce("previous", F.lag("block_end").over(city_window))
    return (
        history.select(HOUR_KEY)
        .hint("rebalance", *HOUR_KEY)
        .groupBy("city_name", period_index("timestamp", HOUR))
        .agg(F.min("timestamp").alias("first_after"), F.max("timestamp").alias("last"))
        .withColumn("block", period_index("first_after", BLOCK))
        .withColumns(
            {
                "previous": F.lag("last").over(block_window),
                "block_end": F.max("last").over(full_block),
            }
        )
        .filter(is_first | (micros_between("previous", "first_after") > HOUR))
        .select("city_name", last_before.alias("last_before"), "first_after")
        .withColumn(
            "missing_hours", F.ceil(hours_between("last_before", "first_after")) - 1
        )
        .filter(F.col("missing_hours") > 0)
    )


def interpolate_gaps(
    readings: DataFrame,
    variables: Sequence[str] = INTERPOLATION_VARIABLES,
    max_hours: int = 6,
) -> DataFrame:
    """Linearly interpolate the clock hours between non-null values at most ``max_hours`` apart.

    Only interpolated values are returned, so they cannot be mistaken for observations.
    """
    ts = F.col("timestamp")

    def build_lookback_columns(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        segments = [
            F.struct(
                F.lit(name).alias("variable_name"),
                F.max(F.when(F.col(name).isNotNull(), ts))
                .over(preceding)
                .alias("since"),
                F.last(name, ignorenulls=True).over(preceding).alias("start_value"),
                F.col(name).alias("end_value"),
            )
            for name in variables
        ]
        hour_aligned_ts = F.when(ts == floor_to_hour(ts), ts)
        lookback_window = window.rangeBetween(-max_hours * HOUR, -1)
        return {
            "stretches": F.array(*segments),
            "hours_read": F.collect_list(hour_aligned_ts).over(lookback_window),
        }

    first_hour = period_index("since", HOUR) + 1
    last_hour = period_index(add_micros("until", -1), HOUR)
    missing_hours = (
        with_trailing_windows(
            readings, ["city_name"], max_hours * HOUR, build_lookback_columns
        )
        .select("city_name", ts.alias("until"), "hours_read", F.inline("stretches"))
        .filter(F.col("end_value").isNotNull() & (first_hour <= last_hour))
        .filter(micros_between("since", "until") <= max_hours * HOUR)
        .withColumn("hour", F.explode(F.sequence(first_hour, last_hour)))
        .withColumn("timestamp", period_start(F.col("hour"), HOUR))
    )
    start = to_millionths(F.col("start_value"))
    end = to_millionths(F.col("end_value"))
    elapsed = micros_between("since", "timestamp") / SECOND
    duration = micros_between("since", "until") / SECOND
    return missing_hours.select(
        "city_name",
        "variable_name",
        "timestamp",
        half_away(start + (end - start) * elapsed / duration, 3).alias("filled_value"),
        F.array_contains("hours_read", ts).alias("had_reading"),
    )


def find_stuck_values(
    readings: DataFrame,
    variables: Sequence[str] = STUCK_CHECK_VARIABLES,
    min_readings: int = 6,
) -> DataFrame:
    """Find values that stay the same for at least ``min_readings`` consecutive hours.

    Few values equal the previous one, so filtering to those first leaves little data to group.
    """

    def compare_with_previous(window: WindowSpec) -> dict[str, Column]:
        repeats = {
            name: F.when(F.col(name) == F.lag(name).over(window), F.col(name))
            for name in variables
        }
        return {"reach": previous_timestamp(window, HOUR), **repeats}

    repeated = (
        with_trailing_windows(readings, ["city_name"], HOUR, compare_with_previous)
        .unpivot([*HOUR_KEY, "reach"], list(variables), "variable_name", "stuck_value")
        .dropna()
        .withColumns({"since": F.col("reach"), "repeats": F.lit(1)})
    )
    key = ["city_name", "variable_name"]
    runs = collapse_runs(
        repeated, key, {"since": F.min, "repeats": F.sum, "stuck_value": F.max}
    )
    return runs.select(
        *key,
        F.col("since").alias("first_timestamp"),
        "last_timestamp",
        (F.col("repeats") + 1).alias("readings"),
        "stuck_value",
    ).filter(F.col("readings") >= min_readings)
