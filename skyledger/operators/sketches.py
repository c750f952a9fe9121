"""Approximate quantiles and distinct counts across all cities, using bounded-size sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.weather import is_severe
from skyledger.operators.readings import with_date
from skyledger.schemas import MEASURES

PERCENTILES = (1, 25, 50, 75, 99)

# 2**14 HyperLogLog registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def compute_daily_quantiles(
    readings: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Return approximate percentiles per measure and date, accurate to ``rank_error`` in rank."""
    fractions = [percentile / 100 for percentile in PERCENTILES]
    accuracy = round(1 / rank_error)
    profiles = [
        F.struct(
            F.lit(name).alias("variable_name"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, fractions, accuracy).alias("quantiles"),
        )
        for name in MEASURES
    ]
    quantiles = [
        F.get("quantiles", i).alias(f"p{p:02d}") for i, p in enumerate(PERCENTILES)
    ]
    return (
        with_date(readings)
        .groupBy("date")
        .agg(F.array(*profiles).alias("profiles"))
        .select("date", F.inline("profiles"))
        .filter(F.col("value_count") > 0)
        .select("date", "variable_name", "value_count", *quantiles)
    )


def sketch_affected_cities(history: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` per date of the cities with severe weather."""
    affected_city_hash = F.when(
        is_severe(F.col("weather_code")), F.xxhash64("city_name")
    )
    sketch = F.hll_sketch_agg(affected_city_hash, SKETCH_BITS)
    return with_date(history).groupBy("date").agg(sketch.alias("sketch"))


def estimate_affected_cities_by_date(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct counts of affected cities.

    Only the sketches are read, one row per date.
    """
    week_window = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    cumulative = Window.orderBy(F.unix_date("date"))
    return sketches.select(
        "date",
        F.hll_sketch_estimate("sketch").alias("cities_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "cities_7d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative)).alias(
            "cities_to_date"
        ),
    )


def estimate_affected_cities_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> int:
    """Estimate the distinct count of affected cities over an inclusive date range."""
    in_range_df = sketches.filter(F.col("date").between(start_date, end_date))
    return in_range_df.select(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[
        0
    ]
