"""Check deduplication, derived fields and the two main reports against hand-computed values."""

from datetime import date
from itertools import permutations
from math import inf, nan

import pytest

from skyledger.operators.extremes import get_top_extremes
from skyledger.operators.readings import current_readings, enrich
from skyledger.operators.reports import (
    compute_comfort_gaps,
    roll_up_weeks,
    summarise_days,
)
from skyledger.operators.trends import compute_daily_trends, rolling_precipitation
from tests.builders import at, make_df, make_reading, collect_sorted_tuples

COLUMNS = ("temperature_2m", "relative_humidity_2m", "precipitation", "wind_gusts_10m")


@pytest.fixture
def one_day(spark):
    hourly_values = [
        ((27.0, 40.0, 0.0, 50.0), 64),
        ((26.9, 90.0, 5.0, 50.1), 3),
        ((32.0, 70.0, 5.1, 20.0), 65),
        ((35.0, 39.0, None, 30.0), 99),
        ((None, 80.0, 0.2, None), 100),
        ((30.0, None, 0.0, 10.0), None),
    ]
    rows = [
        make_reading(
            "A", hour, weather_code=code, **dict(zip(COLUMNS, values, strict=True))
        )
        for hour, (values, code) in enumerate(hourly_values)
    ]
    return make_df(spark, "hourly_history", rows)


def test_derived_fields(one_day):
    columns = (
        "hour",
        "heat_index",
        "temp_deviation_from_daily_mean",
        "is_severe_weather",
    )
    assert collect_sorted_tuples(enrich(one_day), *columns) == [
        (0, 26.9, -3.18, False),
        (1, 26.9, -3.28, False),
        (2, 40.4, 1.82, True),
        (3, 35.0, 4.82, True),
        (4, None, None, False),
        (5, 30.0, -0.18, False),
    ]


def test_daily_summary_skips_nulls(one_day):
    assert collect_sorted_tuples(summarise_days(one_day)) == [
        ("A", date(2025, 1, 1), 30.2, 26.9, 35.0, 8.1, 63.8, 10.3, None, 50.1, 2, 31.8)
    ]


def test_extremes_are_ordered_by_precipitation_with_nulls_last(one_day):
    assert get_top_extremes(one_day).toArrow()["timestamp"].to_pylist() == [
        at(2),
        at(1),
        at(3),
    ]


def test_ties_round_to_even_in_deviations_and_away_from_zero_in_reports(spark):
    rows = [
        make_reading("A", 0, temperature_2m=12.325),
        make_reading("A", 1, temperature_2m=12.375),
    ]
    readings_df = make_df(spark, "hourly_history", rows)
    assert collect_sorted_tuples(
        enrich(readings_df), "temp_deviation_from_daily_mean"
    ) == [(-0.02,), (0.02,)]
    assert collect_sorted_tuples(
        summarise_days(readings_df), "avg_temp_c", "temp_range_c"
    ) == [(12.4, 0.1)]


def test_deduplication_keeps_latest_row_and_breaks_ties_by_greatest_finite_values(
    spark,
):
    rows = [
        make_reading("A", 0, fetched=1, temperature_2m=5.0, cloud_cover=1.0),
        make_reading("A", 0, fetched=2, cloud_cover=2.0),
        make_reading("A", 1, temperature_2m=nan, cloud_cover=3.0),
        make_reading("A", 1, temperature_2m=inf, cloud_cover=4.0),
        make_reading("A", 1, temperature_2m=-9.0, cloud_cover=0.0),
    ]
    current_df = current_readings(make_df(spark, "hourly_history", rows * 2))
    assert collect_sorted_tuples(
        current_df, "timestamp", "temperature_2m", "cloud_cover"
    ) == [
        (at(0), None, 2.0),
        (at(1), -9.0, 0.0),
    ]


def test_outlier_does_not_affect_rolling_sums_after_leaving_window(spark):
    amounts = {0: 1e30, 24: 0.1, 47: 0.2, 48: 0.4}
    rows = [
        make_reading("A", hour, precipitation=amount)
        for hour, amount in amounts.items()
    ]
    rolling_df = rolling_precipitation(make_df(spark, "hourly_history", rows))
    totals = [
        total
        for _, total in collect_sorted_tuples(
            rolling_df, "timestamp", "precipitation_24h_mm"
        )
    ]
    assert totals == [pytest.approx(1e30), 0.1, 0.3, 0.6]


@pytest.mark.parametrize(("huge", "error"), [(1e15, 0), (1e303, 1e-15)])
def test_large_values_cancel_exactly_without_overflow(spark, huge, error):
    rows = [
        make_reading(f"P{index}", hour, temperature_2m=value, precipitation=value)
        for index, values in enumerate(permutations([huge, 12.35, -huge]))
        for hour, value in enumerate(values)
    ]
    readings_df = make_df(spark, "hourly_history", rows)
    metric_columns = (
        "total_precipitation_mm",
        "avg_temp_c",
        "max_temp_c",
        "temp_range_c",
    )
    assert (
        collect_sorted_tuples(summarise_days(readings_df), *metric_columns)
        == [(12.35, 4.1, huge, 2 * huge)] * 6
    )
    deviations = sorted(
        set(
            collect_sorted_tuples(enrich(readings_df), "temp_deviation_from_daily_mean")
        )
    )
    expected = pytest.approx([-huge - 4.12, 8.23, huge - 4.12], rel=error, abs=0)
    assert [deviation for (deviation,) in deviations] == expected


def compute_grand_total(spark, values: list[float]) -> list[tuple]:
    """Roll up one city per value, and return the overall sum and mean."""
    rows = [
        make_reading(f"P{index}", 0, temperature_2m=value, precipitation=value)
        for index, value in enumerate(values)
    ]
    grand_total_df = roll_up_weeks(make_df(spark, "hourly_history", rows)).filter(
        "level = 'all'"
    )
    return collect_sorted_tuples(grand_total_df, "total_precipitation_mm", "avg_temp_c")


def test_large_values_cancel_across_cities_in_rollup(spark):
    assert compute_grand_total(spark, [1e15, 12.35, -1e15] * 20) == [(247.0, 4.1)]


@pytest.mark.parametrize(("last", "cents"), [(0.004999, 2), (0.005, 3)])
def test_large_grand_total_keeps_six_decimal_places_before_rounding(spark, last, cents):
    [(total, _)] = compute_grand_total(spark, [4_000_000.000001] * 20_000 + [last])
    assert total == (8_000_000_000_000 + cents) / 100


def test_large_daily_values_cancel_in_weekly_trend(spark):
    rows = [
        make_reading("A", 24 * day, temperature_2m=value, precipitation=value)
        for day, value in enumerate([1e15, 12.3, -1e15])
    ]
    last_day_df = compute_daily_trends(make_df(spark, "hourly_history", rows)).filter(
        "days_7d = 3"
    )
    assert collect_sorted_tuples(
        last_day_df, "avg_temp_7d_c", "precipitation_7d_mm"
    ) == [(4.1, 12.3)]


def test_comfort_gaps_count_only_muggy_hours(one_day):
    metric_columns = (
        "muggy_hours",
        "avg_gap_c",
        "max_gap_c",
        "peak_heat_index",
        "peak_timestamp",
    )
    assert collect_sorted_tuples(compute_comfort_gaps(one_day), *metric_columns) == [
        (2, 4.15, 8.4, 40.4, at(2))
    ]
