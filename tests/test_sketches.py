"""Check approximate results against exact counts and ranks."""

from collections import defaultdict
from datetime import date, timedelta
from random import Random

import numpy as np

from skyledger.operators.readings import with_date
from skyledger.operators.sketches import (
    PERCENTILES,
    estimate_affected_cities_between,
    compute_daily_quantiles,
    sketch_affected_cities,
)
from skyledger.plans.inputs import Inputs
from skyledger.plans.reports.queries import (
    approx_affected_cities,
    approx_daily_quantiles,
)
from skyledger.schemas import MEASURES
from tests.builders import make_df, make_reading, write_tables


def assert_ranks_are_close(quantiles_df, readings_df):
    values_pdf = with_date(readings_df).toPandas().melt("date", list(MEASURES)).dropna()
    groups = {
        key: np.sort(rows["value"])
        for key, rows in values_pdf.groupby(["date", "variable"])
    }
    estimates = {(row.date, row.variable_name): row for row in quantiles_df.collect()}
    assert estimates.keys() == groups.keys()
    for key, sorted_values in groups.items():
        assert estimates[key].value_count == len(sorted_values)
        for percentile in PERCENTILES:
            ranks = (
                np.flatnonzero(sorted_values == estimates[key][f"p{percentile:02d}"])
                + 1
            )
            assert (
                abs(ranks - percentile / 100 * len(sorted_values)).min()
                <= 0.002 * len(sorted_values) + 1
            )


def test_quantiles_are_within_tolerance_on_edge_case_readings(spark, awkward_dir):
    readings_df = Inputs(spark, awkward_dir).current_readings()
    assert_ranks_are_close(approx_daily_quantiles(spark, awkward_dir), readings_df)


def test_quantiles_are_within_tolerance_when_merged_across_partitions(spark):
    rng = Random(4)
    rows = [
        make_reading(f"P{n}", 0, precipitation=rng.expovariate()) for n in range(40_000)
    ]
    readings_df = make_df(spark, "hourly_history", rows).repartition(16)
    assert_ranks_are_close(compute_daily_quantiles(readings_df), readings_df)


def test_affected_city_estimates_are_within_five_percent(spark, tmp_path):
    rng = Random(5)
    affected_by_date = defaultdict(set)
    rows = []
    for day, city_count in {0: 0, 1: 3, 2: 9000, 8: 4000, 9: 0, 16: 0}.items():
        city_names = {f"P{n}" for n in rng.sample(range(12_000), city_count)}
        affected_by_date[date(2025, 1, 1) + timedelta(day)] = city_names
        rows += [
            make_reading(name, 24 * day + 23, weather_code=65) for name in city_names
        ] * 2
        rows.append(make_reading("Calm", 24 * day, weather_code=100))

    def get_exact_count(end_date, days):
        return len(
            set().union(
                *(
                    affected_by_date.get(end_date - timedelta(n), ())
                    for n in range(days)
                )
            )
        )

    data_dir = write_tables(tmp_path, {"hourly_history": rows})
    estimates = approx_affected_cities(spark, data_dir).collect()
    assert {row.date for row in estimates} == set(affected_by_date)
    for row in estimates:
        for estimate, days in zip(row[1:], (1, 7, 100), strict=True):
            assert abs(
                estimate - get_exact_count(row.date, days)
            ) <= 0.05 * get_exact_count(row.date, days)

    sketches_df = sketch_affected_cities(
        Inputs(spark, data_dir).table("hourly_history")
    )
    assert (
        estimate_affected_cities_between(
            sketches_df, date(2025, 1, 1), date(2025, 1, 2)
        )
        == 3
    )
    assert (
        estimate_affected_cities_between(
            sketches_df, date(2026, 1, 1), date(2026, 1, 2)
        )
        == 0
    )
