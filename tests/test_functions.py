from datetime import UTC, date, datetime
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal
from math import inf, nan
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skyledger.functions import clock, exact, geo, parsing, weather


@pytest.fixture
def check(spark):
    """Assert that a column function maps each key of ``cases`` to its value."""

    def assert_cases(function, cases):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        columns = zip(*rows, strict=True)
        table = pa.table({f"c{i}": list(values) for i, values in enumerate(columns)})
        result_df = spark.createDataFrame(table).select(
            function(*map(F.col, table.column_names))
        )
        assert (
            dict(zip(cases, result_df.toArrow()[0].to_pylist(), strict=True)) == cases
        )

    return assert_cases


def test_heat_index_applies_from_27_degrees_and_40_percent_without_clamping(check):
    check(
        weather.heat_index,
        {
            (27.0, 40.0): 26.9,
            (29.0, 81.0): 35.0,
            (32.0, 70.0): 40.4,
            (32.8, 64.0): 40.5,
            (40.0, 100.0): 107.9,
            (26.95, 90.0): 26.95,
            (35.0, 39.0): 35.0,
            (30.0, None): 30.0,
            (None, 80.0): None,
        },
    )


def test_only_codes_65_to_99_are_severe(check):
    check(weather.is_severe, {64: False, 65: True, 99: True, 100: False, None: False})


def test_hour_is_extreme_if_any_condition_is_met(check):
    check(
        weather.is_extreme,
        {
            (64, 50.0, 5.0): False,
            (None, 50.1, None): True,
            (0, None, 5.1): True,
            (65, 0.0, 0.0): True,
        },
    )


def test_finite_replaces_nan_and_infinities_with_null(check):
    check(exact.finite, {nan: None, inf: None, -inf: None, 1e308: 1e308, None: None})


@pytest.mark.parametrize(
    ("function", "mode"),
    [(exact.half_away, ROUND_HALF_UP), (exact.half_even, ROUND_HALF_EVEN)],
)
def test_rounded_quotients_match_decimal_arithmetic(check, function, mode):
    rng, cases = Random(0), {}
    for _ in range(3000):
        count = rng.randint(1, 200)
        total = rng.randint(-200_000, 200_000) * 5_000 * count + rng.choice(
            [-1, 0, 0, 1]
        )
        quotient = (Decimal(total) / count / 1_000_000).quantize(Decimal("0.01"), mode)
        cases[float(total), count] = float(quotient)
    check(lambda total, count: function(total, 2, count), cases)


def test_rounding_uses_decimal_semantics_and_handles_very_large_values(check):
    check(
        lambda value: exact.round_half_up(value, 2),
        {2.675: 2.68, -1.005: -1.01, 9.97e36: pytest.approx(9.97e36), None: None},
    )


def test_timestamps_without_offset_are_parsed_as_utc(check):
    malformed = [
        "2025-02-30",
        "2025-05-21 01:00",
        "2025-05-21T24:00",
        "2025-5-21",
        "T01:00",
        "",
    ]
    malformed += [
        "2025-05-21T01:00:00.5",
        "2025-05-21Z",
        "2025-05-21T01:00\n",
        "0000-01-01",
        None,
    ]
    check(
        parsing.parse_instant,
        {
            "2025-05-21": datetime(2025, 5, 21, tzinfo=UTC),
            "2025-05-21T01:02": datetime(2025, 5, 21, 1, 2, tzinfo=UTC),
            "2025-05-21T01:02Z": datetime(2025, 5, 21, 1, 2, tzinfo=UTC),
            "2025-05-21T01:02:03": datetime(2025, 5, 21, 1, 2, 3, tzinfo=UTC),
            "2025-05-21T00:00+02:00": datetime(2025, 5, 20, 22, tzinfo=UTC),
            "2025-05-21T00:00:09-03:30": datetime(2025, 5, 21, 3, 30, 9, tzinfo=UTC),
            **dict.fromkeys(malformed),
        },
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_array_parsing_matches_elementwise_parsing_across_dst_change(spark, zone):
    times = [
        f"2025-03-{day:02d}T{hour:02d}:00" for day in (8, 9, 10) for hour in range(24)
    ]
    arrays = [
        times,
        times[:24],
        times[1:25],
        times[:30],
        times[:24] + times[48:],
        times[::-1],
        [],
        None,
    ]
    arrays += [
        [*times[:5], value, *times[6:]]
        for value in (None, "", times[4], times[5] + "+01:00")
    ]
    arrays += [[text.replace("03-08", "02-30") for text in times[:24]], [None] * 24]
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", zone)
    texts = F.col("texts")
    parsed_df = session.createDataFrame(pa.table({"texts": arrays})).select(
        parsing.parse_instants(texts), F.transform(texts, parsing.parse_instant)
    )
    array_result, elementwise_result = parsed_df.toArrow().columns
    assert array_result.to_pylist() == elementwise_result.to_pylist()


def test_numbers_follow_the_json_grammar(check):
    malformed = dict.fromkeys(["1d", "1,5", "NaN", "", "0x1", "1\n"])
    check(parsing.parse_number, {" -1.5 ": -1.5, "1e2": 100.0, **malformed})


def test_integer_parsing_preserves_bigint_precision(check):
    check(
        parsing.parse_whole_number,
        {
            "95.0": 95,
            "9.5e1": 95,
            "95.5": None,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
        },
    )


def test_amounts_round_to_cents_half_away_from_zero(check):
    check(
        parsing.parse_amount,
        {
            " 2.675 ": Decimal("2.68"),
            "-0.005": Decimal("-0.01"),
            "1e3": None,
            "9" * 17: None,
        },
    )


def test_tokenization_lowercases_and_splits_on_non_letters(check):
    cases = {"Größe_2x  ÜBER-all 🙏": ["größe", "x", "über", "all"], "7": [], None: []}
    check(parsing.words, cases)


def test_utc_date_and_hour_handle_pre_epoch_timestamps(check):
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    check(clock.utc_date, {pre_epoch: date(1969, 12, 31)})
    check(clock.utc_hour, {pre_epoch: 23})
    check(clock.floor_to_hour, {pre_epoch: datetime(1969, 12, 31, 23, tzinfo=UTC)})


def test_weeks_start_on_monday_across_year_boundary(check):
    monday = date(2024, 12, 30)
    check(clock.week_start, {date(2025, 1, 5): monday, monday: monday})


def test_distance_handles_antimeridian_and_poles(check):
    check(
        lambda lat1, lon1, lat2, lon2: geo.distance_m(
            geo.to_point(lat1, lon1), geo.to_point(lat2, lon2)
        ),
        {
            (0.0, 179.5, 0.0, -179.5): 111_195,
            (89.5, 0.0, 89.5, 180.0): 111_195,
            (90.0, 10.0, 90.0, -70.0): 0,
        },
    )
