"""Deterministic sums, means and rounding that do not depend on row order.

Means of readings with one decimal place often fall exactly on a rounding tie, where floating-point
summation error would decide the last digit. Values are therefore scaled to integer millionths
first. Doubles add integers exactly up to 2**53 (totals of nine billion), and the quotient of two
such integers is a tie only if the true quotient is. Unlike decimals, this needs no string
conversion.

An extreme outlier would cost such a sum its precision, so multiples of ``LARGE`` are summed
separately. Results are exact below ``VAST``. Above it they are approximate but remain finite.

Billions of ordinary values also exceed 2**53 millionths. Totals at that scale are computed from
subtotals, which store their millionths as decimals.
"""

import math
import sys
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

MILLION = 1e6
LARGE, VAST = 1 << 23, 1e21

# Tolerance for standard deviation thresholds, so float error cannot push a boundary value over.
TIE_MARGIN = 1 + 1e-11


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def to_millionths(value: Column) -> Column:
    """Scale a value to integer millionths (fixed point with six decimal places)."""
    return F.rint(value * MILLION)


def half_away(total: Column, places: int, count: Column | int = 1) -> Column:
    """Convert ``total / count`` from millionths to original units, rounding half away from zero.

    Scaling by the next double above 1 breaks ties without the string conversion in ``round``.
    """
    adjusted = total / (count * 10.0 ** (6 - places)) * math.nextafter(1.0, math.inf)
    return F.rint(adjusted) / 10.0**places + 0.0


def half_even(total: Column, places: int, count: Column | int = 1) -> Column:
    """Convert ``total / count`` from millionths to original units, rounding half to even.

    Adding zero normalizes -0.0 to 0.0.
    """
    return F.rint(total / (count * 10.0 ** (6 - places))) / 10.0**places + 0.0


def _apply_window(agg_expr: Column, window: WindowSpec | None) -> Column:
    return agg_expr if window is None else agg_expr.over(window)


class _Parts(NamedTuple):
    """A number split into two integers: multiples of ``LARGE`` and a remainder in millionths."""

    multiples: Column
    rest: Column

    @classmethod
    def of(cls, value: Column) -> "_Parts":
        multiples = F.rint(value / LARGE)
        return cls(multiples, to_millionths(value - multiples * LARGE))

    def each(self, func: Callable[[Column], Column]) -> "_Parts":
        return _Parts(*map(func, self))

    def minus(self, other: "_Parts") -> "_Parts":
        return _Parts(self.multiples - other.multiples, self.rest - other.rest)

    def summed(self, window: WindowSpec | None = None) -> "_Parts":
        return self.each(lambda part: _apply_window(F.sum(part), window))

    def divided(
        self, count: Column | int, places: int, to_even: bool = False
    ) -> Column:
        round_double, round_decimal = (
            (half_even, F.bround) if to_even else (half_away, F.round)
        )
        magnitude = F.abs(self.multiples)
        remainder = self.rest.cast("decimal(26,0)") * F.expr("0.000001")
        total = (self.multiples.cast("decimal(15,0)") * LARGE + remainder).cast(
            "decimal(28,6)"
        )
        approximation = F.least(magnitude / count * LARGE, F.lit(sys.float_info.max))
        return (
            F.when(magnitude == 0, round_double(self.rest, places, count))
            .when(
                magnitude < VAST / LARGE,
                round_decimal(total / count, places).cast("double"),
            )
            .otherwise(F.signum(self.multiples) * approximation)
        )


def round_half_up(value: Column, places: int) -> Column:
    """Round a value half away from zero, treating it as a decimal with scale 6."""
    fast_result = half_away(to_millionths(value), places)
    return F.when(F.abs(value) < LARGE, fast_result).otherwise(F.round(value, places))


def rounded_difference(value: Column, other: Column, places: int) -> Column:
    """Return the exact ``value - other``, rounded half away from zero; null if either is null."""
    return _Parts.of(value).minus(_Parts.of(other)).divided(1, places)


def rounded_sum(value: Column, places: int, over: WindowSpec | None = None) -> Column:
    """Return the exact group or window sum, rounded half away from zero; null if no values."""
    return _Parts.of(value).summed(over).divided(1, places)


def rounded_mean(value: Column, places: int, over: WindowSpec | None = None) -> Column:
    """Return the exact group or window mean, rounded half away from zero; null if no values."""
    return (
        _Parts.of(value)
        .summed(over)
        .divided(_apply_window(F.count(value), over), places)
    )


def subtotal(value: Column) -> Column:
    """Aggregate values into an exact, unrounded partial sum for ``rounded_total``."""
    multiples, remainder = _Parts.of(value).summed()
    return F.struct(
        multiples.alias("multiples"), remainder.cast("decimal(26,0)").alias("rest")
    )


def rounded_total(subtotals: Column, places: int, count: Column | int = 1) -> Column:
    """Sum any number of subtotals exactly, divide by ``count`` and round half away from zero."""
    remainder_sum = F.sum(subtotals["rest"])
    modulus = LARGE * int(MILLION)
    remainder = remainder_sum % modulus
    multiples = F.sum(subtotals["multiples"]) + (
        (remainder_sum - remainder) / modulus
    ).cast("double")
    return _Parts(multiples, remainder.cast("double")).divided(count, places)


def rounded_deviation(value: Column, window: WindowSpec, places: int) -> Column:
    """Return a value minus the exact mean over its window, rounded half to even."""
    parts = _Parts.of(value)
    count = F.count(value).over(window)
    scaled_deviation = parts.each(lambda part: part * count).minus(parts.summed(window))
    return scaled_deviation.divided(count, places, to_even=True)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles; null if either operand is null or the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
