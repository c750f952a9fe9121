"""Heat index and severe weather expressions for individual readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.exact import finite

# Rothfusz heat index regression in Celsius: (coefficient, temperature exponent, humidity exponent).
HEAT_INDEX_TERMS = (
    (-8.784695, 0, 0),
    (1.61139411, 1, 0),
    (2.338549, 0, 1),
    (-0.14611605, 1, 1),
    (-0.012308094, 2, 0),
    (-0.016424828, 0, 2),
    (0.002211732, 2, 1),
    (0.00072546, 1, 2),
    (-0.000003582, 2, 2),
)

# Minimum temperature and relative humidity for which the regression is valid.
HEAT_INDEX_MIN_TEMP_C = 27
HEAT_INDEX_MIN_HUMIDITY_PCT = 40

# Inclusive range of WMO codes classified as severe.
SEVERE_CODES = (65, 99)

# An hour above either threshold is extreme, regardless of its WMO code.
EXTREME_GUST_KMH = 50
EXTREME_PRECIPITATION_MM = 5


def heat_index_applies(temperature: Column, humidity: Column) -> Column:
    """Check whether temperature and humidity are high enough for the heat index to apply."""
    return (temperature >= HEAT_INDEX_MIN_TEMP_C) & (
        humidity >= HEAT_INDEX_MIN_HUMIDITY_PCT
    )


def heat_index(temperature: Column, humidity: Column) -> Column:
    """Return the heat index where it applies, otherwise the temperature.

    The index is rounded half to even to one decimal place, and is null if the regression overflows.
    """
    temperature_powers = (F.lit(1.0), temperature, temperature * temperature)
    humidity_powers = (F.lit(1.0), humidity, humidity * humidity)
    raw_index = sum(
        temperature_powers[t] * coefficient * humidity_powers[h]
        for coefficient, t, h in HEAT_INDEX_TERMS
    )
    index_tenths = finite(F.rint(raw_index * 10))
    return F.when(
        heat_index_applies(temperature, humidity), index_tenths / 10
    ).otherwise(temperature)


def is_severe(code: Column) -> Column:
    """Check whether a WMO code is severe. A null code gives false, so the flag is never null."""
    return code.isNotNull() & code.between(*SEVERE_CODES)


def is_extreme(code: Column, gust: Column, precipitation: Column) -> Column:
    """Return a predicate for extreme hours: true if any condition holds, even if others are null."""
    return (
        is_severe(code)
        | (gust > EXTREME_GUST_KMH)
        | (precipitation > EXTREME_PRECIPITATION_MM)
    )
