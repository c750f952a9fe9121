"""Strict string parsers that return null for malformed input instead of raising.

Input is validated with a regex because Spark's casts are too lenient: they accept ``1d`` as a
number, ``2025-1`` as a date and a bare ``T01:00`` as a time on the current date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, HOUR, SECOND, period_start, add_micros

DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_ISO_TIME_PATTERN = (
    rf"^{DATE_PATTERN}(T\d\d:\d\d(:\d\d)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"
)
_JSON_NUMBER_PATTERN = r"^ *-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)? *\z"
_AMOUNT_PATTERN = r"^ *-?\d+(\.\d+)? *\z"
_DAY_HOURS_TEMPLATE = " ".join(f"<date>T{hour:02d}:00" for hour in range(24))


def parse_number(text: Column) -> Column:
    """Parse a JSON number as a double, allowing surrounding spaces."""
    return F.when(text.rlike(_JSON_NUMBER_PATTERN), text.try_cast("double"))


def parse_whole_number(text: Column) -> Column:
    """Parse an integral JSON number that fits a bigint: ``95.0`` is valid, ``95.5`` is not."""
    number = text.try_cast("double")
    fits_bigint = (number == F.rint(number)) & (F.abs(number) < 2.0**63)
    value = F.coalesce(
        text.try_cast("bigint"), F.when(fits_bigint, number.try_cast("bigint"))
    )
    return F.when(text.rlike(_JSON_NUMBER_PATTERN), value)


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string as a monetary amount, rounded half away from zero to cents."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict ``YYYY-MM-DD`` format."""
    return F.when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[THH:MM[:SS][Z|+HH:MM|-HH:MM]]``, assuming UTC if there is no offset.

    The cast needs seconds and a time zone, and rejects offsets beyond 18 hours. The local time is
    therefore padded to a full UTC timestamp and cast, and the offset is subtracted afterwards.
    """
    length = F.length(text)
    offset_length = F.lit(len("+HH:MM"))
    has_offset = length.isin(
        len("YYYY-MM-DDTHH:MM+HH:MM"), len("YYYY-MM-DDTHH:MM:SS+HH:MM")
    )
    local_time = F.rtrim(
        F.left(text, length - has_offset.cast("int") * offset_length), F.lit("Z")
    )
    padded = F.overlay(F.lit("YYYY-MM-DDT00:00:00Z"), local_time, 1)
    offset_minutes = (
        F.right(text, offset_length).try_cast("interval hour to minute").cast("bigint")
    )
    offset_micros = F.when(has_offset, offset_minutes * 60 * SECOND).otherwise(0)
    return F.when(
        text.rlike(_ISO_TIME_PATTERN),
        add_micros(padded.try_cast("timestamp"), -offset_micros),
    )


def parse_instants(texts: Column) -> Column:
    """Apply ``parse_instant`` to every element of an array.

    Most arrays hold consecutive hours for full days. As a fast path, generate the expected values
    from the first date and compare them as one string, which is much cheaper than parsing each.
    """
    count = F.array_size(texts)
    first_date = parse_date(F.substring(F.get(texts, 0), 1, 10))
    expected_days = F.transform(
        F.sequence(F.lit(0), (count / 24 - 1).cast("int")),
        lambda day: F.replace(
            F.lit(_DAY_HOURS_TEMPLATE),
            F.lit("<date>"),
            F.date_add(first_date, day).cast("string"),
        ),
    )
    is_regular = (count % 24 == 0) & (
        F.array_join(texts, " ", "") == F.array_join(expected_days, " ")
    )
    midnight = period_start(F.unix_date(first_date), DAY)
    hours = F.sequence(
        midnight, add_micros(midnight, (count - 1) * HOUR), F.expr("INTERVAL 1 HOUR")
    )
    return F.coalesce(F.when(is_regular, hours), F.transform(texts, parse_instant))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of Unicode letters; null input gives an empty array."""
    tokens = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\p{L}+"), 0)
    return F.transform(tokens, lambda token: F.lower(token))
