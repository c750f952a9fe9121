"""Decode the weather API's JSON bodies into typed arrays. Malformed input never fails a job.

A well-formed body is parsed once, directly into numeric arrays. One invalid element makes Spark
drop the whole array, so only bodies that fail this parse are reparsed element by element and
checked for defects.
"""

import math
from collections.abc import Collection
from secrets import token_hex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import parse_number, parse_whole_number
from skyledger.schemas import MEASURES, VARIABLES

HOURLY_FIELDS = ("time", *VARIABLES)

# Spark ignores trailing content after a complete JSON value. To detect it, the body is wrapped in
# an array with an end marker, which is second and last only if the body is exactly one value.
# The token is random so that a body cannot spoof the marker.
_END_TOKEN = token_hex(16)
_END_MARKER = f'{{"end_of_body":"{_END_TOKEN}"}}'

# The (time, measure, weather code) types for each of the three parsing modes.
_NATIVE_ARRAY_TYPES = ("array<string>", "array<double>", "array<bigint>")
_STRING_ARRAY_TYPES = ("array<string>",) * 3
_RAW_JSON_TYPES = ("string",) * 3


def _build_hourly_schema(
    types: tuple[str, ...], variables: Collection[str] = VARIABLES
) -> str:
    """Return the ``hourly`` schema. Unselected variables get a random suffix and never match."""
    time_type, measure_type, code_type = types
    fields = [
        f"{name if name in variables else name + _END_TOKEN}: {measure_type if name in MEASURES else code_type}"
        for name in VARIABLES
    ]
    return f"struct<time: {time_type}, {', '.join(fields)}>"


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse JSON in the API's dialect: unquoted NaN is allowed, single quotes are not."""
    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "damage"}
    return F.from_json(text, schema, options)


def _parse_with_end_marker(body: Column, element_type: str) -> Column:
    # Spark accepts unquoted INF and Infinity along with NaN. No other token, and no string we read,
    # contains a capital I, so replacing that letter invalidates only those two.
    sanitised_body = F.replace(body, F.lit("I"), F.lit("J"))
    wrapped_body = F.concat(
        F.lit('{"items":['), sanitised_body, F.lit(f",{_END_MARKER}]}}")
    )
    return parse_json(wrapped_body, f"items array<{element_type}>, damage string")


def _decode_well_formed_bodies(
    responses: DataFrame, body: Column, variables: Collection[str]
) -> DataFrame:
    """Parse well-formed bodies into ``_typed`` and keep any other raw body in ``_suspect``."""
    hourly_schema = _build_hourly_schema(_NATIVE_ARRAY_TYPES, variables)
    envelope = _parse_with_end_marker(
        body, f"struct<hourly: {hourly_schema}, end_of_body: string>"
    )
    is_well_formed = F.expr(
        "_frame.damage IS NULL AND array_size(_frame.items) = 2"
        f" AND get(_frame.items, 0) IS NOT NULL AND get(_frame.items, 1).end_of_body = '{_END_TOKEN}'"
    )
    hourly = F.get("_frame.items", 0)["hourly"].cast(
        _build_hourly_schema(_NATIVE_ARRAY_TYPES)
    )
    return responses.withColumn("_frame", envelope).withColumns(
        {
            "_typed": F.when(is_well_formed, hourly),
            "_suspect": F.when(is_well_formed, None).otherwise(body),
        }
    )


def _extract_hourly_json(body: Column) -> Column:
    """Return ``hourly`` as JSON text in which only arrays and objects start with a bracket.

    Values parsed as strings lose their quotes, so a string like "[1]" is prefixed with a space.
    """
    escaped_body = F.regexp_replace(body, r'"(?=[\[{]|\\u00[57][bB])', '" ')
    return parse_json(escaped_body, "hourly string")["hourly"]


def _classify_defect(body: Column) -> Column:
    is_valid_json = (F.array_size("_items") == 2) & (F.get("_items", 1) == _END_MARKER)
    has_schema_mismatch = (
        ~body.rlike(r"^\s*\{")
        | ~F.col("_unparsed").startswith("{")
        | F.exists(F.array("_members.*"), lambda field: ~field.startswith("["))
    )
    defect = F.when(~is_valid_json.eqNullSafe(True), "invalid_json").when(
        has_schema_mismatch, "bad_shape"
    )
    return F.when(body.isNotNull(), defect)


def _parse_measure_leniently(text: Column) -> Column:
    return F.when(text.isNotNull(), F.coalesce(parse_number(text), F.lit(math.nan)))


def decode_bodies(
    responses: DataFrame, body: Column, variables: Collection[str] = VARIABLES
) -> DataFrame:
    """Parse the JSON in ``body`` and add ``hourly``, ``unreadable_codes`` and ``defect``.

    ``hourly`` is a struct of timestamp strings and the nine variables as numeric arrays. Source
    nulls stay null and unparseable measures become NaN. Integer codes cannot be NaN, so unparseable
    ones become null and are counted. ``defect`` is ``invalid_json``, ``bad_shape`` or null.
    Variables not listed in ``variables`` are ignored like any unknown field and returned as null.
    """
    string_arrays = parse_json(
        "_suspect", f"hourly {_build_hourly_schema(_STRING_ARRAY_TYPES, variables)}"
    )["hourly"]
    fallback_body = F.col("_suspect")
    measure_strings = F.array([f"_texts.{name}" for name in MEASURES])
    parsed_df = (
        _decode_well_formed_bodies(responses, body, variables)
        .withColumns(
            {
                "_items": _parse_with_end_marker(fallback_body, "string")["items"],
                "_unparsed": _extract_hourly_json(fallback_body),
                "_texts": string_arrays.cast(_build_hourly_schema(_STRING_ARRAY_TYPES)),
            }
        )
        .withColumns(
            {
                "_members": parse_json(
                    "_unparsed", _build_hourly_schema(_RAW_JSON_TYPES, variables)
                ),
                "_measures": F.transform(
                    measure_strings,
                    lambda arr: F.transform(arr, _parse_measure_leniently),
                ),
                "_codes": F.transform("_texts.weather_code", parse_whole_number),
            }
        )
    )
    measures = [F.get("_measures", index) for index in range(len(MEASURES))]
    fallback_hourly = F.struct("_texts.time", *measures, "_codes").cast(
        _build_hourly_schema(_NATIVE_ARRAY_TYPES)
    )
    raw_code_count, parsed_code_count = (
        F.array_size(F.array_compact(c)) for c in ("_texts.weather_code", "_codes")
    )
    return parsed_df.select(
        *responses.columns,
        F.when(F.isnull("_texts"), F.col("_typed"))
        .otherwise(fallback_hourly)
        .alias("hourly"),
        F.coalesce(raw_code_count - parsed_code_count, F.lit(0)).alias(
            "unreadable_codes"
        ),
        _classify_defect(fallback_body).alias("defect"),
    )
