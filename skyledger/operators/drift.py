"""Detect issues that do not fail a load: API schema drift and values lost in type conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import utc_date
from skyledger.functions.exact import finite
from skyledger.operators.audits import aggregate_per_name, total
from skyledger.operators.decoding import HOURLY_FIELDS, parse_json
from skyledger.schemas import MEASURE_UNITS, MEASURES, VARIABLES

_UNIT_FIELDS = ", ".join(f"{name}: variant" for name in MEASURES)
_BODY_SCHEMA = f"hourly map<string, string>, hourly_units struct<{_UNIT_FIELDS}>"


def _build_finding(variable: Column, kind: str) -> Column:
    return F.struct(variable.alias("variable_name"), F.lit(kind).alias("finding"))


def find_schema_drift(responses: DataFrame) -> DataFrame:
    """Count valid responses with a missing variable, unknown variable or unit mismatch per date."""

    def unit_mismatch(name: str) -> Column:
        unit = F.col(f"layout.hourly_units.{name}")
        is_string = F.schema_of_variant(unit) == "STRING"
        return is_string & (unit.cast("string") != MEASURE_UNITS[name])

    absent = [
        F.when(F.isnull(name), _build_finding(F.lit(name), "absent"))
        for name in VARIABLES
    ]
    units = [
        F.when(unit_mismatch(name), _build_finding(F.lit(name), "unit"))
        for name in MEASURES
    ]
    unknown_fields = F.array_except(
        F.map_keys("layout.hourly"), F.lit(list(HOURLY_FIELDS))
    )
    findings = F.concat(
        F.array_compact(F.array(*absent, *units)),
        F.transform(unknown_fields, lambda name: _build_finding(name, "unknown")),
    )
    return (
        responses.filter(F.col("status") == "ok")
        .withColumn("layout", parse_json("body", _BODY_SCHEMA))
        .select("response_id", "city_name", "fetched_at", F.inline(findings))
        .distinct()
        .groupBy(utc_date("fetched_at").alias("date"), "variable_name", "finding")
        .agg(
            F.count("*").alias("responses"),
            F.count_distinct("city_name").alias("cities"),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )


def count_nulls_by_cause(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Count each variable's loadable hours as kept, absent, null at the source or unreadable.

    Counts use array functions to avoid exploding or shuffling the response payloads.
    """

    def count_elements(name: str) -> Column:
        non_null = valid = F.array_size(F.array_compact(name))
        if name in MEASURES:
            valid = F.array_size(
                F.filter(name, lambda value: finite(value).isNotNull())
            )
        else:
            non_null += F.col("unreadable_codes")
        return F.struct(
            F.array_size(name).alias("delivered"),
            non_null.alias("filled"),
            valid.alias("kept"),
        ).alias(name)

    def build_metrics(name: str) -> dict[str, Column]:
        total_rows = total("records")
        received, non_null, valid = (
            total(f"{name}.{n}") for n in ("delivered", "filled", "kept")
        )
        return {
            "total_rows": total_rows,
            "kept": valid,
            "absent": total_rows - received,
            "source_null": received - non_null,
            "unreadable": non_null - valid,
        }

    response_counts = (
        responses.filter(F.col("status") == "ok")
        .select("response_id", "city_name", "records", *map(count_elements, VARIABLES))
        .distinct()
        .join(locations, "city_name", "left_semi")
    )
    return aggregate_per_name(
        response_counts, VARIABLES, "variable_name", build_metrics
    )
