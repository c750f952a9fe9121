"""Data quality checks run before and after a load. They report metrics and never drop rows."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import hours_between
from skyledger.functions.exact import safe_divide
from skyledger.operators.rules import Range, Rules
from skyledger.schemas import HOUR_KEY, REQUIRED_COLUMNS, VARIABLES
from skyledger.settings import STALE_AFTER_HOURS, RequestSettings


def aggregate_per_name(
    df: DataFrame,
    names: Sequence[str],
    label_column: str,
    build_metrics: Callable[[str], dict[str, Column]],
) -> DataFrame:
    """Aggregate ``build_metrics(name)`` in one pass into one row per name, even for empty input."""
    entries = [
        F.struct(
            F.lit(name).alias(label_column),
            *[m.alias(key) for key, m in build_metrics(name).items()]
        )
        for name in names
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def total(column: Column | str) -> Column:
    """Sum a column of counts, returning zero instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def max_subquery(aggregated_df: DataFrame, column: str) -> Column:
    """Return a scalar subquery for a column's maximum in an aggregate the outer query also uses.

    The subquery references every column so that both uses share a plan and reuse its shuffle.
    """
    other_columns = [name for name in aggregated_df.columns if name != column]
    return aggregated_df.select(
        F.max(F.struct(column, *other_columns))[column]
    ).scalar()


def audit_nulls(df: DataFrame) -> DataFrame:
    """Return the null count and null rate for each column that contains nulls."""

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "null_count": F.count_if(F.col(name).isNull()),
            "total_rows": F.count("*"),
        }

    return (
        aggregate_per_name(df, df.columns, "column_name", build_metrics)
        .filter(F.col("null_count") > 0)
        .withColumn("null_share", safe_divide(F.col("null_count"), F.col("total_rows")))
    )


def audit_required_columns(classified_df: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the rows that would be null in each required column if loaded without validation.

    This includes unknown cities and responses with unparseable timestamps. Rows are counted
    within their arrays, without exploding the responses.
    """
    row_count = F.col("records")
    null_timestamp_count = (row_count - F.array_size(F.array_compact("times"))).alias(
        "untimed"
    )

    def count_null_rows(name: str) -> Column:
        if name in ("timestamp", "date", "hour"):
            return F.col("untimed")
        return F.when(F.isnull(name), row_count)

    per_response_df = (
        classified_df.filter(F.col("status").isin("ok", "bad_timestamp"))
        .select(
            "response_id", "city_name", "fetched_at", row_count, null_timestamp_count
        )
        .distinct()
        .join(locations, "city_name", "left")
        .withColumns({name: count_null_rows(name) for name in REQUIRED_COLUMNS})
    )

    def build_metrics(name: str) -> dict[str, Column]:
        return {
            "null_rows": total(name),
            "responses": F.count_if(F.col(name) > 0),
            "checked_rows": total(row_count),
        }

    report_df = aggregate_per_name(
        per_response_df, REQUIRED_COLUMNS, "column_name", build_metrics
    )
    return report_df.withColumn("passed", F.col("null_rows") == 0)


def audit_ranges(history: DataFrame, rules: Rules) -> DataFrame:
    """Count the out-of-range values and affected cities for each rule.

    Pre-aggregating by city gives all distinct counts without expanding the rows per rule.
    """

    def build_range_stats(name: str) -> Column:
        value = F.nanvl(F.col(name).cast("double"), F.lit(None))
        rule = rules.get(name, Range())
        return F.struct(
            F.count(value).alias("checked"),
            F.count_if(rule.is_below(value)).alias("below"),
            F.count_if(rule.is_above(value)).alias("above"),
            F.min(value).alias("lowest"),
            F.max(value).alias("highest"),
        ).alias(name)

    def build_metrics(name: str) -> dict[str, Column]:
        city_stats = F.col(name)
        return {
            "checked": total(city_stats["checked"]),
            "below": total(city_stats["below"]),
            "above": total(city_stats["above"]),
            "cities": F.count_if(city_stats["below"] + city_stats["above"] > 0),
            "lowest": F.min(city_stats["lowest"]),
            "highest": F.max(city_stats["highest"]),
        }

    per_city_df = history.groupBy("city_name").agg(*map(build_range_stats, VARIABLES))
    report_df = aggregate_per_name(
        per_city_df, VARIABLES, "variable_name", build_metrics
    )
    return report_df.filter(F.col("variable_name").isin(list(rules)))


def is_stale(
    last_loaded_at: Column, as_of: datetime, max_age_hours: float = STALE_AFTER_HOURS
) -> Column:
    """Return whether the last load timestamp is null or older than ``max_age_hours``."""
    return F.coalesce(
        hours_between(last_loaded_at, F.lit(as_of)) > max_age_hours, F.lit(True)
    )


def check_freshness(
    locations: DataFrame,
    history: DataFrame,
    as_of: datetime,
    max_age_hours: float = STALE_AFTER_HOURS,
) -> DataFrame:
    """Check whether the last load is stale or missing, for each location and the whole table."""
    by_city = history.filter(F.isnotnull("city_name")).groupBy("city_name")
    latest_df = by_city.agg(
        F.max("fetched_at").alias("last_fetched_at"),
        F.max("timestamp").alias("last_timestamp"),
    )
    city_fetched_at = F.col("last_fetched_at")
    table_fetched_at = max_subquery(latest_df, "last_fetched_at")
    return (
        locations.select("city_name")
        .join(latest_df, "city_name", "left")
        .select(
            "*",
            hours_between(city_fetched_at, F.lit(as_of)).alias("age_hours"),
            is_stale(city_fetched_at, as_of, max_age_hours).alias("is_stale"),
            is_stale(table_fetched_at, as_of, max_age_hours).alias("table_stale"),
        )
    )


def summarize_batch(validated_df: DataFrame) -> DataFrame:
    """Return one row with the size and time range of the load these responses would produce."""
    is_valid = F.isnull("reason")
    return validated_df.select(
        F.count("*").alias("responses"),
        F.count_if(is_valid).alias("usable_responses"),
        total(F.when(is_valid, F.col("records"))).alias("total_rows"),
        F.min(F.when(is_valid, F.array_min("times"))).alias("first_timestamp"),
        F.max(F.when(is_valid, F.array_max("times"))).alias("last_timestamp"),
    )


def reconcile_locations(
    locations: DataFrame,
    loaded_df: DataFrame,
    expected: int = RequestSettings().expected_hours,
) -> DataFrame:
    """Compare each location's loaded row count with the hours expected in a complete response."""
    counts_df = loaded_df.groupBy("city_name").agg(
        F.count("*").alias("rows"), F.count_distinct("timestamp").alias("hours")
    )
    row_count = F.coalesce("rows", F.lit(0))
    hour_count = F.coalesce("hours", F.lit(0))
    status = (
        F.when(row_count == 0, "absent")
        .when(hour_count < expected, "short")
        .when(row_count > expected, "excess")
        .otherwise("complete")
    )
    return locations.join(counts_df, "city_name", "left").select(
        "city_name",
        F.lit(expected).cast("bigint").alias("expected_rows"),
        row_count.alias("loaded_rows"),
        hour_count.alias("distinct_hours"),
        (row_count - expected).alias("difference"),
        status.alias("status"),
    )


def verify_loads(runs: DataFrame, history: DataFrame) -> DataFrame:
    """Reconcile the row counts reported by runs with the rows stored for each ``fetched_at``."""
    reported_df = (
        runs.filter(F.col("fetched_at").isNotNull())
        .groupBy("fetched_at")
        .agg(F.count("*").alias("runs"), F.sum("rows_loaded").alias("rows_reported"))
    )
    stored_df = history.groupBy("fetched_at").agg(
        F.count("*").alias("rows_stored"),
        F.count_distinct(*HOUR_KEY).alias("distinct_hours"),
    )
    reported_count = F.col("rows_reported")
    stored_count = F.col("rows_stored")
    status = (
        F.when(reported_count.isNull(), "unreported")
        .when(stored_count < reported_count, "short")
        .when(stored_count > reported_count, "excess")
        .otherwise("match")
    )
    return (
        reported_df.join(stored_df, "fetched_at", "full")
        .fillna(0, ["runs", "rows_stored", "distinct_hours"])
        .withColumn("status", status)
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Count the added, dropped, changed and unchanged hours per city between two snapshots.

    Both must be unique by city and hour. Only the nine weather variables are compared.
    """
    before, after = F.col("before"), F.col("after")
    values = F.struct(*VARIABLES)
    return (
        old_df.select(*HOUR_KEY, values.alias("before"))
        .join(new_df.select(*HOUR_KEY, values.alias("after")), HOUR_KEY, "full")
        .groupBy("city_name")
        .agg(
            F.count_if(before.isNull()).alias("added"),
            F.count_if(after.isNull()).alias("dropped"),
            F.count_if(before != after).alias("changed"),
            F.count_if(before == after).alias("unchanged"),
            (F.count(after) == 0).alias("vanishes"),
        )
    )
