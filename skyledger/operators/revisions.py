"""Track changes to hourly readings across fetches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import HOUR, period_index, utc_date
from skyledger.operators.audits import aggregate_per_name
from skyledger.operators.ranking import first_per_group
from skyledger.operators.readings import (
    PRECEDENCE,
    get_hour_key,
    with_date,
    with_finite_measures,
)
from skyledger.schemas import DAY_KEY, HOUR_KEY, MEASURES, VARIABLES
from skyledger.storage.scratch import materialize


def audit_revisions(history: DataFrame) -> DataFrame:
    """Compare the first and the last fetch of the hours that were fetched more than once."""
    negated_fetch_time = (-F.unix_micros("fetched_at")).alias("earliness")
    refetched_hours = (
        with_finite_measures(history)
        .groupBy(HOUR_KEY)
        .agg(
            F.max(F.struct(negated_fetch_time, *PRECEDENCE)).alias("first"),
            F.max(F.struct(*PRECEDENCE)).alias("last"),
        )
        .filter(F.col("first.fetched_at") < F.col("last.fetched_at"))
    )

    def build_metrics(name: str) -> dict[str, Column]:
        first = F.col(f"first.{name}")
        last = F.col(f"last.{name}")
        # Weather codes are categorical, so their numeric difference is meaningless.
        abs_diff = (
            F.abs(last - first) if name in MEASURES else F.lit(None).cast("double")
        )
        change = F.when(first != last, abs_diff)
        return {
            "compared": F.count("*"),
            "changed": F.count_if(first != last),
            "filled": F.count_if(first.isNull() & last.isNotNull()),
            "lost": F.count_if(first.isNotNull() & last.isNull()),
            "mean_abs_change": F.avg(change),
            "max_abs_change": F.max(change),
        }

    return aggregate_per_name(
        refetched_hours, VARIABLES, "variable_name", build_metrics
    )


def measure_load_delays(history: DataFrame) -> DataFrame:
    """Summarise, per date, the delay in days between each hourly reading and its first load.

    The daily job loads the previous day's data, so a delay of more than one day counts as late.
    """
    delay_days = F.datediff(utc_date("first_fetched_at"), utc_date("timestamp"))
    # Most hours have one row, so a map-side reduction would only buffer them all in memory.
    fetches = history.select(*HOUR_KEY, "fetched_at").repartition(*HOUR_KEY)
    return (
        first_per_group(fetches, HOUR_KEY, [F.asc_nulls_last("fetched_at")])
        .withColumnRenamed("fetched_at", "first_fetched_at")
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            F.count("*").alias("hours"),
            F.count_if(delay_days > 1).alias("late_hours"),
            F.avg(delay_days).alias("avg_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
            F.max("first_fetched_at").alias("last_added_at"),
        )
    )


def build_versions(history: DataFrame, skew_threshold: int = 5_000) -> DataFrame:
    """Build SCD Type 2 versions: one row per run of fetches with an hour's nine values unchanged.

    A city that is refreshed on demand can have any number of fetches per hour. City-days with more
    than ``skew_threshold`` rows are versioned in one-hour blocks of fetch time and then merged, so
    no single task sorts all their fetches. All other days take a single shuffle. The threshold
    does not affect the result.
    """
    fetches = with_date(with_finite_measures(history.dropna(subset=HOUR_KEY)))
    daily_counts = fetches.groupBy(DAY_KEY).agg(
        F.count("*").alias("rows"), F.count("fetched_at").alias("stamped")
    )
    # Merging blocks also drops rows with a null fetched_at, since they belong to no block.
    needs_blocks = (F.col("rows") > skew_threshold) | (F.col("stamped") < F.col("rows"))
    skewed_days = materialize(
        daily_counts.filter(needs_blocks).select(DAY_KEY), "crowded-days"
    )

    regular_fetches = fetches.join(skewed_days, DAY_KEY, "left_anti").repartition(
        *DAY_KEY
    )
    skewed_fetches = (
        fetches.join(skewed_days, DAY_KEY, "left_semi")
        .withColumn("block", period_index("fetched_at", HOUR))
        .repartition(*DAY_KEY, "block")
    )
    block_versions = materialize(
        _build_group_versions(skewed_fetches, [*get_hour_key(fetches), "block"]),
        "versions",
    )
    # Adding zero normalises -0.0 to 0.0, since the two count as the same value.
    values = [(F.col("values")[name] + 0).alias(name) for name in VARIABLES]
    columns = [*HOUR_KEY, "version", "valid_from", "valid_to", "fetches", *values]
    regular_versions = _build_group_versions(regular_fetches, get_hour_key(fetches))
    return regular_versions.select(columns).union(
        _merge_block_versions(block_versions).select(columns)
    )


def _build_group_versions(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Build the versions of each group, without a shuffle if groups are already colocated."""
    order_by = [F.desc(name) for name in PRECEDENCE[1:]]
    fetches = first_per_group(df, [*group_cols, "fetched_at"], order_by)
    fetch_window = Window.partitionBy(group_cols).orderBy("fetched_at")
    full_window = fetch_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    values = F.struct(*VARIABLES)
    numbered = fetches.withColumns(
        {
            "unchanged": F.lag(values).over(fetch_window).eqNullSafe(values),
            "number": F.row_number().over(fetch_window),
            "end": F.count("*").over(full_window) + 1,
        }
    )
    return numbered.filter("NOT unchanged").select(
        *group_cols,
        values.alias("values"),
        F.row_number().over(fetch_window).alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(fetch_window).alias("valid_to"),
        (
            F.coalesce(F.lead("number").over(fetch_window), "end") - F.col("number")
        ).alias("fetches"),
    )


def _merge_block_versions(block_versions: DataFrame) -> DataFrame:
    """Renumber versions across blocks and merge those that span a block boundary."""
    block_window = Window.partitionBy(HOUR_KEY).orderBy("block")
    continues_previous = (
        F.lag("closing").over(block_window).eqNullSafe(F.col("opening")).cast("int")
    )
    block_offsets = (
        block_versions.groupBy(*HOUR_KEY, "block")
        .agg(
            F.count("*").alias("pieces"),
            F.min("valid_from").alias("opened_at"),
            F.min_by("values", "version").alias("opening"),
            F.max_by("values", "version").alias("closing"),
        )
        .withColumn("new_versions", F.col("pieces") - continues_previous)
        .select(
            *HOUR_KEY,
            "block",
            (F.sum("new_versions").over(block_window) - F.col("pieces")).alias(
                "offset"
            ),
            F.lead("opened_at").over(block_window).alias("next_opened_at"),
        )
    )
    version = (F.col("version") + F.col("offset")).cast("int").alias("version")
    return (
        block_versions.join(block_offsets, [*HOUR_KEY, "block"])
        .groupBy(*HOUR_KEY, version, "values")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by(F.coalesce("valid_to", "next_opened_at"), "valid_from").alias(
                "valid_to"
            ),
            F.sum("fetches").alias("fetches"),
        )
    )
