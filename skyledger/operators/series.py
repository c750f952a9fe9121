"""Time series helpers that partition by time block so no task processes a whole series."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.clock import DAY, micros_between, period_index, add_micros

BLOCK = 4 * DAY

# Maps each column to the aggregate function used to merge partial runs: F.sum, F.min or F.max.
Combiners = Mapping[str, Callable[[str], Column]]


def split_into_overlapping_blocks(df: DataFrame, lookback: int) -> DataFrame:
    """Split series into time blocks that each include the preceding ``lookback`` microseconds.

    Adds ``block`` and a ``borrowed`` flag for rows replicated from the previous block. Blocks are
    sized to replicate less than an eighth of an evenly spaced series.
    """
    length = max(BLOCK, 8 * lookback)
    overlap_end = add_micros("timestamp", lookback)
    blocks = F.sequence(
        period_index("timestamp", length), period_index(overlap_end, length)
    )
    return df.select("*", F.posexplode(blocks).alias("borrowed", "block")).withColumn(
        "borrowed", F.col("borrowed") > 0
    )


def with_trailing_windows(
    df: DataFrame,
    partition_keys: Sequence[Column | str],
    lookback: int,
    build_columns: Callable[[WindowSpec], dict[str, Column]],
) -> DataFrame:
    """Add window columns that look back at most ``lookback`` microseconds within each series.

    ``build_columns`` receives the window spec, ordered by ``timestamp`` in microseconds.
    """
    window = Window.partitionBy(*partition_keys, "block").orderBy("_micros")
    return (
        split_into_overlapping_blocks(df, lookback)
        .withColumn("_micros", F.unix_micros("timestamp"))
        .withColumns(build_columns(window))
        .filter(~F.col("borrowed"))
        .drop("block", "borrowed", "_micros")
    )


def trailing_total(aggregate: Column, window: WindowSpec, length: int) -> Column:
    """Return a rolling sum or count over the last ``length`` microseconds.

    Computed as the difference of two cumulative totals, because Spark recomputes a sliding frame
    for every row but updates an expanding frame incrementally.
    """
    running_total, total_before_window = (
        F.coalesce(
            aggregate.over(window.rangeBetween(Window.unboundedPreceding, end)),
            F.lit(0),
        )
        for end in (0, -length)
    )
    return running_total - total_before_window


def previous_timestamp(window: WindowSpec, max_gap: int) -> Column:
    """Return the previous row's timestamp if it is at most ``max_gap`` microseconds earlier."""
    previous = F.lag("timestamp").over(window)
    return F.when(micros_between(previous, "timestamp") <= max_gap, previous)


def collapse_runs(
    df: DataFrame, partition_keys: Sequence[str], combiners: Combiners
) -> DataFrame:
    """Aggregate each run of consecutive rows into one row (gaps and islands).

    Timestamps must be unique within a series. A row continues the current run if the previous
    row's timestamp is at or after its own ``reach``. The result has the partition keys,
    ``first_timestamp``, ``last_timestamp`` and the columns in ``combiners``.

    Runs are first detected within time blocks. Only a block's first and last runs can cross its
    boundaries, so only those are shuffled together per series and merged in a second pass.
    """

    def merge_spans(spans_df: DataFrame, block_col: str) -> DataFrame:
        window = Window.partitionBy(*partition_keys, block_col).orderBy(
            "first_timestamp"
        )
        cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
        continues_run = F.lag("last_timestamp").over(window) >= F.col("reach")
        return (
            spans_df.withColumn("_opens", ~continues_run.eqNullSafe(True))
            .withColumn("_run", F.count_if("_opens").over(cumulative_window))
            .groupBy(*partition_keys, block_col, "_run")
            .agg(
                *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
            )
        )

    aggregations = {
        "first_timestamp": F.min,
        "last_timestamp": F.max,
        "reach": F.min,
        **combiners,
    }
    ts = F.col("timestamp")
    row_spans = df.withColumns(
        {"first_timestamp": ts, "last_timestamp": ts, "_block": period_index(ts, BLOCK)}
    )
    last_run = F.max("_run").over(Window.partitionBy(*partition_keys, "_block"))
    is_inner = (F.col("_run") > 1) & (F.col("_run") < last_run)
    runs = merge_spans(row_spans, "_block").withColumn(
        "_inside", F.when(is_inner, F.col("_block"))
    )
    return merge_spans(runs, "_inside").drop("_inside", "_run", "reach")
