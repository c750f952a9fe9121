"""Top-N selection and row numbering that avoid shuffling a large group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.storage.scratch import materialize

# monotonically_increasing_id() stores the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def top_n_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so even the
    largest group shuffles at most ``n`` rows from each input partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def first_per_group(
    df: DataFrame,
    partition_by: Sequence[Column | str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Return the first row of each group, with all of its columns."""
    return top_n_per_group(df, partition_by, order_by, 1, "_place").drop("_place")


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the column ``name`` with a global 0-based row index, ordered by ``order_by``.

    An unpartitioned window would run in a single task. Instead, range partitions are sorted in
    parallel and materialised once, then each is offset by the row count of the preceding ones.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn("_id", F.monotonically_increasing_id()), "ranges"
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=0
    )
    local_index = F.col("_id").bitwiseAND(2**_ROW_BITS - 1)
    position = F.get(F.lit(list(offsets)), partition_id) + local_index
    return sorted_df.withColumn(name, position).drop("_id")
