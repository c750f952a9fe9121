"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 32

# Maximum number of hot keys to salt. Any key outside the top 1,000 has under 0.1% of the rows.
SALTED_KEYS = 1_000


def compute_salt(spread_by: Column | str) -> Column:
    """Hash a high-cardinality column to distribute rows evenly across ``SALTS`` buckets."""
    return F.pmod(F.hash(spread_by), F.lit(SALTS))


def _find_hot_keys(df: DataFrame, key_col: Column) -> list[int]:
    """Return the most frequent keys among those with more than ``SALTS`` rows."""
    counts = df.groupBy(key_col.alias("value")).count().filter(F.col("count") > SALTS)
    return [
        row.value for row in counts.orderBy(F.desc("count"), "value").take(SALTED_KEYS)
    ]


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Join to a smaller lookup table, salting hot keys to spread their rows across tasks.

    Spark's skew join optimisation does not apply when either side ends in an aggregate. Keys are
    counted first, so only the lookup rows of hot keys are replicated for every salt.
    """
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in join_keys]
    )
    is_hot_key = key_hash.isin(_find_hot_keys(df, key_hash))
    max_salt = F.when(is_hot_key, SALTS - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    salted_df = df.withColumn("salt", F.least(compute_salt(spread_by), max_salt))
    # Force a sort-merge join: Spark's size estimate ignores the replicated rows, so it would
    # broadcast a table many times larger than the broadcast threshold.
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "salt"]).drop(
        "salt"
    )
