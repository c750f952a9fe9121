"""Find rows with duplicate hashes in a single shuffle, salting hot keys to avoid skew.

A hash that occurs twice within a task is already a known duplicate. Only its first occurrence
needs to be compared with rows from other tasks; the rest are salted with their occurrence number.

The salt depends on row order within a task. Callers must sort the rows so that a task retried
after executor loss sends every row to the same partition as its first attempt.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.batches import Columns, coalesce_batches
from skyledger.llm.spans import mark_run_starts, ranges

# Number of rows a task checks for local duplicates at a time.
ROWS_PER_BATCH = 500_000


def number_local_duplicates(
    batches: Iterable[Columns], column: str
) -> Iterator[Columns]:
    """Add ``repeat``: 0 if a value is unique in its batch, else its 1-based occurrence number."""
    for batch in coalesce_batches(batches, ROWS_PER_BATCH):
        order = np.argsort(batch[column], kind="stable")
        counts = np.diff(
            np.flatnonzero(mark_run_starts(batch[column][order])), append=len(order)
        )
        occurrence = np.empty(len(order), np.int32)
        occurrence[order] = ranges((counts > 1).astype(np.int64), counts)
        yield batch | {"repeat": occurrence}


def filter_to_duplicates(df: DataFrame, *key_columns: str) -> DataFrame:
    """Keep rows that are local duplicates (``repeat`` > 0) or share their key with another row."""
    salted_window = Window.partitionBy(*key_columns, F.greatest("repeat", F.lit(1)))
    is_duplicate = (F.col("repeat") > 0) | (F.count("*").over(salted_window) > 1)
    return (
        df.withColumn("recurs", is_duplicate).filter("recurs").drop("recurs", "repeat")
    )
