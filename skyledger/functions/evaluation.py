"""Avoid evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap named columns in a generator so that downstream filters do not recompute them.

    Predicate pushdown inlines a projected expression into the filter once per reference. A
    generator blocks that pushdown. Only one barrier is allowed per ``select``.
    """
    return F.inline(F.array(F.struct(*columns)))
