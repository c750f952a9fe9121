"""Range validation rules that define the plausible values of each variable."""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.schemas import VARIABLES


@dataclass(frozen=True)
class Range:
    """Inclusive bounds. Null and NaN count as neither below nor above the range."""

    lowest: float = -math.inf
    highest: float = math.inf

    def is_below(self, value: Column) -> Column:
        """Return whether a value is below the lower bound."""
        return value < self.lowest

    def is_above(self, value: Column) -> Column:
        """Return whether a value is above the upper bound."""
        return (value > self.highest) & ~F.isnan(value)


Rules = Mapping[str, Range]


def load_rules(range_rules: DataFrame) -> Rules:
    """Collect each variable's bounds to the driver (at most nine rows) for use as literals.

    A null or NaN bound means unbounded. Multiple rules for one variable are intersected.
    """
    bounds = (
        range_rules.filter(F.col("variable_name").isin(*VARIABLES))
        .fillna({"min_value": -math.inf, "max_value": math.inf})
        .coalesce(1)
        .groupBy("variable_name")
        .agg(F.max("min_value"), F.min("max_value"))
    )
    return {
        name: Range(lower, upper) for name, lower, upper in sorted(bounds.collect())
    }


def mask_implausible(readings: DataFrame, rules: Rules) -> DataFrame:
    """Replace out-of-range values with null in the variable columns that are present."""
    input_cols = set(readings.columns)
    return readings.withColumns(
        {
            name: F.when(F.col(name).between(rule.lowest, rule.highest), F.col(name))
            for name, rule in rules.items()
            if name in input_cols
        }
    )


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames, adding ``broken_rules`` to the invalid one.

    That column is a sorted, comma-separated list of the variables that are out of range.
    """
    violations = {
        name: rule.is_below(F.col(name)) | rule.is_above(F.col(name))
        for name, rule in sorted(rules.items())
    }
    is_invalid = reduce(or_, violations.values(), F.lit(False))
    broken_rules = F.concat_ws(
        ",", *[F.when(is_violated, name) for name, is_violated in violations.items()]
    )
    return df.filter(~is_invalid.eqNullSafe(True)), df.filter(is_invalid).withColumn(
        "broken_rules", broken_rules
    )
