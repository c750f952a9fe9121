"""Compute each city's baseline mean and standard deviation with iterative sigma clipping."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.exact import TIE_MARGIN
from skyledger.schemas import BIGINT, BOOLEAN, DOUBLE, INT, struct
from skyledger.shipping import ship_library
from skyledger.storage.scratch import materialize

BASELINE_VARIABLES = ("temperature_2m", "wind_gusts_10m", "pressure_msl")
SERIES_KEY = ["city_name", "variable_name"]

# The bin width matches the API's resolution. Out-of-range values fall into the two outermost bins.
BINS_PER_UNIT = 10
MAX_ABS_BIN = 20_000

_CLIP_RESULT_SCHEMA = struct(
    settled=BOOLEAN,
    seen=BIGINT,
    kept=BIGINT,
    cuts=INT,
    mean_value=DOUBLE,
    stddev_value=DOUBLE,
    lowest=DOUBLE,
    highest=DOUBLE,
)


def _clip_histogram(flat_bins: np.ndarray, num_stddevs: float) -> tuple:
    """Drop outlier bins from a histogram until it converges or a clipping bound splits a bin.

    If a bin is split, ``settled`` is false and the returned bounds give the range to retain.
    """
    bins = flat_bins.reshape(-1, 5)
    total_count, iterations = int(bins[:, 2].sum()), 0
    while True:
        bin_mins, bin_maxes, counts, means, variances = bins.T
        min_value = bin_mins.min()
        max_value = bin_maxes.max()
        inlier_count = int(counts.sum())
        if min_value == max_value:
            return (
                True,
                total_count,
                inlier_count,
                iterations,
                min_value,
                0.0,
                min_value,
                max_value,
            )
        mean = counts @ means / inlier_count
        stddev = np.sqrt(counts @ (variances + (means - mean) ** 2) / inlier_count)
        max_deviation = num_stddevs * stddev * TIE_MARGIN
        lower = mean - max_deviation
        upper = mean + max_deviation
        has_outliers = (bin_mins < lower) | (bin_maxes > upper)
        if not has_outliers.any():
            return (
                True,
                total_count,
                inlier_count,
                iterations,
                mean,
                stddev,
                min_value,
                max_value,
            )
        iterations += 1
        if (has_outliers & (bin_maxes >= lower) & (bin_mins <= upper)).any():
            return (
                False,
                total_count,
                inlier_count,
                iterations,
                mean,
                stddev,
                max(lower, min_value),
                min(upper, max_value),
            )
        bins = bins[~has_outliers]


def _clip_series(values_df: DataFrame, num_stddevs: float) -> DataFrame:
    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def clip(histograms: pd.Series) -> pd.DataFrame:
        results = [_clip_histogram(bins, num_stddevs) for bins in histograms]
        return pd.DataFrame(results, columns=_CLIP_RESULT_SCHEMA.names)

    value = F.col("value")
    bin_index = F.rint(value * BINS_PER_UNIT)
    clamped_index = F.greatest(
        F.least(bin_index, F.lit(MAX_ABS_BIN)), F.lit(-MAX_ABS_BIN)
    )
    bin_stats = F.array(
        F.min(value), F.max(value), F.count("*"), F.avg(value), F.var_pop(value)
    )
    return (
        values_df.groupBy(*SERIES_KEY, clamped_index)
        .agg(bin_stats.alias("bin"))
        .groupBy(SERIES_KEY)
        .agg(F.flatten(F.sort_array(F.collect_list("bin"))).alias("histogram"))
        .select(*SERIES_KEY, clip("histogram").alias("clipped"))
        .select(*SERIES_KEY, "clipped.*")
    )


def clip_outliers(
    readings: DataFrame,
    variables: Sequence[str] = BASELINE_VARIABLES,
    num_stddevs: float = 3.0,
) -> DataFrame:
    """Return per-series statistics after sigma clipping at ``num_stddevs`` standard deviations.

    Spark aggregates each series into a bounded-size histogram with exact moments per bin, and
    clipping iterates on that histogram. At the API's resolution each bin holds one distinct value,
    so one pass is enough. If a clipping bound splits a bin, Spark filters the underlying values
    and runs another pass for that series, so the result is always exact.
    """
    ship_library(readings.sparkSession)
    remaining_df = readings.unpivot(
        "city_name", list(variables), "variable_name", "value"
    ).dropna()
    pass_results = []
    while True:
        pass_results.append(
            materialize(_clip_series(remaining_df, num_stddevs), "clipped")
        )
        unconverged_df = pass_results[-1].where(~F.col("settled"))
        if unconverged_df.isEmpty():
            break
        is_inlier = F.col("value").between(F.col("lowest"), F.col("highest"))
        inliers_df = (
            remaining_df.join(unconverged_df, SERIES_KEY)
            .where(is_inlier)
            .select(remaining_df.columns)
        )
        remaining_df = materialize(inliers_df, "unsettled-values")

    final_stats = {
        name: F.max(F.when(F.col("settled"), F.col(name)))
        for name in _CLIP_RESULT_SCHEMA.names
    }
    return (
        reduce(DataFrame.union, pass_results)
        .groupBy(SERIES_KEY)
        .agg(
            final_stats["kept"].alias("kept"),
            (F.max("seen") - final_stats["kept"]).alias("removed"),
            F.sum("cuts").cast("int").alias("rounds"),
            *[
                final_stats[n].alias(n)
                for n in ("mean_value", "stddev_value", "lowest", "highest")
            ],
        )
    )
