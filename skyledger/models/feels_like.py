"""Imputation of missing apparent temperatures using one linear regression across all cities."""

import math
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.models.linear import LinearModel
from skyledger.schemas import HOUR_KEY
from skyledger.storage.scratch import materialize

INPUTS = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
TARGET = "apparent_temperature"
VARIABLES = (*INPUTS, TARGET)
FEATURES = (*INPUTS, "humid_heat")

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11


def fit(training_df: DataFrame) -> tuple[LinearModel, float] | None:
    """Return the least squares model and its training RMSE, or None if the solution is not unique.

    Means and covariances are computed in a single pass. MLlib is not used because it silently
    picks one of many solutions when the system is rank deficient.
    """
    columns = [*FEATURES, TARGET]
    pairs = combinations_with_replacement(columns, 2)
    count, means, upper_triangle = training_df.select(
        F.count("*"),
        F.array(*map(F.avg, columns)),
        F.array(*[F.covar_pop(*pair) for pair in pairs]),
    ).first()
    if count <= len(FEATURES):
        return None
    covariance = np.zeros((len(columns), len(columns)))
    covariance[np.triu_indices(len(columns))] = upper_triangle
    covariance += np.triu(covariance, 1).T
    feature_cov = covariance[:-1, :-1]
    target_cov = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return None
    correlation = feature_cov / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return None
    weights = np.linalg.solve(correlation, target_cov / stddevs) / stddevs
    intercept = float(means[-1] - weights @ means[:-1])
    residual_variance = max(covariance[-1, -1] - weights @ target_cov, 0.0)
    model = LinearModel(intercept, dict(zip(FEATURES, weights.tolist(), strict=True)))
    return model, math.sqrt(residual_variance)


def impute(readings: DataFrame) -> DataFrame:
    """Estimate the missing apparent temperatures of readings that have all three inputs."""
    valid_df = materialize(
        readings.select(*HOUR_KEY, *VARIABLES).dropna(subset=INPUTS), "usable"
    )
    valid_df = valid_df.withColumn(
        "humid_heat", F.expr("temperature_2m * relative_humidity_2m")
    )
    fit_result = fit(valid_df.filter(F.col(TARGET).isNotNull()))
    prediction, rmse = (
        (fit_result[0].value(), fit_result[1]) if fit_result else (F.lit(None), None)
    )
    return valid_df.filter(F.col(TARGET).isNull()).select(
        *HOUR_KEY,
        prediction.cast("double").alias("estimated_apparent_c"),
        F.lit(rmse).cast("double").alias("training_rmse"),
    )
