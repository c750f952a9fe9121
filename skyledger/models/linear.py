"""Linear models fitted with MLlib and applied as column expressions."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Partial sums are merged in nondeterministic order, which affects the last digits of a fit.
# Rounding to this many decimal places makes the model reproducible.
_PLACES = 6

# MLlib's intercept is infinite for single-class data. Clip it to log odds of near certainty.
_MAX_LOG_ODDS = 20.0


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a weight per feature. Features are deviations, so nulls are treated as 0."""

    intercept: float
    weights: dict[str, float]

    def value(self) -> Column:
        """Return the intercept plus the weighted sum of the feature columns."""
        terms = (
            F.coalesce(name, F.lit(0.0)) * weight
            for name, weight in self.weights.items()
        )
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert ``value`` from log odds to a probability."""
        return 1 / (1 + F.exp(-self.value()))


def _fit(
    estimator: LinearRegression | LogisticRegression,
    df: DataFrame,
    label: Column,
    features: Sequence[str],
) -> LinearModel:
    if df.isEmpty():
        return LinearModel(0.0, {})
    training_df = df.select(*features, label.cast("double").alias("label")).fillna(0.0)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(training_df))
    weights = [round(float(weight), _PLACES) for weight in model.coefficients]
    return LinearModel(
        round(model.intercept, _PLACES), dict(zip(features, weights, strict=True))
    )


def fit_regression(
    df: DataFrame, label: Column, features: Sequence[str]
) -> LinearModel:
    """Fit a lightly regularised ridge regression in one pass. Predicts 0 if ``df`` is empty."""
    return _fit(LinearRegression(solver="normal", regParam=0.01), df, label, features)


def fit_classifier(
    df: DataFrame, label: Column, features: Sequence[str]
) -> LinearModel:
    """Fit a logistic regression. Predicts a probability of 0.5 if ``df`` is empty."""
    model = _fit(LogisticRegression(regParam=1e-4, tol=1e-5), df, label, features)
    intercept = max(-_MAX_LOG_ODDS, min(model.intercept, _MAX_LOG_ODDS))
    return LinearModel(intercept, model.weights)
