"""Model evaluation using the latest week as a holdout set."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.clock import trailing_dates_start
from skyledger.functions.exact import safe_divide

TEST_DATES = 7

# Risk scores are rounded to this many decimal places, which also bounds their cardinality.
RISK_PLACES = 5


def latest_week_start(df: DataFrame, time_col: str) -> datetime:
    """Return midnight at the start of the latest seven UTC dates in ``time_col``."""
    (start,) = df.select(
        F.unix_seconds(trailing_dates_start(F.max(time_col), TEST_DATES))
    ).first()
    return datetime.fromtimestamp(start or 0, UTC)


def evaluate_risk_scores(
    scored_df: DataFrame, label_col: str, risk_col: str
) -> dict[str, float | None]:
    """Return the row count, ROC AUC and Brier score of the labelled rows.

    Rows are first aggregated by rounded risk score, so the curve has at most 100,001 points.
    """
    positives = F.col("hits")
    negatives = F.col("misses")
    counts_by_score = (
        scored_df.filter(F.col(label_col).isNotNull())
        .groupBy(F.round(risk_col, RISK_PLACES).alias("risk"))
        .agg(
            F.count_if(F.col(label_col)).cast("double").alias("hits"),
            F.count_if(~F.col(label_col)).cast("double").alias("misses"),
        )
        .withColumn(
            "outranked", F.sum(negatives).over(Window.orderBy("risk")) - negatives / 2
        )
    )
    squared_error = (
        positives * (1 - F.col("risk")) ** 2 + negatives * F.col("risk") ** 2
    )
    metrics = counts_by_score.select(
        F.coalesce(F.sum(positives + negatives), F.lit(0))
        .cast("bigint")
        .alias("test_rows"),
        safe_divide(
            F.sum(positives * F.col("outranked")), F.sum(positives) * F.sum(negatives)
        ).alias("auc"),
        safe_divide(F.sum(squared_error), F.sum(positives + negatives)).alias("brier"),
    )
    return metrics.first().asDict()
