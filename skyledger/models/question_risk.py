"""Predict which questions the assistant is likely to fail, using only the question text."""

from datetime import datetime
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.parsing import words
from skyledger.models.holdout import RISK_PLACES, evaluate_risk_scores
from skyledger.models.registry import ModelCard, load_card, save_card
from skyledger.storage.warehouse import Warehouse

NAME = "question_risk"

# Feature hashing keeps the model size independent of the vocabulary size.
WORD_BUCKETS = 2**15

# L2 regularisation strength, in equivalent examples. It keeps the weights of rare words small.
PRIOR_STRENGTH = 3.0

# Each iteration scans the full training set, and more iterations do not improve the scores.
MAX_ITERATIONS = 25


def _with_features(questions: DataFrame, num_features: int) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(questions.withColumn("words", words(F.col("question"))))


def _with_risk(
    questions: DataFrame, warehouse: Warehouse, weights_dir: str | None
) -> DataFrame:
    """Score with saved weights. A newly fitted model holds the session and is not serialisable."""
    if weights_dir is None:
        return questions.withColumn("failure_risk", F.lit(0.5))
    model = LogisticRegressionModel.load(f"{warehouse.model_path(NAME)}/{weights_dir}")
    risk = F.round(vector_to_array(F.col("probability"))[1], RISK_PLACES)
    scored_df = model.transform(_with_features(questions, model.numFeatures))
    return scored_df.select(*questions.columns, risk.alias("failure_risk"))


def train(questions: DataFrame, warehouse: Warehouse, test_from: datetime) -> DataFrame:
    """Fit and save the model, and return risk scores and labels from ``test_from`` onwards.

    The logged scope is excluded because it would leak the label. Without training data, every
    question gets a risk of 0.5.
    """
    outcome = F.col("outcome")
    failed = F.when(outcome.isin("answered", "failed"), outcome == "failed")
    labelled_df = questions.select(
        "question_id", "asked_at", "question", failed.alias("failed")
    )
    train_df = labelled_df.filter(
        (F.col("asked_at") < test_from) & F.col("failed").isNotNull()
    )

    weights_dir = None
    if train_count := train_df.count():
        examples_df = _with_features(train_df, WORD_BUCKETS).withColumn(
            "label", train_df.failed.cast("int")
        )
        model = LogisticRegression(
            family="binomial",
            regParam=PRIOR_STRENGTH / train_count,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(examples_df)
        weights_dir = f"weights-{uuid4().hex}"
        model.save(f"{warehouse.model_path(NAME)}/{weights_dir}")

    predictions_df = _with_risk(
        labelled_df.filter(F.col("asked_at") >= test_from), warehouse, weights_dir
    )
    metrics = evaluate_risk_scores(predictions_df, "failed", "failure_risk")
    save_card(warehouse, NAME, ModelCard({"folder": weights_dir}, metrics))
    return predictions_df.select("question_id", "failed", "failure_risk")


def score(questions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Use the saved model to add ``failure_risk`` to any DataFrame with a ``question`` column."""
    return _with_risk(
        questions, warehouse, load_card(warehouse, NAME).parameters["folder"]
    )
