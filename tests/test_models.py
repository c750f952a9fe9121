"""Tests for model holdout accuracy, reproducibility and reuse. Added questions are synthetic."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.models import (
    climate,
    feels_like,
    question_risk,
    severe_risk,
    temperature,
)
from skyledger.models.holdout import latest_week_start
from skyledger.models.registry import load_card
from skyledger.plans.inputs import Inputs
from skyledger.schemas import HOUR_KEY
from tests.builders import at, make_df, make_reading, collect_sorted_tuples
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture(scope="module")
def week_start(inputs):
    return latest_week_start(inputs.table("hourly_history"), "timestamp")


def auc(labels: pd.Series, scores: pd.Series) -> float:
    differences = np.subtract.outer(
        scores[labels].to_numpy(), scores[~labels].to_numpy()
    )
    return (np.sign(differences).mean() + 1) / 2


def test_temperature_model_beats_persistence_baseline(inputs, warehouse, week_start):
    readings_df = inputs.plausible_readings()
    predictions_df = temperature.train(readings_df, warehouse, week_start)

    predictions_pdf = predictions_df.toPandas()
    rmse, baseline_rmse = (
        np.sqrt(
            ((predictions_pdf[name] - predictions_pdf["actual_temp_c"]) ** 2).mean()
        )
        for name in ("predicted_temp_c", "previous_temp_c")
    )
    assert np.isfinite(predictions_pdf["predicted_temp_c"]).all()
    assert rmse <= 0.97 * baseline_rmse
    assert load_card(warehouse, temperature.NAME).quality == pytest.approx(
        {
            "test_rows": len(predictions_pdf),
            "rmse": rmse,
            "baseline_rmse": baseline_rmse,
        }
    )
    observed_keys = set(
        collect_sorted_tuples(readings_df.dropna(subset="temperature_2m"), *HOUR_KEY)
    )
    assert collect_sorted_tuples(predictions_df, *HOUR_KEY) == sorted(
        (city, time)
        for city, time in observed_keys
        if time >= week_start and (city, time - timedelta(1)) in observed_keys
    )
    forecast_df = temperature.forecast(readings_df, warehouse)
    assert_same_rows(
        predictions_df, forecast_df.join(predictions_df, HOUR_KEY, "left_semi")
    )


def test_severe_risk_model_meets_auc_threshold(inputs, warehouse, week_start):
    readings_df = inputs.plausible_readings()
    predictions_df = severe_risk.train(readings_df, warehouse, week_start)

    predictions_pdf = predictions_df.toPandas()
    auc_score = auc(predictions_pdf["is_severe_weather"], predictions_pdf["risk"])
    assert predictions_pdf["risk"].between(0, 1).all()
    assert auc_score >= 0.75
    assert load_card(warehouse, severe_risk.NAME).quality["auc"] == pytest.approx(
        auc_score
    )
    observed_keys = set(collect_sorted_tuples(readings_df, *HOUR_KEY))
    assert collect_sorted_tuples(predictions_df, *HOUR_KEY) == [
        (city, time)
        for city, time in collect_sorted_tuples(
            readings_df.dropna(subset="weather_code"), *HOUR_KEY
        )
        if time >= week_start and (city, time - timedelta(hours=3)) in observed_keys
    ]
    forecast_df = severe_risk.forecast(readings_df, warehouse)
    assert_same_rows(
        predictions_df, forecast_df.join(predictions_df, HOUR_KEY, "left_semi")
    )


@pytest.mark.parametrize(
    ("model", "hours", "output"),
    [(temperature, 24, "predicted_temp_c"), (severe_risk, 3, "risk")],
)
def test_readings_within_forecast_horizon_do_not_leak_into_predictions(
    inputs, warehouse, week_start, model, hours, output
):
    def predict_first_holdout_hour(df):
        predictions_df = model.train(df, warehouse, week_start)
        return collect_sorted_tuples(
            predictions_df.where(F.col("timestamp") == week_start), "city_name", output
        )

    readings_df = inputs.plausible_readings()
    after_cutoff = (F.col("timestamp") > week_start - timedelta(hours=hours)).cast(
        "int"
    )
    perturbed_df = readings_df.withColumns(
        {name: F.col(name) + 30 * after_cutoff for name in model.VARIABLES}
    )
    assert (
        predict_first_holdout_hour(perturbed_df.repartition(5))
        == predict_first_holdout_hour(readings_df)
        != []
    )


def test_risk_is_zero_when_history_has_no_severe_weather(spark, warehouse):
    non_severe_df = make_df(
        spark,
        "hourly_history",
        [make_reading("A", n, weather_code=0) for n in range(20)],
    )
    assert set(
        collect_sorted_tuples(
            severe_risk.train(non_severe_df, warehouse, at(15)), "risk"
        )
    ) == {(0.0,)}


def test_question_model_predicts_failures_from_text_only(spark, inputs, warehouse):
    questions_df = inputs.table("assistant_questions")
    holdout_start = latest_week_start(questions_df, "asked_at")
    predictions_df = question_risk.train(questions_df, warehouse, holdout_start)

    predictions_pdf = predictions_df.toPandas()
    labelled_pdf = predictions_pdf.dropna()
    assert (
        len(predictions_pdf)
        == questions_df.where(F.col("asked_at") >= holdout_start).count()
    )
    assert predictions_pdf["failure_risk"].between(0, 1).all()
    assert auc(labelled_pdf["failed"].astype(bool), labelled_pdf["failure_risk"]) >= 0.8
    text_only_df = questions_df.select("question_id", "asked_at", "question", "outcome")
    assert_same_rows(
        question_risk.train(text_only_df, warehouse, holdout_start), predictions_df
    )

    texts = ["Why did results fall", " WHY  did\tresults fall ", None, "zzyzx"]
    new_questions_df = make_df(
        spark, "assistant_questions", [{"question": text} for text in texts]
    )
    risks = dict(
        collect_sorted_tuples(
            question_risk.score(new_questions_df, warehouse), "question", "failure_risk"
        )
    )
    assert risks[texts[0]] == risks[texts[1]] > risks[None] == risks["zzyzx"] > 0


def test_climate_clusters_are_compact_deterministic_and_reusable(inputs, warehouse):
    readings_df = inputs.plausible_readings()
    clustered_df = climate.train(readings_df, warehouse)

    by_city = readings_df.toPandas().groupby("city_name")
    profiles = by_city[list(climate.VARIABLES)].mean()
    profiles = profiles.assign(spread=by_city["temperature_2m"].std(ddof=0)).dropna()
    features = (profiles - profiles.mean()) / profiles.std(ddof=0)
    clustered_pdf = clustered_df.toPandas().set_index("city_name").loc[features.index]
    centroids = features.groupby(clustered_pdf["cluster"]).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(6))
    assert (distances.argmin(axis=1) == clustered_pdf["cluster"]).all()
    assert clustered_pdf["distance"].to_numpy() == pytest.approx(distances.min(axis=1))
    assert (clustered_pdf["distance"] ** 2).sum() <= (features**2).to_numpy().sum() / 2
    assignments_df = clustered_df.select("city_name", "cluster")
    assert_same_rows(climate.assign(readings_df, warehouse), assignments_df)
    assert_same_rows(
        climate.train(readings_df.repartition(7), warehouse), assignments_df
    )


@pytest.mark.parametrize("distinct", [1, 3, 7])
def test_cluster_count_equals_distinct_profiles_up_to_six(spark, warehouse, distinct):
    defaults = dict.fromkeys(climate.VARIABLES, 0.1)
    temperatures = [10.0**-exponent for exponent in range(distinct)] + [1.0] * 40
    rows = [
        make_reading(f"P{n}", 0, **defaults | {"temperature_2m": t})
        for n, t in enumerate(temperatures)
    ]
    clustered_df = climate.train(
        make_df(spark, "hourly_history", [*rows, make_reading("Blank", 0)]), warehouse
    )
    assert clustered_df.count() == len(rows)
    assert {
        cluster for (cluster,) in collect_sorted_tuples(clustered_df, "cluster")
    } == set(range(min(distinct, 6)))


def test_imputed_values_match_least_squares_fit(spark, awkward_dir):
    readings_df = Inputs(spark, awkward_dir).plausible_readings()
    usable_pdf = (
        readings_df.orderBy(HOUR_KEY).toPandas().dropna(subset=list(feels_like.INPUTS))
    )
    temp, humidity, wind = (usable_pdf[name] for name in feels_like.INPUTS)
    design = np.column_stack([temp**0, temp, humidity, wind, temp * humidity])
    target = usable_pdf[feels_like.TARGET]
    has_target = target.notna().to_numpy()
    weights, (squared_error,), *_ = np.linalg.lstsq(
        design[has_target], target[has_target]
    )

    imputed_pdf = feels_like.impute(readings_df).orderBy(HOUR_KEY).toPandas()
    assert imputed_pdf["estimated_apparent_c"].to_numpy() == pytest.approx(
        design[~has_target] @ weights
    )
    rmse = (squared_error / has_target.sum()) ** 0.5
    assert imputed_pdf["training_rmse"].to_numpy() == pytest.approx(rmse)


@pytest.mark.parametrize("wind_per_degree", [0.0, 0.3])
def test_imputation_returns_null_for_collinear_features(spark, wind_per_degree):
    rows = [
        make_reading(
            "A",
            n,
            temperature_2m=n / 10,
            relative_humidity_2m=float(n * n % 17),
            wind_speed_10m=0.1 + wind_per_degree * n,
            apparent_temperature=float(n) if n else None,
        )
        for n in range(30)
    ]
    imputed_df = feels_like.impute(make_df(spark, "hourly_history", rows))
    assert collect_sorted_tuples(imputed_df) == [("A", at(0), None, None)]
