"""Model tests: holdout accuracy, brute-force comparisons and empty training data."""

import math
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    at,
    bronze,
    closed_after,
    collect_rows,
    run_sql,
    settings,
    tickets,
    collect_column,
)
from ticketmill.dataset import load_tickets, load_weather
from ticketmill.models import backoff, forecast, intake, pace, queries
from ticketmill.storage.scratch import materialize


def query_scalar(data_dir, sql):
    return collect_rows(run_sql(data_dir, sql))[0][0]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
def test_pace_factors_match_ticket_level_alternating_means(spark, request, data):
    data_dir = request.getfixturevalue(data)
    rows = collect_rows(
        run_sql(
            data_dir,
            "SELECT borough, complaint_type, ln(1 + centihours / 100) FROM {timed_tickets}",
        )
    )

    def mean_by_key(pairs):
        groups = defaultdict(list)
        for key, value in pairs:
            groups[key].append(value)
        return {key: fmean(values) for key, values in groups.items()}

    borough_effects = defaultdict(float)
    for _ in range(50):
        type_effects = mean_by_key(
            (complaint_type, y - borough_effects[borough])
            for borough, complaint_type, y in rows
        )
        borough_effects = mean_by_key(
            (borough, y - type_effects[complaint_type])
            for borough, complaint_type, y in rows
        )
    fitted = collect_rows(queries.borough_pace_factors(spark, data_dir))
    assert {
        borough: math.log(factor) for borough, _, factor in fitted
    } == pytest.approx(borough_effects, abs=1e-9)
    assert sum(count for _, count, _ in fitted) == len(rows)


@pytest.mark.parametrize("sweeps", [1, 7, 50])
def test_pace_fit_runs_every_iteration_when_convergence_is_slow(spark, sweeps):
    def make_ticket(borough, complaint_type, hours):
        return {"borough": borough, "complaint_type": complaint_type} | closed_after(
            hours=hours
        )

    rows = [
        *[make_ticket("Moor", "Own", 0), make_ticket(None, None, 0)] * 49,
        make_ticket("Moor", "Both", 3),
        make_ticket(None, "Both", 0),
    ]
    effect = math.log(2) * (1 - (49 / 50) ** sweeps)
    assert collect_rows(
        pace.compute_borough_pace_factors(tickets(spark, *rows), sweeps)
    ) == [
        ("Moor", 50, pytest.approx(math.exp(effect), abs=1e-12)),
        (None, 50, pytest.approx(math.exp(-effect), abs=1e-12)),
    ]


def test_resolution_time_model_beats_median_baseline(spark, medium_data):
    scored_df = queries.resolution_time_model(spark, medium_data)
    sql = """
        SELECT complaint_id, centihours / 100 AS actual_hours FROM {measured_tickets} WHERE created_at >= '2026-09-01'
    """
    assert_same_rows(scored_df.drop("predicted_hours"), run_sql(medium_data, sql))
    baseline = query_scalar(
        medium_data,
        "SELECT median(centihours) / 100 FROM {timed_tickets} WHERE month < '2026-09-01'",
    )
    actual, predicted = np.log1p(
        collect_rows(scored_df.dropna(), "actual_hours", "predicted_hours")
    ).T
    assert (
        np.abs(actual - predicted).mean()
        < 0.6 * np.abs(actual - math.log1p(baseline)).mean()
    )


def test_risk_model_beats_base_rate_baseline(spark, medium_data):
    labelled_sql = """(
        SELECT *, CASE WHEN created_at > '2026-12-08' OR closed_at < created_at THEN NULL
                       ELSE closed_at IS NULL OR closed_at > created_at + INTERVAL 168 HOUR END AS is_slow
        FROM stored_tickets)"""
    scored_df = queries.slow_ticket_risk(spark, medium_data)
    expected = run_sql(
        medium_data,
        f"SELECT complaint_id, is_slow FROM {labelled_sql} WHERE created_at >= '2026-09-01'",
    )
    assert_same_rows(scored_df.drop("risk"), expected)
    baseline = query_scalar(
        medium_data,
        f"SELECT avg(is_slow::INT) FROM {labelled_sql} WHERE created_at < '2026-08-25'",
    )
    actual, risk = np.array(collect_rows(scored_df.dropna(), "is_slow", "risk")).T
    assert ((actual - risk) ** 2).mean() < 0.7 * ((actual - baseline) ** 2).mean()


@pytest.mark.parametrize(
    ("training", "hours", "risk"), [([], 0, 0.5), ([closed_after(hours=4)], 4, 0)]
)
def test_saved_models_score_unseen_values_with_minimal_training_data(
    spark, tmp_path, training, hours, risk
):
    hours_path = str(tmp_path / "hours")
    risk_path = str(tmp_path / "risk")
    intake.fit_resolution_time(tickets(spark, *training), hours_path)
    intake.fit_slow_risk(tickets(spark, *training), at("2026-12-01"), risk_path)
    unseen_df = tickets(
        spark, {"agency": None, "complaint_type": "Never Seen", "created_at": None}
    )
    with_hours_df = intake.predict_hours(PipelineModel.load(hours_path), unseen_df)
    scored_df = intake.predict_risk(PipelineModel.load(risk_path), with_hours_df)
    assert collect_rows(scored_df, "predicted_hours", "risk") == [
        pytest.approx((hours, risk))
    ]


@pytest.mark.parametrize(
    ("query", "label", "accuracy"),
    [
        (queries.complaint_type_from_text, "complaint_type", 0.75),
        (queries.missing_borough_imputation, "borough", 0.9),
    ],
)
def test_imputed_labels_are_accurate_on_holdout_set(
    spark, medium_data, query, label, accuracy
):
    predictions = collect_rows(query(spark, medium_data))
    sql = f"SELECT complaint_id, {label} FROM stored_tickets WHERE {label} IS NULL OR created_at >= '2026-09-01'"
    assert [row[:2] for row in predictions] == collect_rows(run_sql(medium_data, sql))
    assert all(row[2] is not None for row in predictions)
    assert (
        fmean(row[1] == row[2] for row in predictions if row[1] is not None) > accuracy
    )


def test_classifier_backs_off_from_description_to_tokens_to_agency(spark):
    def make_ticket(agency, description, complaint_type=None):
        return {
            "agency": agency,
            "description": description,
            "complaint_type": complaint_type,
        }

    train_rows = [
        make_ticket("A", "Lamp Out", "Light"),
        *[make_ticket("A", "Deep Hole", "Road")] * 2,
        *[make_ticket("B", None, "Din")] * 3,
    ]
    test_df = tickets(
        spark,
        make_ticket(None, " LAMP OUT\t"),
        make_ticket("a ", "lamp hums"),
        make_ticket("A", "new"),
        make_ticket("C", None),
    )
    classifier = backoff.COMPLAINT_TYPE_CLASSIFIER
    model = materialize(classifier.learn(tickets(spark, *train_rows)), "model")
    assert collect_column(classifier.predict(model, test_df), "predicted") == [
        "Light",
        "Light",
        "Road",
        "Din",
    ]
    assert (
        collect_rows(
            classifier.predict(model.filter("false"), test_df),
            "predicted",
            "confidence",
        )
        == [(None, None)] * 4
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_data):
    season_start = queries.HEATING_SEASON_START
    predicted_df = queries.heating_volume_forecast(spark, large_data)
    days_sql = (
        "FROM {weather_daily_volume} WHERE temperature_2m_mean IS NOT NULL AND date"
    )
    expected = run_sql(
        large_data,
        f"SELECT date, complaint_count AS actual_count {days_sql} >= '{season_start}'",
    )
    assert_same_rows(predicted_df.drop("predicted_count"), expected)
    baseline = query_scalar(
        large_data, f"SELECT avg(complaint_count) {days_sql} < '{season_start}'"
    )
    actual, forecasts = np.array(
        collect_rows(predicted_df, "actual_count", "predicted_count")
    ).T
    assert np.abs(actual - forecasts).mean() < 0.7 * np.abs(actual - baseline).mean()

    train_df = load_tickets(spark, large_data).filter(
        F.col("created_at") < season_start
    )
    train_only_forecast_df = forecast.forecast_volume(
        forecast.heating_days(train_df, load_weather(spark, large_data)), season_start
    )
    assert_same_rows(
        train_only_forecast_df.drop("actual_count"), predicted_df.drop("actual_count")
    )


@pytest.mark.parametrize(("training_days", "expected"), [(0, 0), (1, 6), (3, 7)])
def test_forecast_handles_minimal_history(spark, training_days, expected):
    rows = [
        (at(f"2026-02-0{offset + 2}").date(), 5.0, 6 + offset) for offset in range(4)
    ]
    daily_df = spark.createDataFrame(
        rows, "date date, temperature_2m_mean double, complaint_count bigint"
    )
    predicted_df = forecast.forecast_volume(daily_df, rows[training_days][0])
    assert collect_column(predicted_df, "predicted_count", "date") == pytest.approx(
        [expected] * (4 - training_days), abs=1e-3
    )
