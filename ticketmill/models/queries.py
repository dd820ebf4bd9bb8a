"""Queries that train models on a data directory's earlier tickets and evaluate them on its later ones."""

from __future__ import annotations

import logging
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.dataset import REPORT_AS_OF, load_bronze, load_tickets, load_weather
from ticketmill.functions.times import timestamp_literal
from ticketmill.models import backoff, forecast, intake, pace
from ticketmill.models.evaluation import (
    absolute_error,
    log_error,
    report_accuracy,
    report_error,
    squared_error,
)
from ticketmill.schema import TICKET_KEY
from ticketmill.storage.scratch import materialize, make_scratch_path
from ticketmill.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

HOLDOUT_START = datetime(2026, 9, 1)
HEATING_SEASON_START = date(2026, 10, 1)


def borough_pace_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each borough's relative resolution time, controlling for its mix of complaint types."""
    return pace.compute_borough_pace_factors(load_tickets(spark, data_dir))


def heating_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the new heating season's daily complaints from the weather, training on the preceding days."""
    days = forecast.heating_days(
        load_tickets(spark, data_dir), load_weather(spark, data_dir)
    )
    predictions = forecast.forecast_volume(days, HEATING_SEASON_START)
    baseline = (
        days.filter(F.col("date") < HEATING_SEASON_START)
        .agg(F.avg("complaint_count"))
        .first()[0]
    )
    report_error(
        predictions, "actual_count", "predicted_count", baseline, absolute_error
    )
    return predictions


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hours for holdout tickets, from a saved model trained on tickets closed earlier."""
    tickets = load_tickets(spark, data_dir)
    training = tickets.filter(F.col("closed_at") < timestamp_literal(HOLDOUT_START))
    model = intake.fit_resolution_time(
        training, make_scratch_path(spark, "resolution_time_model")
    )
    predictions = intake.predict_hours(model, _filter_holdout(tickets)).withColumn(
        "actual_hours", intake.actual_hours()
    )
    scored = materialize(
        predictions.select(TICKET_KEY, "actual_hours", "predicted_hours"), "predictions"
    )
    baseline = training.agg(F.percentile_approx(intake.actual_hours(), 0.5)).first()[0]
    report_error(scored, "actual_hours", "predicted_hours", baseline, log_error)
    return scored


def slow_ticket_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then predict each holdout ticket's probability of staying open longer than a week.

    The training period ends a week before the holdout starts, so all labels are known by then and none leak.
    """
    tickets = load_tickets(spark, data_dir)
    is_slow = intake.is_slow(REPORT_AS_OF)
    training = tickets.filter(
        F.col("created_at") < timestamp_literal(HOLDOUT_START - timedelta(weeks=1))
    )
    model = intake.fit_slow_risk(
        training, REPORT_AS_OF, make_scratch_path(spark, "slow_ticket_model")
    )
    predictions = intake.predict_risk(model, _filter_holdout(tickets))
    scored = materialize(
        predictions.select(TICKET_KEY, is_slow.alias("is_slow"), "risk"), "predictions"
    )
    baseline = training.agg(F.avg(is_slow.cast("double"))).first()[0]
    report_error(scored, "is_slow", "risk", baseline, squared_error)
    return scored


def complaint_type_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the complaint type from description and agency, for holdout tickets and tickets without a type."""
    predictions = _fit_and_predict(
        backoff.COMPLAINT_TYPE_CLASSIFIER, load_tickets(spark, data_dir)
    )
    return predictions.drop("confidence").withColumnsRenamed(
        {"actual": "actual_type", "predicted": "predicted_type"}
    )


def missing_borough_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the borough from address and neighbourhood, for holdout tickets and tickets without a borough."""
    predictions = _fit_and_predict(
        backoff.BOROUGH_CLASSIFIER, load_tickets(spark, data_dir)
    )
    return predictions.withColumnsRenamed(
        {"actual": "actual_borough", "predicted": "predicted_borough"}
    )


def _filter_holdout(tickets: DataFrame) -> DataFrame:
    return tickets.filter(F.col("created_at") >= timestamp_literal(HOLDOUT_START))


def _fit_and_predict(
    classifier: backoff.BackoffClassifier, tickets: DataFrame
) -> DataFrame:
    """Fit and save the classifier, then apply it to the holdout and unlabelled tickets."""
    is_training = F.col("created_at") < timestamp_literal(HOLDOUT_START)
    model_table = Warehouse.scratch(tickets.sparkSession, "models").table(
        f"{classifier.label}_clues"
    )
    model_table.overwrite(classifier.learn(tickets.filter(is_training)))
    log.info("saved the model as %s", model_table.name)
    tickets_to_score = tickets.filter(~is_training | F.col(classifier.label).isNull())
    predictions = materialize(
        classifier.predict(model_table.read(), tickets_to_score), "predictions"
    )
    report_accuracy(predictions, "actual", "predicted")
    return predictions
