"""Models that predict, at intake, a ticket's resolution time and its risk of being slow.

Both are ridge-regularized linear models over hashed categorical features. Feature hashing needs no
vocabulary, so the model has a fixed size, null and unseen values are safe, and scoring is a simple projection.
Tickets with identical inputs are aggregated into one weighted training row.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import (
    MAX_DURATION_SECONDS,
    centihours,
    is_chronological,
    is_open,
    to_hours,
)
from ticketmill.functions.text import normalize_for_comparison
from ticketmill.functions.times import timestamp_literal
from ticketmill.storage.scratch import materialize_measured

log = logging.getLogger(__name__)

_INPUTS = (
    "agency",
    "complaint_type",
    "description",
    "borough",
    "city",
    "intake_channel",
    "weekday",
)
_FEATURES = [f"_{name}" for name in _INPUTS]
_HASH_BUCKETS = 2**16
_ITERATIONS = 40
# Regularization strength, as a pseudo-count of tickets supporting a zero coefficient.
_PRIOR_TICKETS = 1.0


def actual_hours() -> Column:
    """Return the resolution time in hours, or null if the ticket is open or its duration is invalid."""
    return to_hours(centihours())


def is_slow(as_of: datetime, threshold: timedelta = timedelta(weeks=1)) -> Column:
    """Return whether the ticket stayed open longer than ``threshold``.

    The result is null if the threshold has not elapsed by ``as_of`` or the ticket closed before it was created.
    """
    deadline = F.col("created_at") + F.lit(threshold)
    return F.when(
        (deadline <= timestamp_literal(as_of)) & is_chronological(),
        is_open() | (F.col("closed_at") > deadline),
    )


def fit_resolution_time(tickets: DataFrame, model_path: str) -> PipelineModel:
    """Fit and save a regression model for ln(1 + hours), using the tickets that have a valid duration."""
    labelled = tickets.withColumn("label", F.log1p(actual_hours())).dropna(
        subset="label"
    )
    examples = (
        _with_weekday(labelled)
        .groupBy(*_INPUTS)
        .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    return _fit(LinearRegression(solver="l-bfgs"), examples, model_path)


def predict_hours(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_hours``, which defaults to 0 if the model had no training data."""
    hours = F.expm1("prediction") if model.stages else F.lit(0.0)
    clipped_hours = F.least(
        F.greatest(hours, F.lit(0.0)), F.lit(MAX_DURATION_SECONDS / 3600)
    )
    return _score_tickets(model, tickets, clipped_hours.alias("predicted_hours"))


def fit_slow_risk(
    tickets: DataFrame, as_of: datetime, model_path: str
) -> PipelineModel:
    """Fit and save a classifier for :func:`is_slow`. Open tickets past the threshold are included in training."""
    labelled = tickets.withColumn("label", is_slow(as_of).cast("double")).dropna(
        subset="label"
    )
    examples = (
        _with_weekday(labelled)
        .groupBy(*_INPUTS, "label")
        .agg(F.count("*").alias("weight"))
    )
    return _fit(LogisticRegression(family="binomial"), examples, model_path)


def predict_risk(model: PipelineModel, tickets: DataFrame) -> DataFrame:
    """Add ``risk``, the probability of being slow, which defaults to 0.5 if the model had no training data."""
    risk = vector_to_array(F.col("probability"))[1] if model.stages else F.lit(0.5)
    return _score_tickets(model, tickets, risk.alias("risk"))


def _score_tickets(
    model: PipelineModel, tickets: DataFrame, score: Column
) -> DataFrame:
    return model.transform(_with_features(_with_weekday(tickets))).select(
        *tickets.columns, score
    )


def _with_weekday(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("weekday", F.weekday("created_at").cast("string"))


def _with_features(df: DataFrame) -> DataFrame:
    """Add the normalized feature columns.

    Null is a separate category because it is predictive: for example, tickets without a borough tend to be slow.
    """
    return df.withColumns(
        {
            feature: F.coalesce(normalize_for_comparison(name), F.lit(""))
            for feature, name in zip(_FEATURES, _INPUTS)
        }
    )


def _fit(estimator: Estimator, examples: DataFrame, model_path: str) -> PipelineModel:
    """Fit and save a pipeline, which has no stages if there are no training examples.

    The saved model is reloaded, because a freshly fitted one retains references to its training data and session.
    """
    examples, metrics = materialize_measured(
        _with_features(examples), "examples", tickets=F.sum("weight")
    )
    stages = []
    if metrics["tickets"]:
        penalty = _PRIOR_TICKETS / metrics["tickets"]
        estimator.setParams(
            weightCol="weight",
            regParam=penalty,
            standardization=False,
            maxIter=_ITERATIONS,
        )
        stages = [
            FeatureHasher(
                inputCols=_FEATURES, outputCol="features", numFeatures=_HASH_BUCKETS
            ),
            estimator,
        ]
    Pipeline(stages=stages).fit(examples).save(model_path)
    log.info(
        "learned from %d tickets and saved the model to %s",
        metrics["tickets"] or 0,
        model_path,
    )
    return PipelineModel.load(model_path)
