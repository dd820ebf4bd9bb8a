"""Loss functions and metric reporting for evaluating models on holdout data."""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

Loss = Callable[[Column, Column], Column]


def absolute_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute difference between the actual and predicted values."""
    return F.abs(actual - predicted)


def log_error(actual: Column, predicted: Column) -> Column:
    """Return the absolute error on the ln(1 + x) scale, which weights relative errors similarly at any magnitude."""
    return absolute_error(F.log1p(actual), F.log1p(predicted))


def squared_error(actual: Column, predicted: Column) -> Column:
    """Return the squared error. For a binary label and a predicted probability, this is the Brier score."""
    return F.pow(actual.cast("double") - predicted, 2)


def report_error(
    predictions: DataFrame,
    actual: str,
    predicted: str,
    baseline: float | None,
    loss: Loss,
) -> Row:
    """Log and return the labelled row count (``rows``) and the mean loss of the ``model`` and constant ``baseline``."""
    metrics = predictions.agg(
        F.count(actual).alias("rows"),
        F.avg(loss(F.col(actual), F.col(predicted))).alias("model"),
        F.avg(loss(F.col(actual), F.lit(baseline).cast("double"))).alias("baseline"),
    ).first()
    log.info(
        "%s on %d held-out rows: mean %s %s, baseline %s",
        predicted,
        metrics.rows,
        loss.__name__,
        *metrics[1:],
    )
    return metrics


def report_accuracy(predictions: DataFrame, actual: str, predicted: str) -> Row:
    """Log and return the labelled row count (``rows``) and the ``accuracy`` on those rows."""
    correct_count = F.count_if(F.col(actual) == F.col(predicted))
    metrics = predictions.agg(
        F.count(actual).alias("rows"),
        F.try_divide(correct_count, F.count(actual)).alias("accuracy"),
    ).first()
    log.info("%s on %d held-out rows: accuracy %s", predicted, *metrics)
    return metrics
