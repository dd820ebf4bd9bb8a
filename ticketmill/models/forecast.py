"""Forecast daily heating complaints from weather and calendar features."""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.operators.metrics import add_daily_volume
from ticketmill.reports.heating import MEAN_TEMPERATURE, heating_degrees
from ticketmill.storage.scratch import materialize

# A small ridge penalty keeps the fit well defined when features are collinear or constant.
_RIDGE_PENALTY = 1e-3


def heating_days(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the days that have a mean temperature, with their ``complaint_count``, materialized for reuse."""
    return materialize(
        add_daily_volume(
            weather.dropna(subset=MEAN_TEMPERATURE).select("date", MEAN_TEMPERATURE),
            tickets,
        ),
        "heating_days",
    )


def forecast_volume(days: DataFrame, season_start: date) -> DataFrame:
    """Train on the days before ``season_start`` and return actual and predicted counts for the remaining days.

    Demand is modelled as a quadratic in the day's heating degrees, plus the previous day's heating
    degrees (since buildings cool down slowly), plus a weekend interaction term.
    """
    degrees = heating_degrees(F.col(MEAN_TEMPERATURE))
    previous_day = Window.orderBy(F.unix_date("date")).rangeBetween(-1, -1)
    is_weekend = (F.weekday("date") >= 5).cast("double")
    features = F.array(
        degrees,
        degrees * degrees,
        F.coalesce(F.max(degrees).over(previous_day), degrees),
        degrees * is_weekend,
    )
    features_df = days.withColumn("features", array_to_vector(features))

    training = features_df.filter(F.col("date") < season_start)
    holdout = features_df.filter(F.col("date") >= season_start)
    if training.isEmpty():
        predictions = holdout.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(labelCol="complaint_count", regParam=_RIDGE_PENALTY)
            .fit(training)
            .transform(holdout)
        )
    return predictions.select(
        "date",
        F.col("complaint_count").alias("actual_count"),
        F.greatest("prediction", F.lit(0.0)).alias("predicted_count"),
    )
