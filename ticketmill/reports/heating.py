"""Reports on the relationship between heating complaints and temperature.

The weather table has one row per calendar day, so it and anything derived only from it are small
enough to sort in an unpartitioned window. Spark broadcasts it once its size is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketmill.functions.lifecycle import centihours, is_open, to_hours
from ticketmill.operators.metrics import filter_by_category, add_daily_volume
from ticketmill.operators.quantiles import build_histogram, compute_quantiles
from ticketmill.schema import HEATING

MEAN_TEMPERATURE = "temperature_2m_mean"

# Daily mean temperature, in degrees Celsius, below which buildings need heating.
HEATING_THRESHOLD = 18


def heating_degrees(mean_temperature: Column) -> Column:
    """Return the degrees by which the daily mean is below the heating threshold, or 0 on warmer days."""
    return F.greatest(HEATING_THRESHOLD - mean_temperature, F.lit(0.0))


def chronic_addresses(tickets: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each borough's top addresses by days with a heating complaint. Ranking shuffles only each task's top rows."""
    addresses = (
        filter_by_category(tickets)
        .dropna(subset="incident_address")
        .groupBy("borough", "incident_address")
        .agg(
            F.count_distinct("date").alias("day_count"),
            F.count("*").alias("ticket_count"),
            F.count_if(is_open()).alias("open_count"),
        )
    )
    rank_window = Window.partitionBy("borough").orderBy(
        F.desc("day_count"), F.desc("ticket_count"), "incident_address"
    )
    ranked = addresses.select(
        "borough",
        F.row_number().over(rank_window).alias("rank_no"),
        *addresses.columns[1:],
    )
    return ranked.filter(F.col("rank_no") <= top_n)


def lagged_correlation(
    tickets: DataFrame, weather: DataFrame, max_lag: int = 7
) -> DataFrame:
    """Compute the Pearson correlation between daily volume and mean temperature lagged by 0 to ``max_lag`` days."""
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag_days")
    lagged_weather = (
        weather.dropna(subset=MEAN_TEMPERATURE)
        .select("date", MEAN_TEMPERATURE, lags)
        .withColumn("date", F.date_add("date", "lag_days"))
    )
    pairs = add_daily_volume(weather.select("date"), tickets).join(
        lagged_weather, "date"
    )
    both_vary = (F.min(MEAN_TEMPERATURE) < F.max(MEAN_TEMPERATURE)) & (
        F.min("complaint_count") < F.max("complaint_count")
    )
    # Spark's built-in corr raises if either column is constant, even when its result is not used.
    pearson = F.try_divide(
        F.covar_pop("complaint_count", MEAN_TEMPERATURE),
        F.stddev_pop("complaint_count") * F.stddev_pop(MEAN_TEMPERATURE),
    )
    coefficients = pairs.groupBy("lag_days").agg(
        F.count("*").alias("day_count"), F.when(both_vary, pearson).alias("correlation")
    )
    all_lags = weather.sparkSession.range(1, numPartitions=1).select(lags)
    return all_lags.join(coefficients, "lag_days", "left").fillna({"day_count": 0})


def metrics_by_temperature_band(
    tickets: DataFrame, weather: DataFrame, band_degrees: int = 5
) -> DataFrame:
    """Compute day count, complaints per day and median resolution hours for each mean temperature band."""
    band = (
        (F.floor(F.col(MEAN_TEMPERATURE) / band_degrees) * band_degrees)
        .cast("int")
        .alias("band_from")
    )
    days = weather.dropna(subset=MEAN_TEMPERATURE).select("date", band)
    tickets_with_band = filter_by_category(tickets).join(days, "date")
    band_stats = compute_quantiles(
        build_histogram(tickets_with_band, ["band_from"], centihours()), ["band_from"]
    )
    complaint_count = F.zeroifnull("row_count")
    return (
        days.groupBy("band_from")
        .agg(F.count("*").alias("day_count"))
        .join(band_stats, "band_from", "left")
        .select(
            "band_from",
            "day_count",
            complaint_count.alias("complaint_count"),
            (complaint_count / F.col("day_count")).alias("per_day"),
            to_hours("median").alias("median_hours"),
        )
    )


def cold_spells(tickets: DataFrame, weather: DataFrame, min_days: int = 3) -> DataFrame:
    """Find runs of days with a sub-zero mean, counting each run's complaints and those unresolved at its end."""
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    spell_id = F.unix_date("date") - F.row_number().over(Window.orderBy("date"))
    cold_days = (
        weather.filter(F.col(MEAN_TEMPERATURE) < 0)
        .select("date", MEAN_TEMPERATURE, spell_id.alias("spell"))
        .withColumn("last_date", F.max("date").over(Window.partitionBy("spell")))
    )
    is_open_at_spell_end = is_open() | (
        F.col("closed_at").cast("date") > F.col("last_date")
    )
    daily_counts = (
        filter_by_category(tickets)
        .join(cold_days, "date")
        .groupBy("date")
        .agg(
            F.count("*").alias("filed"),
            F.count_if(is_open_at_spell_end).alias("unresolved"),
        )
    )
    return (
        cold_days.join(daily_counts, "date", "left")
        .fillna({"filed": 0, "unresolved": 0})
        .groupBy("spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").cast("int").alias("day_count"),
            F.min(MEAN_TEMPERATURE).alias("lowest_mean"),
            F.sum("filed").alias("complaint_count"),
            F.max("filed").alias("peak_count"),
            F.sum("unresolved").alias("unresolved_count"),
        )
        .filter(F.col("day_count") >= min_days)
        .drop("spell")
    )


def demand_regression(tickets: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a least-squares regression of daily heating complaints (y) on heating degrees (x) per borough.

    Days without complaints contribute zero to every sum involving y, so those sums only cover days
    with complaints and no cross join of boroughs and days is needed.
    """
    days = weather.dropna(subset=MEAN_TEMPERATURE).select(
        "date", heating_degrees(F.col(MEAN_TEMPERATURE)).alias("x")
    )
    x = F.col("x")
    y = F.when(F.col("x").isNotNull(), F.col("count").cast("double"))
    x_sum_of_squares = F.when(F.min(x) < F.max(x), F.var_pop(x) * F.count(x))
    moments = days.agg(
        F.struct(
            F.count(x).alias("n"),
            F.avg(x).alias("mean"),
            x_sum_of_squares.alias("spread"),
        )
    ).scalar()

    daily_groups = tickets.filter(F.col("complaint_type") == HEATING).groupBy(
        "borough", F.col("created_at").cast("date").alias("date")
    )
    sums = (
        daily_groups.count()
        .join(days, "date", "left")
        .groupBy("borough")
        .agg(
            F.sum(y).alias("y"),
            F.sum(x * y).alias("xy"),
            F.sum(y * y).alias("yy"),
            F.count(y).alias("busy"),
            (F.min(y) < F.max(y)).alias("uneven"),
        )
        .fillna({"y": 0, "xy": 0, "yy": 0})
        .withColumn("x", moments)
    )
    n, y_sum = F.col("x.n"), F.col("y")
    slope = (F.col("xy") - F.col("x.mean") * y_sum) / F.col("x.spread")
    y_varies = F.col("uneven") | F.col("busy").between(1, n - 1)
    y_sum_of_squares = F.when(y_varies, F.col("yy") - y_sum * y_sum / n)
    return sums.select(
        "borough",
        n.alias("day_count"),
        (F.try_divide(y_sum, n) - slope * F.col("x.mean")).alias("intercept"),
        slope.alias("slope"),
        (slope * slope * F.col("x.spread") / y_sum_of_squares).alias("r_squared"),
    )
