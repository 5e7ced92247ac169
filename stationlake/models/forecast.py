"""Monthly temperature forecasts per station, based on seasonality, level and trend."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    posexplode,
    regr_avgx,
    try_divide,
    when,
)

from stationlake.functions.common import rounded, weighted_mean
from stationlake.models.linear import EvaluationResult, error_report
from stationlake.operators.monthly import plausible_temperature, build_station_series
from stationlake.workspace import checkpoint

HALF_LIFE_YEARS = 20
RECENT_YEARS = 10
MIN_RECENT_YEARS = 5

# Weight the network trend like three complete station series, since a relocated instrument can look like a trend.
NETWORK_TREND_WEIGHT = 3 * 12 * (HALF_LIFE_YEARS / math.log(2)) ** 3


def forecast_temperature(
    readings: DataFrame, last_year: int = 2020, horizon: int = 3
) -> EvaluationResult:
    """Forecast every month of the ``horizon`` years after ``last_year``, holding those years out of training.

    Seasonality and trend are fitted to all earlier years by weighted least squares, with weights that halve every
    ``HALF_LIFE_YEARS`` into the past. Each station's trend is shrunk towards the network trend, and its level is fitted
    to the last ten years. ``baseline`` is the unweighted mean of those ten years.
    A station is included only if every calendar month has a value in at least five of them.
    """
    readings_in_range = readings.filter(col("year") <= last_year + horizon)
    tavg = col("tavg")
    year_offset = col("year") - last_year
    past_tavg = when(year_offset <= 0, tavg)
    recent_tavg = when(year_offset.between(1 - RECENT_YEARS, 0), tavg)
    weight = when(past_tavg.isNotNull(), F.pow(2.0, year_offset / HALF_LIFE_YEARS))
    mean_tavg = weighted_mean(past_tavg, weight)
    mean_year = weighted_mean(year_offset, weight)
    station_window = Window.partitionBy("station_id")
    monthly_stats = checkpoint(
        build_station_series(readings_in_range, tavg=plausible_temperature())
        .groupBy("station_id", "month")
        .agg(
            mean_tavg.alias("mean"),
            mean_year.alias("mean_year"),
            (
                F.sum(weight * year_offset * past_tavg)
                - F.sum(weight) * mean_year * mean_tavg
            ).alias("sxy"),
            (
                F.sum(weight * year_offset * year_offset) - F.sum(weight) * mean_year**2
            ).alias("sxx"),
            count(recent_tavg).alias("n_recent"),
            avg(recent_tavg).alias("baseline"),
            regr_avgx(recent_tavg, year_offset).alias("baseline_year"),
            array(
                *(F.max(when(year_offset == step + 1, tavg)) for step in range(horizon))
            ).alias("outcomes"),
        )
        .withColumn(
            "n_ready",
            count_if(col("n_recent") >= MIN_RECENT_YEARS).over(station_window),
        )
        .filter(col("n_ready") == 12)
    )

    network_trend = (
        monthly_stats.agg(try_divide(F.sum("sxy"), F.sum("sxx"))).first()[0] or 0.0
    )
    trend = (
        F.sum("sxy").over(station_window) + NETWORK_TREND_WEIGHT * network_trend
    ) / (F.sum("sxx").over(station_window) + NETWORK_TREND_WEIGHT)

    def predict_trend(years_ahead):
        return col("mean") + col("trend") * (years_ahead - col("mean_year"))

    predictions = (
        monthly_stats.withColumn("trend", trend)
        .withColumn(
            "level",
            avg(col("baseline") - predict_trend(col("baseline_year"))).over(
                station_window
            ),
        )
        .select("*", posexplode("outcomes").alias("step", "observed"))
        .select(
            "station_id",
            (col("step") + 1 + last_year).alias("year"),
            "month",
            rounded("baseline").alias("baseline"),
            rounded("observed").alias("observed"),
            rounded(predict_trend(col("step") + 1) + col("level")).alias("predicted"),
        )
    )
    return EvaluationResult(predictions, error_report(predictions, col("baseline")))
