"""Each station's climate: yearly summaries, normals, anomalies, trends and zones."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    col,
    collect_list,
    concat,
    expr,
    pandas_udf,
    regr_slope,
    stddev,
    struct,
    when,
    xxhash64,
)

from stationlake.functions.common import rounded, weighted_mean
from stationlake.functions.periods import days_in_month, has_valid_key
from stationlake.operators.monthly import (
    MIN_NORMAL_YEARS,
    NORMAL_PERIOD,
    as_double,
    explode_non_null_months,
    explode_present_months,
    compute_monthly_climatology,
    average_complete_years,
    plausible_temperature,
    precipitation_amount,
    build_station_series,
    sum_monthly_array,
    build_monthly_array,
    with_anomalies,
    build_year_grid,
)
from stationlake.operators.skew import compute_salt_counts
from stationlake.schemas import MEASURES, READING_KEY
from stationlake.workspace import repartition_by_input_size

CLIP_DEVIATIONS = 3
CLIP_MARGIN = 1e-6


def station_year_summary(readings: DataFrame) -> DataFrame:
    """One row per station and year: how complete it is, its day-weighted means, its totals and its extremes.

    Most months have one row, so grouping them while scanning would only hold a task's whole input in memory. The rows
    are dealt into portions first, but for those of crowded station-years, which do shrink before their shuffle.
    """
    rows = readings.where(has_valid_key())
    key = ("station_id", "year")
    is_crowded = xxhash64(*key).isin(*compute_salt_counts(rows, key))
    return _summarise_years(
        repartition_by_input_size(rows.where(~is_crowded), *key)
    ).union(_summarise_years(rows.where(is_crowded)))


def _summarise_years(rows: DataFrame) -> DataFrame:
    averaged = ("tavg", "wspd", "pres")
    summed = ("prcp", "tsun")
    months = (
        rows.groupBy(*READING_KEY)
        .agg(
            *_mean_aggregates(*averaged, *summed),
            F.min("tmin").alias("tmin"),
            F.max("tmax").alias("tmax"),
        )
        .withColumn("days", days_in_month(col("year"), col("month")))
    )
    return months.groupBy("station_id", "year").agg(
        F.count("*").cast("int").alias("n_months"),
        F.count("tavg").cast("int").alias("n_tavg_months"),
        F.count("prcp").cast("int").alias("n_prcp_months"),
        *(
            rounded(weighted_mean(col(name), col("days"))).alias(f"mean_{name}")
            for name in averaged
        ),
        *(rounded(F.sum(name)).alias(f"total_{name}") for name in summed),
        F.min("tmin").alias("min_tmin"),
        F.max("tmax").alias("max_tmax"),
    )


def climate_normals(
    readings: DataFrame,
    period: tuple[int, int] = NORMAL_PERIOD,
    min_years: int = MIN_NORMAL_YEARS,
) -> DataFrame:
    """The ``normal`` and ``sd`` of each station, calendar month and measure over ``period``, years weighing alike."""
    in_period = readings.where(has_valid_key() & col("year").between(*period))
    months = in_period.groupBy(*READING_KEY).agg(*_mean_aggregates(*MEASURES))
    normals = months.groupBy("station_id", "month").agg(
        *(
            struct(
                F.count(name).cast("int").alias("n_years"),
                avg(name).alias("normal"),
                stddev(name).alias("sd"),
            ).alias(name)
            for name in MEASURES
        )
    )
    return (
        normals.unpivot(
            ["station_id", "month"], list(MEASURES), "measure", "statistics"
        )
        .select("station_id", "month", "measure", "statistics.*")
        .where(col("n_years") >= min_years)
        .withColumns({"normal": rounded("normal"), "sd": rounded("sd")})
    )


def clipped_normals(
    readings: DataFrame, min_years: int = MIN_NORMAL_YEARS
) -> DataFrame:
    """Each station's mean ``tavg`` per calendar month, after discarding three-sigma outliers until none is left.

    A station has at most one value per year for a calendar month, so the passes run on one short array each
    instead of costing a shuffle apiece.
    """
    samples = (
        build_station_series(readings, tavg=as_double("tavg"))
        .groupBy("station_id", "month")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            collect_list("tavg").alias("sample"),
        )
        .where(col("n_years") >= min_years)
    )
    clip = pandas_udf(
        _clip_outliers, "n_kept int, n_rounds int, mean_tavg double, sd_tavg double"
    )
    return (
        samples.withColumn("clipped", clip("sample"))
        .select("station_id", "month", "n_years", "clipped.*")
        .withColumns({"mean_tavg": rounded("mean_tavg"), "sd_tavg": rounded("sd_tavg")})
    )


def temperature_anomalies(
    readings: DataFrame,
    period: tuple[int, int] = NORMAL_PERIOD,
    min_years: int = MIN_NORMAL_YEARS,
) -> DataFrame:
    """How much warmer or colder than its normal for ``period`` each station was, in every month of any year."""
    grid = with_anomalies(
        build_year_grid(readings, tavg=as_double("tavg")), "tavg", period, min_years
    )
    values = (rounded(name).alias(name) for name in ("tavg", "normal", "anomaly"))
    return explode_non_null_months(grid, "anomaly", "tavg", "normal").select(
        *READING_KEY, *values
    )


def rolling_year_weather(readings: DataFrame) -> DataFrame:
    """Mean temperature and total precipitation of the twelve calendar months up to each month, where complete."""
    in_order = Window.partitionBy("station_id").orderBy("year")
    follows_a_year = F.lag("year").over(in_order) == col("year") - 1

    def two_years(name: str) -> Column:
        return concat(
            when(follows_a_year, F.lag(name).over(in_order)).otherwise(
                build_monthly_array("null")
            ),
            name,
        )

    def over_window(template: str) -> Column:
        return expr(
            " + ".join(template.format(f"month + {offset}") for offset in range(12))
        )

    grid = build_year_grid(readings, tavg=as_double("tavg"), prcp=as_double("prcp"))
    return explode_present_months(
        grid.withColumns({"tavg": two_years("tavg"), "prcp": two_years("prcp")})
    ).select(
        *READING_KEY,
        over_window("int(tavg[{}] is not null)").alias("n_tavg"),
        over_window("int(prcp[{}] is not null)").alias("n_prcp"),
        rounded(over_window("tavg[{}]") / 12).alias("mean_tavg"),
        rounded(over_window("prcp[{}]")).alias("total_prcp"),
    )


def station_trends(readings: DataFrame, min_years: int = 10) -> DataFrame:
    """Each station's warming per decade over its complete years, by least squares and by the median slope."""
    stations = (
        average_complete_years(readings, as_double("tavg"))
        .groupBy("station_id")
        .agg(
            F.count("*").cast("int").alias("n_years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            rounded(10 * regr_slope("temperature", "year")).alias("trend"),
            collect_list(struct("year", "temperature")).alias("years"),
        )
        .where(col("n_years") >= max(min_years, 2))
    )
    median_slope = pandas_udf(_median_slopes, "double")(
        "years.year", "years.temperature"
    )
    return stations.withColumn("robust_trend", rounded(10 * median_slope)).drop("years")


def climate_zones(readings: DataFrame) -> DataFrame:
    """Each station's ``zone`` (arid, tropical, polar, temperate or cold) from its yearly course of weather."""
    courses = compute_monthly_climatology(
        readings,
        tavg=plausible_temperature(),
        prcp=precipitation_amount().cast("double"),
    )
    stations = courses.select(
        "station_id",
        rounded(sum_monthly_array("tavg") / 12).alias("mean_tavg"),
        rounded(array_min("tavg")).alias("coldest"),
        rounded(array_max("tavg")).alias("warmest"),
        rounded(sum_monthly_array("prcp")).alias("annual_prcp"),
    )
    zone = (
        when(col("annual_prcp") < rounded(140 + 20 * col("mean_tavg")), "arid")
        .when(col("coldest") >= 18, "tropical")
        .when(col("warmest") <= 10, "polar")
        .when(col("coldest") > 0, "temperate")
        .otherwise("cold")
    )
    return stations.withColumn("zone", zone)


def _mean_aggregates(*measures: str) -> list[Column]:
    return [avg(as_double(name)).alias(name) for name in measures]


def _clip_outliers(samples: pd.Series) -> pd.DataFrame:
    """Clip all samples of a batch together: ``owner`` tells which sample each value belongs to."""
    values = np.concatenate(samples.to_list())
    owner = np.repeat(np.arange(len(samples)), samples.map(len))
    passes = np.zeros(len(samples), dtype=int)
    while True:
        count = np.bincount(owner)
        mean = np.bincount(owner, values) / count
        deviation = np.abs(values - mean[owner])
        sd = np.sqrt(
            np.bincount(owner, deviation**2) / np.where(count > 1, count - 1, np.nan)
        )
        outlying = deviation > CLIP_DEVIATIONS * sd[owner] + CLIP_MARGIN
        if not outlying.any():
            return pd.DataFrame(
                {"n_kept": count, "n_rounds": passes, "mean_tavg": mean, "sd_tavg": sd}
            )
        passes[np.unique(owner[outlying])] += 1
        values = values[~outlying]
        owner = owner[~outlying]


def _median_slopes(years: pd.Series, temperatures: pd.Series) -> pd.Series:
    """The Theil-Sen slope of each station. The slopes between its years never become rows."""

    def median_slope(x: np.ndarray, y: np.ndarray) -> float:
        slopes = [
            (y[lag:] - y[:-lag]) / (x[lag:] - x[:-lag]) for lag in range(1, len(x))
        ]
        return np.median(np.concatenate(slopes), overwrite_input=True)

    return pd.Series(map(median_slope, years, temperatures), dtype=float)
