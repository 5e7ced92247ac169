"""Models fitted to the readings. Those that can be evaluated log their error metrics and write them to ``output_dir``."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stationlake.models import (
    breakpoints,
    clusters,
    country_index,
    forecast,
    homogenize,
    imputation,
    maps,
    patterns,
    place_climate,
)
from stationlake.models.linear import ERROR_REPORT_SCHEMA, EvaluationResult
from stationlake.sources.paths import path_exists
from stationlake.sources.stored_table import StoredTable
from stationlake.sources.tables import read_table, read_tables, table_path
from stationlake.workspace import new_scratch_path

log = logging.getLogger(__name__)


def country_temperature_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's yearly temperature, correcting for the bias from stations opening and closing."""
    return country_index.country_temperature_index(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def temperature_breakpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points: the months in which a station's temperature shifts to a new level."""
    return breakpoints.temperature_breakpoints(read_table(spark, data_dir, "readings"))


def homogenize_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each station's temperature series to remove level shifts not seen at neighbouring stations."""
    return homogenize.homogenize_temperatures(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def anomaly_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the three leading modes of monthly temperature variability across the network."""
    return patterns.anomaly_patterns(read_table(spark, data_dir, "readings"))


def interpolated_weather_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly temperature and precipitation, with an uncertainty, for every one-degree land cell.

    A cell counts as land if it contains a station or an elevation point from the optional ``terrain_points`` table.
    """
    has_terrain = path_exists(spark, table_path(data_dir, "terrain_points"))
    table_names = ["readings", "station_catalog", *["terrain_points"] * has_terrain]
    return maps.interpolated_weather_maps(*read_tables(spark, data_dir, *table_names))


def climate_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the stations by climate. The cluster centres are stored so that new stations can be assigned to them."""
    profiles = clusters.temperature_profiles(read_table(spark, data_dir, "readings"))
    centres = StoredTable(
        spark,
        output_dir or new_scratch_path(spark, "centres"),
        clusters.CLUSTER_CENTRES_SCHEMA,
    )
    centres.replace(clusters.fit_cluster_centres(profiles))
    return clusters.assign_clusters(profiles, centres.read())


def impute_mean_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing average temperatures, and predict the known ones in held-out years."""
    return _report_and_get_predictions(
        imputation.impute_mean_temperature(read_table(spark, data_dir, "readings")),
        output_dir,
    )


def forecast_temperature(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast each station's monthly temperature for 2021-2023 from earlier years, alongside the observed values."""
    return _report_and_get_predictions(
        forecast.forecast_temperature(read_table(spark, data_dir, "readings")),
        output_dir,
    )


def place_climate_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the long-term temperature of every place and station from coordinates and elevation alone."""
    tables = read_tables(spark, data_dir, "readings", "station_catalog", "places")
    return _report_and_get_predictions(
        place_climate.place_climate_model(*tables), output_dir
    )


def _report_and_get_predictions(
    evaluation: EvaluationResult, output_dir: str | None
) -> DataFrame:
    spark = evaluation.errors.sparkSession
    report = StoredTable(
        spark,
        output_dir or new_scratch_path(spark, "model-errors"),
        ERROR_REPORT_SCHEMA,
    )
    report.replace(evaluation.errors)
    log.info(
        "Mean absolute error on %s held-out values: model %s, baseline %s.",
        *report.read().first()
    )
    return evaluation.predictions
