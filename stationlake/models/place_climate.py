"""Model long-term mean temperature as a function of location and elevation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, when, xxhash64

from stationlake.functions.common import rounded
from stationlake.functions.geo import has_valid_coordinates
from stationlake.models.linear import (
    EvaluationResult,
    error_report,
    compute_gram_matrices,
    predict,
    solve_normal_equations,
)
from stationlake.operators.monthly import (
    plausible_temperature,
    sum_monthly_array,
    build_monthly_array,
)
from stationlake.operators.stations import located_stations
from stationlake.workspace import checkpoint

# Minimum and maximum land elevation on Earth in metres, with a margin.
PLAUSIBLE_ELEVATION = (-500, 9000)


def plausible_elevation() -> Column:
    """Return ``elevation``, or null if it is outside the plausible range."""
    return when(col("elevation").between(*PLAUSIBLE_ELEVATION), col("elevation"))


def terrain_features() -> list[Column]:
    """Return latitude, latitude squared, elevation and a missing-elevation indicator, each at roughly unit scale."""
    latitude = col("latitude") / 90
    elevation = plausible_elevation()
    return [
        latitude,
        latitude**2,
        coalesce(elevation / 1000, lit(0.0)),
        elevation.isNull().cast("double"),
    ]


def place_climate_model(
    readings: DataFrame, catalog: DataFrame, places: DataFrame, folds: int = 10
) -> EvaluationResult:
    """Predict the long-term mean temperature of each station and place, with ``observed`` values for stations.

    Stations are hashed into ``folds`` for cross-validation. Each is predicted by a model fitted to the other folds,
    so the reported error reflects locations without readings. Places use a model fitted to all stations.
    """
    monthly_means = (
        readings.withColumn("tavg", plausible_temperature())
        .groupBy("station_id")
        .agg(build_monthly_array("avg(if(month = {month}, tavg, null))").alias("tavg"))
    )
    location_columns = ("latitude", "longitude", "elevation")
    stations = checkpoint(
        monthly_means.select(
            "station_id", (sum_monthly_array("tavg") / 12).alias("observed")
        )
        .dropna()
        .join(located_stations(catalog, "elevation"), "station_id")
        .select(
            lit("station").alias("kind"),
            col("station_id").alias("target_id"),
            pmod(xxhash64("station_id"), folds).cast("int").alias("fold"),
            *location_columns,
            "observed",
        )
    )
    valid_places = places.filter(has_valid_coordinates()).select(
        lit("place").alias("kind"),
        col("place_id").cast("string").alias("target_id"),
        lit(folds).alias("fold"),
        *location_columns,
    )

    features, fold = terrain_features(), col("fold")
    grams = compute_gram_matrices(stations, features, col("observed"), fold, folds + 1)
    training_grams = [
        grams[:held_out].sum(axis=0) + grams[held_out + 1 :].sum(axis=0)
        for held_out in range(folds + 1)
    ]
    overall_mean = grams[:, 0, -1].sum() / max(grams[:, 0, 0].sum(), 1)
    predictions = stations.unionByName(valid_places, allowMissingColumns=True).select(
        "kind",
        "target_id",
        rounded("observed").alias("observed"),
        rounded(
            predict(
                [solve_normal_equations(gram) for gram in training_grams],
                features,
                fold,
            )
        ).alias("predicted"),
    )
    return EvaluationResult(
        predictions, error_report(predictions, lit(float(overall_mean)))
    )
