"""Nearest-station lookups and the interpolation, correlation and outlier detection built on them."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    covar_samp,
    get,
    greatest,
    least,
    lit,
    shiftright,
    sort_array,
    stddev,
    when,
)

from stationlake.functions.common import (
    prevent_filter_pushdown,
    rounded,
    total,
    weighted_mean,
)
from stationlake.functions.geo import (
    chord_to_arc,
    arc_to_chord,
    cartesian_point,
    has_valid_coordinates,
)
from stationlake.operators.monthly import (
    as_double,
    explode_non_null_months,
    compute_monthly_climatology,
    plausible_temperature,
    build_monthly_array,
    with_anomalies,
    build_year_grid,
)
from stationlake.operators.nearest import nearest_join
from stationlake.operators.skew import bloom_filter_by_key, skew_join
from stationlake.operators.stations import located_stations
from stationlake.schemas import READING_KEY
from stationlake.workspace import checkpoint

MIN_SPREAD = 1e-6
SOURCES_PER_TASK = 2000


def find_nearest_stations(
    places: DataFrame, stations: DataFrame, k: int = 3, within_km: float = math.inf
) -> DataFrame:
    """Find the ``k`` nearest geolocated ``stations`` for each place with valid coordinates, ranked by ``distance_km``."""
    pairs = _geo_nearest_join(
        places.filter(has_valid_coordinates()), "place_id", stations, k, within_km
    )
    return pairs.toDF("place_id", "rank", "station_id", "distance_km")


def find_station_neighbours(stations: DataFrame, k: int, within_km: float) -> DataFrame:
    """Find the ``k`` nearest other stations for each geolocated station. The relation is not always symmetric."""
    pairs = _geo_nearest_join(
        stations, "station_id", stations, k, within_km, exclude_self=True
    )
    return pairs.toDF("station_id", "rank", "neighbour_id", "distance_km")


def interpolate_place_weather(
    places: DataFrame,
    catalog: DataFrame,
    readings: DataFrame,
    k: int = 4,
    within_km: float = 50,
) -> DataFrame:
    """Interpolate each place's monthly ``tavg`` and ``prcp`` by inverse squared distance to its nearest stations."""
    weight = 1 / greatest("distance_km", lit(1.0)) ** 2
    sources = find_nearest_stations(places, located_stations(catalog), k, within_km)
    sources = checkpoint(
        sources.select("place_id", "station_id", weight.alias("weight"))
    )
    grid = build_year_grid(
        bloom_filter_by_key(readings, sources, ["station_id"]),
        tavg=as_double("tavg"),
        prcp=as_double("prcp"),
    )
    # Size partitions explicitly: a task holds one group per place-month, which its compressed yearly input understates.
    n_partitions = max(
        sources.count() // SOURCES_PER_TASK,
        readings.sparkSession.sparkContext.defaultParallelism,
    )
    source_years = (
        skew_join(sources, grid, ["station_id"])
        .repartition(n_partitions, "place_id", "year")
        .withColumn(
            "either", build_monthly_array("coalesce(tavg[{index}], prcp[{index}])")
        )
    )
    means = (
        rounded(weighted_mean(col(name), col("weight"))).alias(name)
        for name in ("tavg", "prcp")
    )
    return (
        explode_non_null_months(source_years, "either", "tavg", "prcp")
        .groupBy("place_id", "year", "month")
        .agg(count("*").cast("int").alias("n_stations"), *means)
    )


def compute_neighbour_correlation(
    readings: DataFrame,
    catalog: DataFrame,
    k: int = 5,
    within_km: float = 100,
    min_months: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation of temperature anomalies per station-neighbour pair; null if either is constant."""
    anomalies = _build_anomaly_grid(readings)
    pairs = checkpoint(find_station_neighbours(located_stations(catalog), k, within_km))
    paired_anomalies = _with_neighbour_anomalies(pairs, anomalies).join(
        anomalies, ["station_id", "year"]
    )
    station_stddev = stddev("anomaly")
    neighbour_stddev = stddev("theirs")
    correlation = when(
        least(station_stddev, neighbour_stddev) >= MIN_SPREAD,
        covar_samp("anomaly", "theirs") / (station_stddev * neighbour_stddev),
    )
    return (
        explode_non_null_months(paired_anomalies, "anomaly", "theirs")
        .dropna(subset="theirs")
        .groupBy("station_id", "neighbour_id", "distance_km")
        .agg(
            count("*").cast("int").alias("n_months"),
            rounded(correlation).alias("correlation"),
        )
        .filter(col("n_months") >= min_months)
    )


def find_neighbour_outliers(
    readings: DataFrame,
    catalog: DataFrame,
    k: int = 5,
    within_km: float = 100,
    min_neighbours: int = 3,
    tolerance: float = 5,
) -> DataFrame:
    """Find station-months whose temperature anomaly is more than ``tolerance`` degrees from the neighbours' median."""
    anomalies = _build_anomaly_grid(readings)
    pairs = checkpoint(find_station_neighbours(located_stations(catalog), k, within_km))
    neighbour_anomalies = (
        _with_neighbour_anomalies(pairs, anomalies)
        .groupBy("station_id", "year")
        .agg(collect_list("theirs").alias("around"))
    )
    neighbour_values = [
        get(get("around", index), col("month") - 1) for index in range(k)
    ]
    months = (
        explode_non_null_months(
            anomalies.join(neighbour_anomalies, ["station_id", "year"]), "anomaly"
        )
        .withColumn(
            "n_neighbours",
            prevent_filter_pushdown(
                total(value.isNotNull().cast("int") for value in neighbour_values)
            ),
        )
        .withColumn(
            "ordered",
            prevent_filter_pushdown(sort_array(array(*neighbour_values), asc=False)),
        )
    )
    lower, upper = (
        get("ordered", shiftright(col("n_neighbours") - offset, 1)) for offset in (0, 1)
    )
    median = (lower + upper) / 2
    return (
        months.filter(col("n_neighbours") >= min_neighbours)
        .filter(F.abs(rounded(col("anomaly") - median)) > tolerance)
        .select(
            *READING_KEY,
            rounded("anomaly").alias("anomaly"),
            rounded(median).alias("expected"),
            "n_neighbours"
        )
    )


def find_similar_climate_stations(readings: DataFrame, k: int = 5) -> DataFrame:
    """Find each station's ``k`` nearest neighbours by monthly temperature climatology, regardless of location."""
    profiles = checkpoint(
        compute_monthly_climatology(readings, tavg=plausible_temperature()).toDF(
            "id", "point"
        )
    )
    pairs = nearest_join(profiles, profiles, k, rounded, exclude_self=True)
    return pairs.toDF("station_id", "rank", "similar_id", "distance")


def _geo_nearest_join(
    origins: DataFrame,
    key: str,
    stations: DataFrame,
    k: int,
    within_km: float,
    exclude_self: bool = False,
) -> DataFrame:
    pairs = nearest_join(
        origins.select(key, cartesian_point()).toDF("id", "point"),
        stations.select("station_id", cartesian_point()).toDF("id", "point"),
        k,
        lambda chord: rounded(chord_to_arc(chord)),
        arc_to_chord(within_km),
        exclude_self,
    )
    return pairs.filter(col("distance") <= within_km)


def _build_anomaly_grid(readings: DataFrame) -> DataFrame:
    grid = with_anomalies(build_year_grid(readings, tavg=as_double("tavg")))
    return checkpoint(grid.select("station_id", "year", "anomaly"))


def _with_neighbour_anomalies(pairs: DataFrame, anomalies: DataFrame) -> DataFrame:
    """Join each pair to the neighbour's anomalies.

    A skew join is needed because when many stations share a location, the same few are neighbours of all of them.
    """
    neighbour_anomalies = anomalies.select(
        col("station_id").alias("neighbour_id"), "year", col("anomaly").alias("theirs")
    )
    return skew_join(pairs, neighbour_anomalies, ["neighbour_id"])
