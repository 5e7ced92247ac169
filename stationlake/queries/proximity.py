"""Nearest-neighbour queries over stations and places, by geographic distance or climate similarity."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import neighbours, sites
from stationlake.operators.stations import located_stations
from stationlake.sources.tables import read_table, read_tables


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three nearest stations to each place, with no distance limit."""
    places, catalog = read_tables(spark, data_dir, "places", "station_catalog")
    return neighbours.find_nearest_stations(places, located_stations(catalog))


def place_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate monthly temperature and precipitation at each place from nearby stations."""
    return neighbours.interpolate_place_weather(
        *read_tables(spark, data_dir, "places", "station_catalog", "readings")
    )


def neighbour_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the temperature correlation between each station and its neighbours."""
    return neighbours.compute_neighbour_correlation(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def neighbour_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find monthly temperatures that are outliers relative to neighbouring stations."""
    return neighbours.find_neighbour_outliers(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster co-located stations into sites, linking them directly or transitively."""
    return sites.cluster_station_sites(read_table(spark, data_dir, "station_catalog"))


def similar_climate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station, find the five stations with the most similar annual temperature profile."""
    return neighbours.find_similar_climate_stations(
        read_table(spark, data_dir, "readings")
    )
