"""Star schema queries and dashboard aggregations by location and period."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import regional, star
from stationlake.operators.stations import get_covered_stations
from stationlake.sources.tables import read_table, read_tables


def readings_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join readings to covered stations to add the station attributes."""
    readings, catalog = read_tables(spark, data_dir, "readings", "station_catalog")
    return star.join_readings_stations(readings, get_covered_stations(catalog))


def all_readings_with_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join readings to covered stations. Station attributes are null for unmatched readings."""
    readings, catalog = read_tables(spark, data_dir, "readings", "station_catalog")
    return star.join_readings_stations(readings, get_covered_stations(catalog), "left")


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, stations and station-months in the fact table."""
    return star.record_count(read_table(spark, data_dir, "readings"))


def year_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension from the fact table, with reading and station counts."""
    return star.derive_dimension(read_table(spark, data_dir, "readings"), ["year"])


def period_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the month dimension from the fact table, with calendar columns and reading and station counts."""
    return star.build_period_dimension(read_table(spark, data_dir, "readings"))


def weather_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures and total precipitation by country and year."""
    return star.summarise_weather_by_location(
        *read_tables(spark, data_dir, "readings", "station_catalog"),
        ["country", "year"]
    )


def weather_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperatures and total precipitation by region across all years."""
    return star.summarise_weather_by_location(
        *read_tables(spark, data_dir, "readings", "station_catalog"),
        ["country", "region"]
    )


def location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings to region, country and world level, by year and across all years."""
    return star.build_location_rollup(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def seasonal_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four seasonal temperatures per country and year, adjusting seasons for hemisphere."""
    return regional.seasonal_weather(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def wettest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five wettest stations per country and year."""
    return regional.wettest_stations(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def precipitation_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the low, median and high precipitation percentiles per country and calendar month."""
    return regional.compute_precipitation_percentiles(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def grid_monthly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly temperature and precipitation by five-degree grid cell."""
    return regional.grid_monthly_weather(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def global_anomaly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the area-weighted monthly temperature anomaly across all stations."""
    return regional.compute_global_anomaly_series(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )
