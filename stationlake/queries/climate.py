"""Per-station climate queries."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import climate, extremes
from stationlake.sources.tables import read_table


def station_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the readings per station and year, including each year's completeness."""
    return climate.station_year_summary(read_table(spark, data_dir, "readings"))


def climate_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 1991-2020 normal and spread per station, measure and calendar month."""
    return climate.climate_normals(read_table(spark, data_dir, "readings"))


def clipped_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly temperature normals with iterative outlier removal."""
    return climate.clipped_normals(read_table(spark, data_dir, "readings"))


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's monthly temperature deviation from its normal."""
    return climate.temperature_anomalies(read_table(spark, data_dir, "readings"))


def rolling_year_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's trailing twelve-month temperature and precipitation."""
    return climate.rolling_year_weather(read_table(spark, data_dir, "readings"))


def station_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's warming per decade, using both least squares and an outlier-robust estimator."""
    return climate.station_trends(read_table(spark, data_dir, "readings"))


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each station's climate as arid, tropical, polar, temperate or cold."""
    return climate.climate_zones(read_table(spark, data_dir, "readings"))


def station_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's hottest, coldest, wettest, windiest and sunniest month."""
    return extremes.station_records(read_table(spark, data_dir, "readings"))


def broken_records_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stations' monthly heat and cold records broken in each year."""
    return extremes.broken_records_by_year(read_table(spark, data_dir, "readings"))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a station had less than half its normal precipitation."""
    return extremes.dry_spells(read_table(spark, data_dir, "readings"))
