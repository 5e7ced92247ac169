"""Data quality and completeness queries for the stored readings."""

from pyspark.sql import DataFrame, SparkSession

from stationlake.operators import audits, coverage, distributions
from stationlake.sources.stored_table import StoredTable
from stationlake.sources.tables import read_table, read_tables
from stationlake.workspace import (
    estimate_size_bytes,
    new_scratch_path,
    clone_session_for_input_size,
)


def unmatched_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with no matching station, and stations with no readings."""
    return audits.unmatched_stations(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column: nulls, distinct values, range, mean and spread."""
    return audits.readings_profile(read_table(spark, data_dir, "readings"))


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings to one row per station and month, flagging conflicting duplicates.

    Duplicates are rare, so each task holds nearly all of its input. The result uses a cloned session with small tasks.
    """
    spark = clone_session_for_input_size(
        spark, estimate_size_bytes(read_table(spark, data_dir, "readings"))
    )
    return audits.deduplicate_readings(read_table(spark, data_dir, "readings"))


def implausible_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with invalid dates, values outside physical limits or inconsistent temperatures."""
    return audits.implausible_readings(read_table(spark, data_dir, "readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive months in which a station reported an identical temperature."""
    return audits.stuck_sensor_runs(read_table(spark, data_dir, "readings"))


def copied_station_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find full years of temperatures that are duplicated across stations or years."""
    return audits.find_duplicate_station_years(read_table(spark, data_dir, "readings"))


def coverage_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's declared coverage period with the months it has readings for."""
    return coverage.coverage_completeness(
        *read_tables(spark, data_dir, "readings", "station_catalog")
    )


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing months in each station's history."""
    return coverage.reading_gaps(read_table(spark, data_dir, "readings"))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous monthly temperature series per station, interpolating and flagging short gaps."""
    return coverage.fill_short_gaps(read_table(spark, data_dir, "readings"))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of every measure per decade."""
    return distributions.approx_measure_quantiles(
        read_table(spark, data_dir, "readings")
    )


def approx_station_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the number of stations reporting each measure per year, per decade and overall, from stored sketches."""
    sketches = StoredTable(
        spark,
        output_dir or new_scratch_path(spark, "sketches"),
        distributions.STATION_SKETCHES_SCHEMA,
    )
    sketches.replace(
        distributions.yearly_station_sketches(read_table(spark, data_dir, "readings"))
    )
    return distributions.approx_station_counts(sketches.read())
