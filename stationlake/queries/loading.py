"""Load the raw lines and the catalogue into the clean zone and the warehouse, and apply incremental updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, input_file_name

from stationlake.operators import checks, cleaning, merging
from stationlake.operators.audits import deduplicate_readings
from stationlake.operators.inventory import RAW_READINGS_FOLDER, filter_files_in_folder
from stationlake.operators.skew import salt_by_partition
from stationlake.operators.star import derive_dimension
from stationlake.operators.stations import get_covered_stations
from stationlake.plans import full_refresh
from stationlake.plans.cleaning import clean_delivery
from stationlake.plans.full_refresh import publish_load, publish_stations
from stationlake.plans.incremental import (
    CountrySummary,
    ReadingHistory,
    arrival_batches,
)
from stationlake.plans.zones import Zones
from stationlake.sources.clean_zone import (
    CleanZone,
    summarise_manifest,
    scan_clean_readings,
    write_clean_readings,
)
from stationlake.sources.tables import read_table, table_path
from stationlake.sources.warehouse import READINGS_TABLE, STATION_TABLE, Warehouse
from stationlake.workspace import new_scratch_path


def clean_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the parsed readings of the accepted files to the clean zone, partitioned by station, and return them."""
    return _build_zone_with_readings(
        spark, data_dir, _resolve_zones(spark, output_dir)
    ).readings()


def clean_folder_sizes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the clean readings to a new folder, and count the files and rows in each station partition.

    Only skewed stations are split across files. All others get one file, however the input is partitioned.
    """
    folder = output_dir or new_scratch_path(spark, "export")
    lines = read_table(spark, data_dir, "reading_lines")
    salt = salt_by_partition(cleaning.tag_station_id(lines), ["station_id"])
    write_clean_readings(cleaning.clean_readings(lines), folder, share=salt)
    return _count_files_and_rows(
        scan_clean_readings(spark, folder, with_file=True), "station_id"
    )


def clean_zone_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the readings and stations per year across the clean zone."""
    return derive_dimension(clean_readings(spark, data_dir, output_dir), ["year"])


def clean_station_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the covered stations of the catalogue table to the clean zone and return them."""
    return _build_zone_with_stations(
        spark, data_dir, _resolve_zones(spark, output_dir)
    ).stations()


def clean_station_folder_size(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the files and rows written to the clean stations folder."""
    return _count_files_and_rows(
        clean_station_rows(spark, data_dir, output_dir).withColumn(
            "file", input_file_name()
        )
    )


def publish_clean_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the stored raw files and then the delivery, and count the files and rows the manifest references."""
    zone = _resolve_zones(spark, output_dir).clean_zone(spark)
    stations = get_covered_stations(read_table(spark, data_dir, "station_catalog"))
    publish_load(
        filter_files_in_folder(
            read_table(spark, data_dir, "stored_files"), RAW_READINGS_FOLDER
        ),
        stations,
        zone,
    )
    publish_load(read_table(spark, data_dir, "reading_lines"), stations, zone)
    return summarise_manifest(spark, zone.manifest)


def load_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the fact table with the clean readings and return it."""
    zones = _resolve_zones(spark, output_dir)
    warehouse = Warehouse(spark, zones.warehouse)
    warehouse.table(READINGS_TABLE).create(
        starting_from=table_path(data_dir, "readings")
    )
    warehouse.refresh_table(
        READINGS_TABLE, _build_zone_with_readings(spark, data_dir, zones).readings()
    )
    return warehouse.table(READINGS_TABLE).read()


def load_stations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the station table with the clean stations and return it. All of its columns are strings."""
    zones = _resolve_zones(spark, output_dir)
    warehouse = Warehouse(spark, zones.warehouse)
    warehouse.table(STATION_TABLE).create()
    warehouse.refresh_table(
        STATION_TABLE, _build_zone_with_stations(spark, data_dir, zones).stations()
    )
    return warehouse.table(STATION_TABLE).read()


def reload_without_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the fact table in place to one row per valid station-month, and return it."""
    warehouse = Warehouse(spark, _resolve_zones(spark, output_dir).warehouse)
    fact_table = warehouse.table(READINGS_TABLE)
    fact_table.create(starting_from=table_path(data_dir, "readings"))
    warehouse.refresh_table(READINGS_TABLE, deduplicate_readings(fact_table.read()))
    return fact_table.read()


def load_and_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reload both tables from the clean zone and return the report of the three data quality checks."""
    zones = _resolve_zones(spark, output_dir)
    _build_zone_with_readings(spark, data_dir, zones)
    _build_zone_with_stations(spark, data_dir, zones)
    return full_refresh.load_and_validate(spark, zones).report


def check_populated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the fact table is not empty."""
    return checks.check_populated(
        read_table(spark, data_dir, "readings"), READINGS_TABLE
    )


def check_key_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the covered stations have non-null ids."""
    return checks.check_key_not_null(
        get_covered_stations(read_table(spark, data_dir, "station_catalog")),
        STATION_TABLE,
    )


def merge_readings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert the update feed into the stored readings batch by batch, and return the result."""
    history = ReadingHistory(
        spark,
        output_dir or new_scratch_path(spark, "history"),
        table_path(data_dir, "readings"),
    )
    for batch in arrival_batches(
        read_table(spark, data_dir, "reading_updates"), n_batches
    ):
        history.apply(batch)
    return history.read()


def maintain_country_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Build the stored summary per country and year, and update it incrementally for each batch of the update feed."""
    root = output_dir or new_scratch_path(spark, "country-summary")
    history = ReadingHistory(spark, f"{root}/history", table_path(data_dir, "readings"))
    summary = CountrySummary(
        root, history, read_table(spark, data_dir, "station_catalog")
    )
    summary.build()
    summary.catch_up(
        arrival_batches(read_table(spark, data_dir, "reading_updates"), n_batches)
    )
    return summary.read()


def reading_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each update by its effect on the warehouse: an insert, a change, a duplicate or a stale update."""
    readings = read_table(spark, data_dir, "readings")
    updates = read_table(spark, data_dir, "reading_updates")
    return merging.classify_reading_updates(readings, updates)


def _count_files_and_rows(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        count_distinct("file").alias("n_files"), count("*").alias("n_rows")
    )


def _resolve_zones(spark: SparkSession, output_dir: str | None) -> Zones:
    return Zones.below(output_dir or new_scratch_path(spark, "zones"))


def _build_zone_with_readings(
    spark: SparkSession, data_dir: str, zones: Zones
) -> CleanZone:
    zone = zones.clean_zone(spark)
    clean_delivery(read_table(spark, data_dir, "reading_lines"), zone)
    return zone


def _build_zone_with_stations(
    spark: SparkSession, data_dir: str, zones: Zones
) -> CleanZone:
    zone = zones.clean_zone(spark)
    publish_stations(
        get_covered_stations(read_table(spark, data_dir, "station_catalog")), zone
    )
    return zone
