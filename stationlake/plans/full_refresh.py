"""Full refresh: ingest the provider's files through the raw and clean zones, then load and validate the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    current_timestamp,
    explode,
    lit,
    substring_index,
)

from stationlake.functions.filenames import base_name
from stationlake.functions.text import is_blank
from stationlake.operators.checks import check_key_not_null, check_populated
from stationlake.operators.inventory import RAW_STATIONS_FOLDER
from stationlake.operators.stations import (
    filter_covered,
    flatten_any_schema,
    select_station_ids,
    trim_station_text,
)
from stationlake.plans.cleaning import clean_delivery
from stationlake.plans.zones import Zones
from stationlake.schemas import CATALOG_SCHEMA
from stationlake.sources.clean_zone import CleanZone, write_clean_stations
from stationlake.sources.landing import build_manifest, fetch_files, fetch_missing_files
from stationlake.sources.raw import list_folder, scan_stations
from stationlake.sources.warehouse import READINGS_TABLE, STATION_TABLE, Warehouse
from stationlake.workspace import checkpoint

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Provider:
    """Source configuration: the URLs of the catalogue's JSON files, and a readings URL template containing ``{id}``.

    The catalogue is read with ``catalog_schema``, e.g. one from ``widen_schema``. If None, the schema is inferred.
    """

    catalog_urls: Sequence[str]
    readings_url: str
    catalog_schema: str | None = CATALOG_SCHEMA


@dataclass(frozen=True)
class LoadResult:
    """The ``report`` of a load's three data quality checks, and whether all of them ``passed``."""

    report: DataFrame
    passed: bool


def refresh_warehouse(
    spark: SparkSession, provider: Provider, zones: Zones
) -> LoadResult:
    """Run the full pipeline. Every step replaces its output atomically, so a rerun recovers from any interruption."""
    land_full_catalog(spark, provider.catalog_urls, zones)
    build_clean_zone(spark, provider.readings_url, zones, provider.catalog_schema)
    return load_and_validate(spark, zones)


def land_full_catalog(spark: SparkSession, urls: Sequence[str], zones: Zones) -> None:
    """Download the catalogue files not yet landed. Raise if any download fails, as its stations would be lost."""
    manifest = spark.range(1).select(explode(lit(list(urls))).alias("url"))
    manifest = manifest.withColumn(
        "file_name", base_name(substring_index("url", "?", 1))
    )
    if (
        failure := fetch_missing_files(manifest, zones.raw_catalog)
        .filter(col("status") == "failed")
        .first()
    ):
        raise OSError(
            f"The catalogue file {failure.file_name} could not be fetched: {failure.error}"
        )


def land_catalog_supplements(documents: DataFrame, zones: Zones) -> DataFrame:
    """Land each catalogue file's ``body`` without validating it, skip existing names, and return a status report."""
    manifest = documents.select(
        "file_name", col("body").cast("binary").alias("content")
    )
    report = fetch_missing_files(manifest, zones.raw_stations)
    object_key = concat(lit(f"{RAW_STATIONS_FOLDER}/"), "file_name").alias("object_key")
    return report.select("file_name", object_key, "status", "n_bytes", "sha256")


def build_clean_zone(
    spark: SparkSession,
    readings_url: str,
    zones: Zones,
    catalog_schema: str | None = CATALOG_SCHEMA,
) -> CleanZone:
    """Fetch the file of each covered station in the landed catalogue, then clean the readings and the catalogue.

    Every landed file is cleaned, even if the catalogue no longer covers its station. The outcome for each file
    is recorded in the warehouse's :func:`file_ledger`.
    """
    zone = zones.clean_zone(spark)
    ledger = Warehouse(spark, zones.warehouse).file_ledger()
    stations = read_covered_stations(spark, zones.raw_catalog, catalog_schema)
    downloads = fetch_station_files(stations, readings_url, zones)
    publish_load(list_folder(spark, zones.raw_readings), stations, zone)
    metrics = Observation()
    n_failed = count_if(col("download") == "failed")
    n_faulty = count_if(~col("verdict").isin("accepted", "absent"))
    ledger_entries = file_ledger(downloads, zone.raw_files())
    ledger.replace(
        ledger_entries.observe(
            metrics, n_failed.alias("failed"), n_faulty.alias("faulty")
        )
    )
    log.info(
        "The ledger in %s names every file. Failed downloads and faulty files: %s",
        ledger.folder.root,
        metrics.get,
    )
    return zone


def publish_load(delivery: DataFrame, stations: DataFrame, zone: CleanZone) -> None:
    """Clean a full delivery and the flattened ``stations`` into the zone. Publish the manifest only after both succeed."""
    clean_delivery(delivery, zone)
    publish_stations(stations, zone)
    zone.publish_manifest()


def file_ledger(downloads: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return one audit row for each file that was requested or exists in the raw folder.

    ``download`` is ``fetched``, ``failed`` with an ``error``, or ``not_requested``. ``verdict`` is the validation
    result, or ``absent``. ``n_rows`` is the number of readings parsed from the file.
    """
    return downloads.join(verdicts, "file_name", "full").select(
        "file_name",
        coalesce("status", lit("not_requested")).alias("download"),
        coalesce("verdict", lit("absent")).alias("verdict"),
        coalesce("n_rows", lit(0)).alias("n_rows"),
        "error",
    )


def read_covered_stations(
    spark: SparkSession, catalog_path: str, schema: str | None = CATALOG_SCHEMA
) -> DataFrame:
    """Eagerly read the covered stations from a JSON catalogue, so malformed input fails before any output changes."""
    stations = checkpoint(
        filter_covered(flatten_any_schema(scan_stations(spark, catalog_path, schema)))
    )
    if (
        stations.isEmpty()
        and spark.read.text(catalog_path).filter(~is_blank(col("value"))).isEmpty()
    ):
        raise ValueError(f"The catalogue at {catalog_path} holds no JSON at all.")
    return stations


def fetch_station_files(
    stations: DataFrame, readings_url: str, zones: Zones
) -> DataFrame:
    """Download the readings file of each flattened station to the raw zone, and return the status of each download."""
    return fetch_files(
        build_manifest(select_station_ids(stations), readings_url), zones.raw_readings
    )


def publish_stations(stations: DataFrame, zone: CleanZone) -> None:
    """Overwrite the clean zone's stations with the flattened ``stations``, trimming their text columns."""
    zone.station_parts.replace(
        partial(write_clean_stations, trim_station_text(stations))
    )


def load_and_validate(spark: SparkSession, zones: Zones) -> LoadResult:
    """Reload the readings and then the stations from the clean zone, validate both tables and log the outcome."""
    zone = zones.clean_zone(spark)
    warehouse = Warehouse(spark, zones.warehouse)
    clean_tables = {READINGS_TABLE: zone.readings(), STATION_TABLE: zone.stations()}
    warehouse.create_tables()
    with warehouse.loading():
        for name, df in clean_tables.items():
            warehouse.refresh_table(name, df)
        return _validate(warehouse)


def _validate(warehouse: Warehouse) -> LoadResult:
    stations = warehouse.table(STATION_TABLE).read()
    readings = warehouse.table(READINGS_TABLE).read()
    report = checkpoint(
        check_populated(stations, STATION_TABLE)
        .union(check_key_not_null(stations, STATION_TABLE))
        .union(check_populated(readings, READINGS_TABLE))
        .coalesce(1)
    )
    failures = report.filter(~col("passed")).collect()
    for failure in failures:
        log.error(
            "Check %s failed on %s: observed %d.",
            failure.check_name,
            failure.table_name,
            failure.observed,
        )
    status = lit("failed" if failures else "succeeded")
    warehouse.load_log().append(
        report.withColumns({"finished_at": current_timestamp(), "status": status})
    )
    return LoadResult(report, passed=not failures)
