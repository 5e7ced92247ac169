"""Storage paths for the raw zone, the clean zone and the warehouse."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from stationlake.operators.inventory import RAW_READINGS_FOLDER, RAW_STATIONS_FOLDER
from stationlake.sources.clean_zone import CleanZone


@dataclass(frozen=True)
class Zones:
    """The storage locations of the pipeline. They are independent and may be on different storage systems."""

    raw_stations: str
    raw_readings: str
    clean_stations: str
    clean_readings: str
    warehouse: str

    @classmethod
    def of(cls, raw: str, clean: str, warehouse: str) -> "Zones":
        """Create zones with the default stations and readings subfolders under ``raw`` and ``clean``."""
        raw_folders = f"{raw}/{RAW_STATIONS_FOLDER}", f"{raw}/{RAW_READINGS_FOLDER}"
        return cls(*raw_folders, f"{clean}/stations", f"{clean}/readings", warehouse)

    @classmethod
    def below(cls, root: str) -> "Zones":
        """Create zones that all share a single ``root`` folder."""
        return cls.of(f"{root}/raw", f"{root}/clean", f"{root}/warehouse")

    @property
    def raw_catalog(self) -> str:
        """The landing folder of the full catalogue. Supplements are stored directly in ``raw_stations``."""
        return f"{self.raw_stations}/full"

    def clean_zone(self, spark: SparkSession) -> CleanZone:
        """Return the :class:`CleanZone` for the clean readings and stations paths."""
        return CleanZone(spark, self.clean_readings, self.clean_stations)
