"""Flatten the provider's nested catalogue records into station rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, try_variant_get
from pyspark.sql.types import DataType, MapType, StructType, VariantType

from stationlake.functions.geo import has_valid_coordinates
from stationlake.functions.text import strip_to_null
from stationlake.operators.skew import latest_per_key
from stationlake.schemas import STATION_FIELDS, STATION_TEXT_COLUMNS


def flatten_stations(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``extra_columns`` and the ten flattened station columns. Fields of a null parent struct are null."""
    return catalog.select(
        *extra_columns, *(col(path).alias(name) for name, path, _ in STATION_FIELDS)
    )


def flatten_any_schema(catalog: DataFrame) -> DataFrame:
    """Flatten records of any schema to the columns of :func:`flatten_stations`, cast to the standard types.

    A fractional elevation is rounded to whole metres. Fields that are missing or cannot be cast become null.
    """

    def cast_field(value: Column, dtype: str) -> Column:
        if dtype != "bigint":
            return value.try_cast(dtype)
        return F.round(value.try_cast("decimal(38,9)")).try_cast(dtype)

    record = struct("*")
    fields = (
        (name, _get_nested_field(record, catalog.schema, path.split(".")), dtype)
        for name, path, dtype in STATION_FIELDS
    )
    return catalog.select(
        *(cast_field(value, dtype).alias(name) for name, value, dtype in fields)
    )


def _get_nested_field(value: Column, dtype: DataType, path: list[str]) -> Column:
    if not path:
        return value
    if isinstance(dtype, VariantType):
        return try_variant_get(value, ".".join(["$", *path]), "string")
    if isinstance(dtype, MapType):
        return _get_nested_field(value[path[0]], dtype.valueType, path[1:])
    if isinstance(dtype, StructType) and path[0] in dtype.names:
        return _get_nested_field(value[path[0]], dtype[path[0]].dataType, path[1:])
    return lit(None)


def is_covered() -> Column:
    """Return whether a station's daily coverage has a non-null start and end. The values are not validated."""
    return col("start").isNotNull() & col("end").isNotNull()


def filter_covered(stations: DataFrame) -> DataFrame:
    """Keep the flattened stations with a known daily coverage period. Only these are loaded into the warehouse."""
    return stations.filter(is_covered())


def get_covered_stations(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the flattened catalogue records with a known coverage period, including null and duplicate ids."""
    return filter_covered(flatten_stations(catalog, *extra_columns))


def select_station_ids(stations: DataFrame) -> DataFrame:
    """Select the station ids to fetch files for, without removing nulls or duplicates."""
    return stations.select("id")


def trim_station_text(stations: DataFrame) -> DataFrame:
    """Trim whitespace from the station text columns and convert empty strings to null."""
    return stations.withColumns(
        {name: strip_to_null(col(name)) for name in STATION_TEXT_COLUMNS}
    )


def station_dimension(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return ``station_id`` and ``columns`` from the latest covered record per id, so joins never duplicate readings."""
    records = get_covered_stations(catalog, "record_no").filter(col("id").isNotNull())
    records = records.select(col("id").alias("station_id"), "record_no", *columns)
    return latest_per_key(records, ["station_id"], ["record_no"]).drop("record_no")


def located_stations(catalog: DataFrame, *columns: str) -> DataFrame:
    """Return the station dimension rows with valid coordinates, including latitude, longitude and ``columns``."""
    return station_dimension(catalog, "latitude", "longitude", *columns).filter(
        has_valid_coordinates()
    )
