"""Column names and types of the raw files, the clean zone and the warehouse."""

MEASURES = ("tavg", "tmin", "tmax", "prcp", "wspd", "pres", "tsun")
RAW_FIELDS = ("year", "month", *MEASURES)
INTEGER_FIELDS = ("year", "month", "tsun")
READING_COLUMNS = (*RAW_FIELDS, "station_id")
READING_KEY = ("station_id", "year", "month")
STORAGE_SORT_ORDER = ("year", "station_id", "month")

# Columns that order the versions of a station-month. The highest values identify the latest version.
VERSION_ORDER = ("issued_at", "update_id")

MEASURE_TYPE = "decimal(18,4)"
MAX_TEXT_LENGTH = 256

# (column name, field path in the catalogue record, data type) for each station column.
STATION_FIELDS = (
    ("id", "id", "string"),
    ("english_name", "name.en", "string"),
    ("country", "country", "string"),
    ("region", "region", "string"),
    ("latitude", "location.latitude", "double"),
    ("longitude", "location.longitude", "double"),
    ("elevation", "location.elevation", "bigint"),
    ("timezone", "timezone", "string"),
    ("start", "inventory.daily.start", "string"),
    ("end", "inventory.daily.end", "string"),
)
STATION_COLUMNS = tuple(name for name, _, _ in STATION_FIELDS)
STATION_TEXT_COLUMNS = tuple(
    name for name, _, data_type in STATION_FIELDS if data_type == "string"
)

# The provider's full catalogue schema, followed by the subset that the jobs read.
FULL_CATALOG_SCHEMA = """
    id string,
    name map<string, string>,
    country string,
    region string,
    identifiers struct<national string, registry string>,
    location struct<latitude double, longitude double, elevation bigint>,
    timezone string,
    inventory struct<daily struct<start string, `end` string>, monthly struct<start string, `end` string>>
"""
CATALOG_SCHEMA = """
    id string,
    name map<string, string>,
    country string,
    region string,
    location struct<latitude double, longitude double, elevation bigint>,
    timezone string,
    inventory struct<daily struct<start string, `end` string>>
"""


def _build_fields_ddl(names: tuple[str, ...], measure_type: str) -> str:
    return ", ".join(
        f"{name} {'int' if name in INTEGER_FIELDS else measure_type}" for name in names
    )


KEY_SCHEMA = "station_id string, year int, month int"
MEASURES_SCHEMA = _build_fields_ddl(MEASURES, MEASURE_TYPE)

CLEAN_READINGS_SCHEMA = f"{_build_fields_ddl(RAW_FIELDS, 'float')}, station_id string"
CLEAN_STATIONS_SCHEMA = ", ".join(
    f"`{name}` {data_type}" for name, _, data_type in STATION_FIELDS
)

FACT_READINGS_SCHEMA = (
    f"{_build_fields_ddl(RAW_FIELDS, MEASURE_TYPE)}, station_id string"
)
READING_UPDATES_SCHEMA = f"update_id bigint, issued_at timestamp, received_at timestamp, {KEY_SCHEMA}, {MEASURES_SCHEMA}"
