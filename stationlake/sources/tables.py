"""Schemas and readers for the input tables, each a ``<table>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from stationlake import schemas

TABLE_SCHEMAS = {
    "station_catalog": f"record_no bigint, {schemas.CATALOG_SCHEMA}",
    "catalog_documents": "file_name string, published_at timestamp, body string",
    "source_files": "file_name string, modified_at timestamp, content binary",
    "stored_files": "object_key string, modified_at timestamp, content binary",
    "reading_lines": "file_name string, line_no bigint, line string",
    "readings": schemas.FACT_READINGS_SCHEMA,
    "reading_updates": schemas.READING_UPDATES_SCHEMA,
    "places": "place_id bigint, place_name string, latitude double, longitude double, elevation bigint",
    "terrain_points": "point_id bigint, latitude double, longitude double, elevation bigint",
}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so joins with it are optimised away."""
    return spark.createDataFrame([], schema).limit(0)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read the table ``name`` as a stream that processes each file once."""
    # The file stream source rejects a path to a single file, but accepts a glob that matches a file or a folder.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(pattern)
    )
