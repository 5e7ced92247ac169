"""Object store inventory, computed from rows of ``object_key``, ``modified_at`` and ``content``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, sha2, when

from stationlake.functions.filenames import (
    base_name,
    is_directly_in,
    is_gzip_name,
    extract_station_id,
)
from stationlake.operators.cleaning import filter_gzip_files

RAW_READINGS_FOLDER = "raw_readings_data"
RAW_STATIONS_FOLDER = "raw_station_data"


def filter_files_in_folder(objects: DataFrame, folder: str) -> DataFrame:
    """Return the ``file_name`` and ``content`` of the objects in ``folder``, excluding subfolders."""
    key = col("object_key")
    folder_objects = objects.filter(
        key.startswith(f"{folder}/") & is_directly_in(key, folder)
    )
    return folder_objects.select(base_name(key).alias("file_name"), "content")


def list_raw_files(objects: DataFrame, prefix: str = RAW_READINGS_FOLDER) -> DataFrame:
    """List the objects whose key starts with ``prefix`` and flag those the cleaning step will read.

    A prefix also matches subfolders and sibling folders, but only ``.gz`` files in the folder itself are cleaned.
    """
    key = col("object_key")
    file_name = base_name(key)
    return objects.filter(key.startswith(prefix)).select(
        "object_key",
        file_name.alias("file_name"),
        length("content").cast("bigint").alias("n_bytes"),
        "modified_at",
        is_gzip_name(file_name).alias("is_gz"),
        when(is_gzip_name(file_name), extract_station_id(file_name)).alias(
            "station_id"
        ),
        (is_gzip_name(file_name) & is_directly_in(key, prefix)).alias("to_clean"),
    )


def detect_source_file_changes(
    source_files: DataFrame, objects: DataFrame, folder: str = RAW_READINGS_FOLDER
) -> DataFrame:
    """Compare source and stored readings files, labelling each ``new``, ``gone``, ``same`` or ``changed``.

    Contents are compared by SHA-256, so only the digests are shuffled.
    """

    def compute_digests(files: DataFrame, side: str) -> DataFrame:
        return filter_gzip_files(files).select(
            "file_name",
            length("content").cast("bigint").alias(f"{side}_bytes"),
            sha2("content", 256).alias(f"{side}_digest"),
        )

    status = (
        when(col("stored_digest").isNull(), "new")
        .when(col("source_digest").isNull(), "gone")
        .when(col("source_digest") == col("stored_digest"), "same")
        .otherwise("changed")
    )
    joined = compute_digests(source_files, "source").join(
        compute_digests(filter_files_in_folder(objects, folder), "stored"),
        "file_name",
        "full",
    )
    return joined.select(
        "file_name", status.alias("status"), "source_bytes", "stored_bytes"
    )
