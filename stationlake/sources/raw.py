"""Readers for the raw zone: the JSON catalogue and the stations' gzipped CSV files."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
)

from stationlake.functions.filenames import (
    GZIP_SUFFIX,
    unescape_file_name,
    percent_decode,
    scanned_file_name,
)
from stationlake.schemas import CATALOG_SCHEMA, RAW_FIELDS
from stationlake.sources.paths import path_exists, qualify_path, to_url_path
from stationlake.sources.tables import create_empty_df
from stationlake.sources.transfer import stored_names

_SCHEME_AND_AUTHORITY = r"\A\w+:(//[^/]*)?"


def scan_stations(
    spark: SparkSession, path: str, schema: str | None = CATALOG_SCHEMA
) -> DataFrame:
    """Read nested station records from the plain or gzipped multi-line JSON files at ``path``.

    The schema is inferred if ``schema`` is None. A malformed file fails the job, because in permissive mode it would
    look like a catalogue with no stations.
    """
    return spark.read.json(path, schema, multiLine=True, mode="FAILFAST")


def scan_skip_corrupt(
    spark: SparkSession,
    folder: str,
    file_format: str = "text",
    schema: str = "value string",
    **options: str,
) -> DataFrame:
    """Read all ``.gz`` files directly in ``folder`` in one scan, adding each row's ``file_name``.

    A file that is not gzip yields no rows, and a truncated file yields the rows before the truncation. Storage read
    failures are silently handled the same way, so use this only for exploration. Loads use :func:`list_folder`.
    """
    if not path_exists(spark, folder):
        return create_empty_df(spark, f"{schema}, file_name string")
    # Recursive lookup disables partition discovery. Files in subfolders are filtered out without being opened.
    reader = spark.read.options(
        ignoreCorruptFiles=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{GZIP_SUFFIX}",
    )
    df = reader.load(folder, file_format, schema, **options)
    direct_child_path = concat(
        lit(f"{to_url_path(spark, folder)}/"), "_metadata.file_name"
    )
    return df.filter(col("_metadata.file_path").endswith(direct_child_path)).withColumn(
        "file_name", scanned_file_name()
    )


def scan_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first nine fields of each line as strings ``_c0`` to ``_c8``, regardless of the file's column count."""
    schema = ", ".join(f"_c{position} string" for position in range(len(RAW_FIELDS)))
    return scan_skip_corrupt(spark, folder, "csv", schema, escape='"')


def scan_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw lines of the readings files in ``folder``.

    ``line_no`` increases monotonically within a file but does not start at 1.
    """
    lines = scan_skip_corrupt(spark, folder, lineSep="\n")
    # Gzip files are not splittable, so a single task reads each file's lines in order.
    return lines.select(
        "file_name",
        monotonically_increasing_id().alias("line_no"),
        col("value").alias("line"),
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List ``file_name`` and ``path`` for all files directly in ``folder``, including empty ones, without opening them."""
    folder = qualify_path(spark, folder)

    def iter_name_batches(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch({"name": list(names)})
            for names in batched(stored_names(folder), 10_000)
        )

    names = spark.range(0, 1, 1, 1).mapInArrow(iter_name_batches, "name string")
    path = concat(lit(f"{folder}/"), "name")
    return names.select(
        unescape_file_name(col("name")).alias("file_name"), path.alias("path")
    )


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List non-empty files whose ``path`` relative to ``root`` starts with ``prefix``, with ``file_name`` and ``length``."""
    if not path_exists(spark, root):
        return create_empty_df(spark, "path string, file_name string, length bigint")
    files = spark.read.option("recursiveFileLookup", True).load(root, "binaryFile")
    absolute_path = regexp_replace("_metadata.file_path", _SCHEME_AND_AUTHORITY, "")
    relative_path = unescape_file_name(
        percent_decode(substr(absolute_path, lit(len(to_url_path(spark, root)) + 2)))
    )
    listing = files.select(
        relative_path.alias("path"), scanned_file_name().alias("file_name"), "length"
    )
    return listing.filter(col("path").startswith(prefix))
