"""Clean zone I/O: typed readings and flattened stations as CSV with headers, for the warehouse or any other loader."""

import json
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    input_file_name,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sha2,
    spark_partition_id,
    struct,
    to_csv,
    when,
)

from stationlake.schemas import (
    CLEAN_READINGS_SCHEMA,
    CLEAN_STATIONS_SCHEMA,
    READING_COLUMNS,
    STATION_COLUMNS,
)
from stationlake.sources.mounted import (
    MOUNTED_SCHEME,
    list_files_recursive,
    is_mounted_folder,
    read_csv_files,
    write_atomic_with_folder,
)
from stationlake.sources.paths import path_exists, qualify_path
from stationlake.sources.tables import create_empty_df
from stationlake.sources.transfer import (
    draft_folder,
    file_exists,
    move,
    store,
    stored_names,
)
from stationlake.sources.versions import VersionedFolder
from stationlake.sources.warehouse import READINGS_TABLE, STATION_TABLE
from stationlake.workspace import (
    repartition_by_input_size,
    rebind_to_session,
    clone_session,
    get_shuffle_partitions,
)

MAX_FILES_PER_FOLDER = 16
STATION_FOLDER = "station.csv"
MANIFEST = "manifest.jsonl"

# Spark may escape each byte of an ID as three, and the partition folder name must fit in 255 bytes.
MAX_FOLDER_ID_BYTES = 80

# Subfolders of each clean readings part: the station partitions, and validation results for all and skipped raw files.
READINGS_FOLDER = "by_station"
ALL_FILES = "raw_files"
SKIPPED_FILES = "skipped_files"
FILE_VERDICTS_SCHEMA = (
    "file_name string, width int, accepted boolean, verdict string, n_rows bigint"
)

# Match Spark's partition folder naming: the escaped characters and the placeholder for an empty or null ID.
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_CONF = {"spark.sql.files.openCostInBytes": "128k"}
_BASE_CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READINGS_CSV_OPTIONS = {**_BASE_CSV_OPTIONS, "escape": '"'}
STATIONS_CSV_OPTIONS = {
    **_BASE_CSV_OPTIONS,
    "escape": "\\",
    "lineSep": "\n",
    "multiLine": True,
}


def write_clean_readings(
    readings: DataFrame,
    folder: str,
    max_files: int = MAX_FILES_PER_FOLDER,
    share: Column | None = None,
) -> None:
    """Write standard CSV to a new ``folder``, partitioned as ``station=<id>`` with at most ``max_files`` per station.

    ``share`` is a salt that defaults to the input partition ID: a station's rows with the same value go to one file.
    A small station therefore gets a single file, while a large one is written by several tasks. Very long IDs are
    hashed in the folder name.
    """
    station_id = col("station_id")
    partition_value = when(
        octet_length(station_id) > MAX_FOLDER_ID_BYTES, sha2(station_id, 384)
    ).otherwise(station_id)
    share = pmod(spark_partition_id() if share is None else share, max_files)
    salted_df = repartition_by_input_size(
        readings.select(*READING_COLUMNS, share.alias("share")), "station_id", "share"
    )
    target = qualify_path(readings.sparkSession, folder)
    if target.startswith(MOUNTED_SCHEME) and not path_exists(
        readings.sparkSession, target
    ):
        _write_to_mounted_folder(
            salted_df.withColumn("station", partition_value), target
        )
    else:
        # Spark's writer handles commits on all other storage and raises an error if the folder exists.
        writer = salted_df.select(
            *READING_COLUMNS, partition_value.alias("station")
        ).write.options(**READINGS_CSV_OPTIONS, maxRecordsPerFile=0)
        writer.partitionBy("station").csv(folder)


def _write_to_mounted_folder(df: DataFrame, folder: str) -> None:
    """Emulate ``partitionBy("station").csv(folder)``. Spark sorts and formats rows, and each task writes its own files.

    On a mounted file system, Hadoop without its native library spawns a process to set permissions on every folder,
    file and checksum, and its committer moves partitions one at a time. This function instead commits all partitions
    with a single rename of a hidden staging folder.
    """
    staging_dir = f"{posixpath.dirname(folder)}/.{uuid.uuid4().hex}.draft"
    header = f"{','.join(READING_COLUMNS)}\n".encode()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A retried task reuses the same file names, so it overwrites the previous attempt's output.
        file_name = f"part-{TaskContext.get().partitionId():05d}.csv"
        with draft_folder(staging_dir) as task_staging_dir:
            for station, chunks in groupby(
                _iter_station_chunks(batches), itemgetter(0)
            ):
                escaped_station = _PARTITION_ESCAPE_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}", station
                )
                write_atomic_with_folder(
                    f"{staging_dir}/station={escaped_station}/{file_name}",
                    chain([header], map(itemgetter(1), chunks)),
                    task_staging_dir,
                )
        yield from ()

    normalised_df = df.withColumn(
        "station",
        when(col("station") != "", col("station")).otherwise(_NULL_PARTITION_VALUE),
    )
    line = to_csv(struct(*READING_COLUMNS), READINGS_CSV_OPTIONS | {"header": False})
    lines = normalised_df.sortWithinPartitions("station").select(
        "station", line.cast("binary").alias("line")
    )
    lines.mapInArrow(write_files, "nothing int").collect()
    store(f"{staging_dir}/_SUCCESS", [])
    move(staging_dir, folder)


def _iter_station_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield the station and concatenated lines for each run of consecutive rows with the same ``station`` in a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["station"])
        lines = batch["line"].to_numpy(zero_copy_only=False)
        ends = runs.run_ends.to_pylist()
        for station, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield station, b"\n".join(lines[start:end]) + b"\n"


def write_clean_stations(
    stations: DataFrame, folder: str, max_files: int = MAX_FILES_PER_FOLDER
) -> None:
    """Write at most ``max_files`` backslash-escaped CSV files to a new ``station.csv`` subfolder."""
    output_df = stations.select(*STATION_COLUMNS).coalesce(max_files)
    output_df.write.options(**STATIONS_CSV_OPTIONS, maxRecordsPerFile=0).csv(
        f"{folder}/{STATION_FOLDER}"
    )


def scan_clean_readings(
    spark: SparkSession, *folders: str, with_file: bool = False
) -> DataFrame:
    """Read all files under ``folders`` into one DataFrame, matching columns by position and skipping headers.

    A malformed row fails the job. ``with_file`` adds each row's source path as a ``file`` column.
    """
    if not folders:
        return create_empty_df(
            spark,
            (
                f"{CLEAN_READINGS_SCHEMA}, file string"
                if with_file
                else CLEAN_READINGS_SCHEMA
            ),
        )
    if all(is_mounted_folder(spark, folder) for folder in folders):
        return read_csv_files(
            list_files_recursive(spark, folders), CLEAN_READINGS_SCHEMA, with_file
        )
    # By default Spark lists each station folder in a separate task, which takes longer to schedule than to run.
    listing_conf = {
        _LISTING_PARALLELISM_KEY: str(spark.sparkContext.defaultParallelism)
    }
    # The default open cost of 4 MB per file would also create a task for every few stations.
    session = clone_session(spark, listing_conf | _OPEN_COST_CONF)
    reader = session.read.options(
        **READINGS_CSV_OPTIONS, recursiveFileLookup=True, mode="FAILFAST"
    )
    readings = rebind_to_session(
        spark, reader.csv(list(folders), CLEAN_READINGS_SCHEMA)
    )
    if with_file:
        readings = readings.withColumn("file", input_file_name())
    # Clean readings never have a null station ID, but the CSV reader parses an empty ID as null.
    return readings.fillna("", "station_id")


def scan_clean_stations(spark: SparkSession, *folders: str) -> DataFrame:
    """Read the stations written to ``folders`` by :func:`write_clean_stations`.

    Columns are matched by position. A malformed row fails the job.
    """
    paths = [f"{folder}/{STATION_FOLDER}" for folder in folders]
    return spark.read.options(**STATIONS_CSV_OPTIONS, mode="FAILFAST").csv(
        paths, CLEAN_STATIONS_SCHEMA
    )


def summarise_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    """Count files and rows per table and station, using only the files listed in ``manifest``.

    Unless the zone is on a mounted file system, the paths are collected to the driver, as in Spark's own file scans.
    """
    entries = _read_manifest(spark, manifest)
    table = col("table_name")
    reading_files = entries.filter(table == READINGS_TABLE)
    station_paths = _collect_glob_escaped_paths(entries.filter(table == STATION_TABLE))
    if reading_files.filter(~col("path").startswith(MOUNTED_SCHEME)).isEmpty():
        readings = read_csv_files(
            reading_files.repartition(get_shuffle_partitions(spark), "path"),
            CLEAN_READINGS_SCHEMA,
            with_file=True,
        )
    else:
        readings = scan_clean_readings(
            spark, *_collect_glob_escaped_paths(reading_files), with_file=True
        )
    stations = spark.read.options(**STATIONS_CSV_OPTIONS, mode="FAILFAST").csv(
        station_paths, CLEAN_STATIONS_SCHEMA
    )
    n_files = count_distinct("file").cast("int")
    readings_summary = readings.groupBy(lit(READINGS_TABLE), "station_id").agg(
        n_files, count("*")
    )
    stations_summary = stations.select(
        lit(STATION_TABLE), lit(None), lit(len(station_paths)), count("*")
    )
    return readings_summary.union(stations_summary).toDF(
        "table_name", "station_id", "n_files", "n_rows"
    )


class CleanZone:
    """Access to the clean readings under ``root`` and the clean stations, each as of its last completed cleaning run."""

    def __init__(
        self, spark: SparkSession, root: str, stations_root: str | None = None
    ):
        self.spark = spark
        self.reading_parts = VersionedFolder(spark, root)
        self.station_parts = VersionedFolder(spark, stations_root or f"{root}/stations")
        self.manifest = f"{self.reading_parts.root}/{MANIFEST}"

    def publish_manifest(self) -> None:
        """Write ``manifest`` as JSON Lines with the ``table_name`` and full ``path`` of each current CSV file.

        The manifest is replaced atomically and loads never modify each other's files, so an external loader that
        uses it always reads one complete load.
        """
        folders = [
            (READINGS_TABLE, f"{part}/{READINGS_FOLDER}")
            for part in _require_published_paths(self.reading_parts)
        ]
        folders += [
            (STATION_TABLE, f"{part}/{STATION_FOLDER}")
            for part in _require_published_paths(self.station_parts)
        ]
        entries = (
            {"table_name": table, "path": path}
            for table, folder in folders
            for path in self._paths_below(folder, is_large=table == READINGS_TABLE)
            if path.endswith(".csv")
        )
        store(self.manifest, (f"{json.dumps(entry)}\n".encode() for entry in entries))

    def unused_parts(self) -> list[str]:
        """List superseded and abandoned parts, excluding any the manifest still references after an interrupted run."""
        parts = {*self.reading_parts.unused_parts(), *self.station_parts.unused_parts()}
        if file_exists(self.manifest):
            part_path = regexp_extract(
                "path",
                rf"(?s)(.*)/(?:{READINGS_FOLDER}/[^/]+|{STATION_FOLDER})/[^/]+\z",
                1,
            )
            referenced_parts = (
                _read_manifest(self.spark, self.manifest).select(part_path).distinct()
            )
            parts -= {path for (path,) in referenced_parts.collect()}
        return sorted(parts)

    def readings(self) -> DataFrame:
        """Return the clean readings for all stations."""
        folders = (
            f"{part}/{READINGS_FOLDER}"
            for part in _require_published_paths(self.reading_parts)
        )
        return scan_clean_readings(self.spark, *folders)

    def stations(self) -> DataFrame:
        """Return the clean stations."""
        return scan_clean_stations(
            self.spark, *_require_published_paths(self.station_parts)
        )

    def raw_files(self) -> DataFrame:
        """Return the validation result for every raw file whose station has been fully processed."""
        return self._verdicts(ALL_FILES)

    def skipped_files(self) -> DataFrame:
        """Return the raw files that produced no rows, with their ``width`` and ``verdict``."""
        return self._verdicts(SKIPPED_FILES).drop("accepted", "n_rows")

    def _paths_below(self, folder: str, is_large: bool) -> Iterator[str]:
        """List the file paths under ``folder`` recursively.

        A mounted file system needs one listing call per station folder, so large listings run on the executors and
        stream to the driver one partition at a time.
        """
        if is_large and is_mounted_folder(self.spark, folder):
            return (
                path
                for (path,) in list_files_recursive(
                    self.spark, [folder]
                ).toLocalIterator(prefetchPartitions=True)
            )
        return (f"{folder}/{name}" for name in stored_names(folder, recursive=True))

    def _verdicts(self, name: str) -> DataFrame:
        parts = self.reading_parts.current().parts
        return self.spark.read.schema(FILE_VERDICTS_SCHEMA).parquet(
            *(f"{part}/{name}" for part in parts)
        )


def _read_manifest(spark: SparkSession, manifest: str) -> DataFrame:
    return spark.read.json(manifest, "table_name string, path string", mode="FAILFAST")


def _collect_glob_escaped_paths(files: DataFrame) -> list[str]:
    return [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", path)
        for (path,) in files.select("path").collect()
    ]


def _require_published_paths(folder: VersionedFolder) -> Sequence[str]:
    """Return the current version's part paths, or raise ``FileNotFoundError`` if nothing has been published.

    A mistyped path must not be treated as an empty zone, because loading it would empty the warehouse.
    """
    version = folder.current()
    if version.number == 0:
        raise FileNotFoundError(f"No cleaning run has finished in {folder.root}.")
    return version.parts
