"""Land the provider's files in a raw folder, in parallel on the executors.

A manifest has one row per ``file_name``, with either the ``url`` to fetch or the ``content`` itself.
"""

import logging
import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.functions.filenames import percent_encode, escape_file_name
from stationlake.sources.mounted import MOUNTED_SCHEME
from stationlake.sources.paths import qualify_path
from stationlake.sources.transfer import (
    DownloadError,
    get_size_and_checksum,
    download,
    draft_folder,
    file_exists,
    move,
    store,
)
from stationlake.workspace import checkpoint, repartition_across_cores

log = logging.getLogger(__name__)

ID_PLACEHOLDER = "{id}"
TRANSFERS_PER_TASK = 4
FILES_PER_STEP = 64
PENDING_FOLDER = "_pending"


def build_manifest(ids: DataFrame, url_template: str) -> DataFrame:
    """Build a ``url`` and ``file_name`` for each distinct non-null ``id`` from a template like ``.../{id}.csv.gz``."""
    name_template = url_template.partition("?")[0].rpartition("/")[2]
    if ID_PLACEHOLDER not in name_template:
        raise ValueError(
            f"The last part of the URL template's path must contain {ID_PLACEHOLDER}."
        )
    station_id = col("id")
    placeholder = lit(ID_PLACEHOLDER)
    return (
        ids.select("id")
        .dropna()
        .distinct()
        .withColumn(
            "url", replace(lit(url_template), placeholder, percent_encode(station_id))
        )
        .withColumn("file_name", replace(lit(name_template), placeholder, station_id))
    )


def fetch_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Store each file unchanged in ``folder``, overwriting any existing copy, and return a per-file report.

    ``status`` is ``fetched``, or ``failed`` with an ``error``. A failure keeps the existing copy and does not affect
    other files. ``had_copy`` indicates whether a copy already existed; ``n_bytes`` and ``sha256`` describe the file
    stored after the attempt.
    """
    return _land_files(manifest, folder, partial(_transfer, status="fetched"))


def fetch_missing_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Like :func:`fetch_files`, but leave existing files untouched (``skipped``) and report new ones as ``landed``."""

    def land_if_missing(file: dict) -> dict:
        return (
            {"status": "skipped", **get_size_and_checksum(file["target"])}
            if file["had_copy"]
            else _transfer(file, "landed")
        )

    return _land_files(manifest, folder, land_if_missing)


def download_changed(listing: DataFrame, folder: str) -> DataFrame:
    """Download the listed files that are new or differ from those in ``folder``, and return ``file_name`` and ``path``.

    Files are staged in a new hidden subfolder, so they still count as changed until :func:`commit_downloads` runs.
    ``listing`` has ``file_name``, ``url`` and the provider's nullable ``sha256``, which is used to skip downloading
    unchanged files. A failed download has an ``error`` instead of a path.
    """
    action = partial(
        _download_if_changed, subfolder=f"{PENDING_FOLDER}/{uuid.uuid4().hex}"
    )
    downloads = _for_each_file(
        _with_target_path(listing, folder), action, "path string, error string"
    )
    return checkpoint(
        downloads.select("file_name", "path", "error").dropna(
            "all", subset=["path", "error"]
        )
    )


def commit_downloads(downloads: DataFrame, folder: str) -> None:
    """Move the files staged by :func:`download_changed` to their final paths in ``folder``."""

    def commit_file(file: dict) -> dict:
        move(file["path"], file["target"])
        return {"is_moved": True}

    _for_each_file(
        _with_target_path(downloads.dropna(subset="path"), folder),
        commit_file,
        "is_moved boolean",
    ).count()


def _land_files(
    manifest: DataFrame, folder: str, action: Callable[[dict], dict]
) -> DataFrame:
    """Apply ``action`` to each file in the manifest and return a per-file report.

    ``had_copy`` is checkpointed first so that a retried task does not mistake its own output for a pre-existing file.
    """
    files = _with_target_path(manifest, folder)
    files = checkpoint(
        _for_each_file(
            files, _check_target_exists, "had_copy boolean", opens=["target"]
        )
    )
    result_schema = "status string, n_bytes bigint, sha256 string, error string"
    report = _for_each_file(
        files,
        action,
        result_schema,
        drafts_in=qualify_path(manifest.sparkSession, folder),
    )
    return checkpoint(report.drop("url", "content", "target"))


def _check_target_exists(file: dict) -> dict:
    return {"had_copy": file_exists(file["target"])}


def _transfer(file: dict, status: str) -> dict:
    write = partial(store, file["target"], drafts=file["drafts"])
    try:
        return {
            "status": status,
            **(
                download(file["url"], write)
                if "url" in file
                else write([file["content"]])
            ),
        }
    except DownloadError as error:
        return {
            "status": "failed",
            "error": str(error),
            **get_size_and_checksum(file["target"]),
        }


def _download_if_changed(file: dict, subfolder: str) -> dict:
    stored_sha256 = get_size_and_checksum(file["target"])["sha256"]
    if stored_sha256 and stored_sha256 == file["sha256"]:
        return {}
    staging_path = f"/{subfolder}/".join(posixpath.split(file["target"]))
    try:
        result = download(
            file["url"], partial(store, staging_path, unless_sha256=stored_sha256)
        )
    except DownloadError as error:
        return {"error": str(error)}
    return {} if result["sha256"] == stored_sha256 else {"path": staging_path}


def _with_target_path(manifest: DataFrame, folder: str) -> DataFrame:
    spark = manifest.sparkSession
    folder = qualify_path(spark, folder)
    if folder.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        log.warning(
            "Executors write to %s themselves, so it must be one folder that all of them have mounted.",
            folder,
        )
    target = concat(lit(f"{folder}/"), escape_file_name(col("file_name")))
    return repartition_across_cores(manifest, "file_name").withColumn("target", target)


def _for_each_file(
    files: DataFrame,
    action: Callable[[dict], dict],
    result_schema: str,
    drafts_in: str | None = None,
    opens: Sequence[str] = ("url", "target"),
) -> DataFrame:
    """Apply ``action`` to each row of ``files`` and append its results as the columns in ``result_schema``.

    ``opens`` names the columns holding the paths or URLs that the action accesses. Remote files are I/O-bound, so each
    task processes a few concurrently. Mounted files are processed sequentially, because their calls are so short that
    GIL contention would cost more than the I/O.

    If ``drafts_in`` is set, the action receives a task-private staging subfolder of it under the ``drafts`` key.
    """
    schema = StructType([*files.schema, *StructType.fromDDL(result_schema)])
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            staging_context = draft_folder(drafts_in) if drafts_in else nullcontext()
            with staging_context as staging_dir, ThreadPoolExecutor(
                TRANSFERS_PER_TASK
            ) as pool:
                for start in range(0, len(batch), FILES_PER_STEP):
                    chunk = batch.slice(start, FILES_PER_STEP).to_pylist()
                    map_fn = (
                        pool.map
                        if any(
                            _is_remote(file.get(column))
                            for file in chunk
                            for column in opens
                        )
                        else map
                    )
                    results = map_fn(
                        lambda file, staging_dir=staging_dir: file
                        | action(file | {"drafts": staging_dir}),
                        chunk,
                    )
                    yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return files.mapInArrow(process_batches, schema)


def _is_remote(location: str | None) -> bool:
    return location is not None and not location.startswith((MOUNTED_SCHEME, "/"))
