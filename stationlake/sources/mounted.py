"""Write, list and read large numbers of small CSV files on a file system mounted on every executor.

Spark's reader holds every file's status on the driver and creates a parser per file. With one folder per station, that
overhead exceeds the cost of reading the data. This module keeps paths in a DataFrame instead, and each task parses many
files per Arrow call.
"""

import errno
import os
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain, islice, repeat

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.sources.paths import qualify_path

MOUNTED_SCHEME = "file:"
ENTRIES_PER_TASK = 4096
ROWS_PER_BATCH = 10_000


def is_mounted_folder(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` exists on a mounted file system and is not a streaming sink.

    Streaming sinks are excluded because their metadata log determines which files to read.
    """
    path = qualify_path(spark, folder)
    local_path = path.removeprefix(MOUNTED_SCHEME)
    return (
        path.startswith(MOUNTED_SCHEME)
        and os.path.isdir(local_path)
        and not os.path.exists(f"{local_path}/_spark_metadata")
    )


def write_atomic_with_folder(path: str, chunks: Iterable[bytes], drafts: str) -> None:
    """Atomically write ``chunks`` to ``path``, optimised for a parent folder that does not exist yet.

    The file system serialises folder creation under a shared parent, regardless of task count. The folder is therefore
    created and populated in ``drafts``, the task's own staging folder, then renamed into place. If another task has
    already created it, only the file is moved.
    """
    path = path.removeprefix(MOUNTED_SCHEME)
    staging_dir = f"{drafts.removeprefix(MOUNTED_SCHEME)}/folder"
    folder, name = os.path.split(path)
    os.makedirs(staging_dir, exist_ok=True)
    with open(f"{staging_dir}/{name}", "wb") as file:
        file.writelines(chunks)
    try:
        os.rename(staging_dir, folder)
    except OSError as error:
        if error.errno not in (errno.ENOTEMPTY, errno.EEXIST):
            raise
        os.replace(f"{staging_dir}/{name}", path)


def list_files_recursive(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the ``path`` of each file under the mounted ``folders``.

    As in Spark's readers, names starting with ``_`` or ``.`` are ignored. One task streams the top-level entries, which
    are then traversed in parallel by a number of tasks that scales with the entry count. The result is repartitioned so
    that the files of one large subfolder are spread across several tasks.
    """
    folders = [qualify_path(spark, folder) for folder in folders]

    def iter_top_level_paths() -> Iterator[str]:
        return (
            f"{folder}/{entry.name}"
            for folder in folders
            for entry in _iter_visible_entries(folder)
        )

    def walk_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batch_paths(chain.from_iterable(map(_walk_files, _iter_paths(batches))))

    num_partitions = max(
        sum(1 for _ in iter_top_level_paths()) // ENTRIES_PER_TASK,
        spark.sparkContext.defaultParallelism,
    )
    entries = spark.range(0, 1, 1, 1).mapInArrow(
        lambda _: _batch_paths(iter_top_level_paths()), "path string"
    )
    return (
        entries.repartition(num_partitions, "path")
        .mapInArrow(walk_entries, "path string")
        .repartition(num_partitions, "path")
    )


def read_csv_files(files: DataFrame, schema: str, with_file: bool = False) -> DataFrame:
    """Read the standard CSV file at each ``path``, matching columns by position and skipping the header.

    A malformed row fails the job. Empty fields are read as null, except in string columns, where they stay empty
    strings. ``with_file`` adds the source path as a ``file`` column.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            zip(repeat(path), islice(_records(path), 1, None))
            for path in _iter_paths(batches)
        )
        for batch in batched(records, ROWS_PER_BATCH):
            paths, lines = zip(*batch)
            csv_bytes = b"\n".join(lines)
            table = csv.read_csv(
                pa.BufferReader(csv_bytes),
                csv.ReadOptions(
                    use_threads=False,
                    block_size=len(csv_bytes) + 1,
                    column_names=arrow_schema.names,
                ),
                csv.ParseOptions(newlines_in_values=True),
                csv.ConvertOptions(
                    column_types=arrow_schema, null_values=[""], check_utf8=False
                ),
            )
            yield from (
                table.append_column("file", pa.array(paths)) if with_file else table
            ).to_batches()

    return files.select("path").mapInArrow(
        parse_files, f"{schema}, file string" if with_file else schema
    )


def _records(path: str) -> Iterator[bytes]:
    """Yield the non-blank CSV records in a file, joining lines when a quoted field spans several."""
    with open(path.removeprefix(MOUNTED_SCHEME), "rb") as file:
        for line in file:
            if line.count(b'"') % 2:
                yield line + b"".join(_read_until_closing_quote(file, path))
            elif not line.isspace():
                yield line


def _read_until_closing_quote(lines: Iterator[bytes], path: str) -> Iterator[bytes]:
    for line in lines:
        yield line
        if line.count(b'"') % 2:
            return
    raise ValueError(f"A quote in {path} is never closed.")


def _iter_visible_entries(folder: str) -> Iterator[os.DirEntry]:
    with os.scandir(folder.removeprefix(MOUNTED_SCHEME)) as entries:
        yield from (entry for entry in entries if not entry.name.startswith(("_", ".")))


def _walk_files(path: str) -> Iterator[str]:
    try:
        for entry in _iter_visible_entries(path):
            yield from (
                _walk_files(f"{path}/{entry.name}")
                if entry.is_dir()
                else [f"{path}/{entry.name}"]
            )
    except NotADirectoryError:
        yield path


def _iter_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[str]:
    return chain.from_iterable(batch["path"].to_pylist() for batch in batches)


def _batch_paths(paths: Iterator[str]) -> Iterator[pa.RecordBatch]:
    return (
        pa.record_batch({"path": list(batch)})
        for batch in batched(paths, ROWS_PER_BATCH)
    )
