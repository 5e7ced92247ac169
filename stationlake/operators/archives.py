"""Decompress and validate gzip files supplied by ``content`` or ``path``.

Spark has no function to decompress bytes, and its readers cannot distinguish a corrupt file from a storage failure.
Python only decompresses the bytes and chunks the text into blocks of complete lines. Spark splits, validates and
parses the lines, and no file is ever decompressed into memory all at once.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    posexplode,
    regexp_count,
    split,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stationlake.functions.filenames import is_gzip_name
from stationlake.functions.text import field_count
from stationlake.operators.cleaning import RAW_WIDTH, classify_files, parse_readings
from stationlake.sources.transfer import stored_chunks
from stationlake.workspace import repartition_across_cores, get_shuffle_partitions

GZIP_MAGIC = b"\x1f\x8b"
COMPRESSED_BYTES_PER_CHUNK = 16 << 10
TEXT_BYTES_PER_BATCH = 8 << 20

_BLOCK_SCHEMA = pa.schema(
    [
        *(
            (name, pa.string())
            for name in ("file_name", "status", "first_line", "text")
        ),
        ("line_no", pa.int64()),
    ]
)


def decompress_blocks(files: DataFrame) -> DataFrame:
    """Decompress files into ``text`` blocks of complete lines, each with its ``file_name`` and starting ``line_no``.

    Every block includes the file's first non-blank line as ``first_line``. A file's last block, which may be
    empty, holds its ``status``: ``ok``, ``empty``, ``not_gzip`` or ``broken``. A corrupt file yields the complete
    lines before the corruption. Storage read errors fail the job instead of producing a status.
    """
    if "content" in files.columns:
        sources = files.select("file_name", "content")
    else:
        # Set the partition count explicitly: the size of a path listing does not reflect the work per file.
        sources = files.select("file_name", "path").repartition(
            get_shuffle_partitions(files.sparkSession), "file_name"
        )
    return sources.mapInArrow(_decompress_batches, from_arrow_schema(_BLOCK_SCHEMA))


def validate_blocks(files: DataFrame) -> DataFrame:
    """Run :func:`decompress_blocks`, adding the file's ``width`` and the block's non-blank line count ``n_lines``.

    ``text`` is null for skipped files. A file that is not named like a readings file is not opened, but still
    produces a final block.
    """
    should_read = is_gzip_name(col("file_name"))
    sources = {
        name: when(should_read, col(name))
        for name in ("content", "path")
        if name in files.columns
    }
    width = field_count(col("first_line"))
    return decompress_blocks(files.withColumns(sources)).select(
        "file_name",
        "status",
        "line_no",
        width.alias("width"),
        _count_non_blank_lines().alias("n_lines"),
        when(width == RAW_WIDTH, col("text")).alias("text"),
    )


def validate_files(blocks: DataFrame) -> DataFrame:
    """Apply :func:`classify_files` to every file in the :func:`validate_blocks` output, even those with no lines."""
    width = coalesce(F.max("width"), lit(0)).alias("width")
    files = blocks.groupBy("file_name").agg(
        F.max("status").alias("status"), width, F.sum("n_lines").alias("n_lines")
    )
    return classify_files(files)


def accepted_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode the output of :func:`validate_blocks` into raw lines."""
    lines = blocks.select(
        "file_name", "line_no", posexplode(split("text", "\n")).alias("offset", "line")
    )
    return lines.select(
        "file_name", (col("line_no") + col("offset")).alias("line_no"), "line"
    )


def clean_compressed_files(files: DataFrame) -> DataFrame:
    """Parse the accepted ``files`` into typed readings. Uses no joins or aggregations, so ``files`` may be a stream.

    Parsing costs far more than decompression, so blocks are repartitioned first, even within a single large file.
    """
    return parse_readings(
        accepted_block_lines(
            repartition_across_cores(validate_blocks(files), "file_name", "line_no")
        )
    )


def corruption_report(objects: DataFrame) -> DataFrame:
    """Report the decompression status and non-blank line count of each stored ``.gz`` object."""
    gzip_objects = objects.where(is_gzip_name(col("object_key"))).withColumnRenamed(
        "object_key", "file_name"
    )
    files = (
        decompress_blocks(gzip_objects)
        .groupBy(col("file_name").alias("object_key"))
        .agg(
            F.max("status").alias("status"), F.sum(_count_non_blank_lines()).alias("n")
        )
    )
    is_corrupt = col("status") == "broken"
    return files.select(
        "object_key",
        "status",
        when(~is_corrupt, col("n")).alias("n_lines"),
        when(is_corrupt, col("n")).alias("n_salvaged"),
    )


def _count_non_blank_lines() -> Column:
    return regexp_count("text", lit(r"\S[^\n]*+"))


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for file_name, source in zip(batch[0].to_pylist(), batch[1]):
            first_line, line_no = None, 1
            for block, status in _iter_line_blocks(
                _iter_compressed_chunks(source.as_py())
            ):
                first_line = first_line or block.lstrip().partition(b"\n")[0].decode(
                    errors="replace"
                )
                values = (
                    file_name,
                    status,
                    first_line,
                    block.decode(errors="replace"),
                    line_no,
                )
                rows.append(dict(zip(_BLOCK_SCHEMA.names, values)))
                line_no += block.count(b"\n") + 1
                buffered_bytes += len(file_name) + len(block)
                if buffered_bytes >= TEXT_BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)


def _iter_compressed_chunks(source: bytes | str | None) -> Iterator[bytes]:
    for chunk in stored_chunks(source) if isinstance(source, str) else [source or b""]:
        for start in range(0, len(chunk), COMPRESSED_BYTES_PER_CHUNK):
            yield chunk[start : start + COMPRESSED_BYTES_PER_CHUNK]


def _iter_line_blocks(chunks: Iterator[bytes]) -> Iterator[tuple[bytes, str | None]]:
    first_chunk = next(chunks, b"")
    if not first_chunk.startswith(GZIP_MAGIC):
        yield b"", "not_gzip" if first_chunk else "empty"
        return
    partial_line = b""
    try:
        for text in _inflate(chain([first_chunk], chunks)):
            lines, _, partial_line = (partial_line + text).rpartition(b"\n")
            if lines:
                yield lines, None
    except (EOFError, zlib.error):
        yield b"", "broken"
    else:
        yield partial_line, "ok"


def _inflate(chunks: Iterable[bytes]) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    for chunk in chunks:
        while chunk:
            if decompressor.eof:
                decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
    if not decompressor.eof:
        raise EOFError("The gzip data ends before its last member does.")
