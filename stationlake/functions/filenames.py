"""Expressions for parsing and escaping file names. A raw file's station id is recorded only in its name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    url_encode,
    when,
)

GZIP_SUFFIX = ".gz"


def base_name(path: Column) -> Column:
    """Return the part of ``path`` after the last slash."""
    return substring_index(path, "/", -1)


def is_gzip_name(name: Column) -> Column:
    """Return whether ``name`` ends in lowercase ``.gz``, the suffix that identifies a readings file."""
    return name.endswith(GZIP_SUFFIX)


def extract_station_id(name: Column) -> Column:
    """Extract the station id from a readings file name: everything before the first dot."""
    return substring_index(name, ".", 1)


def is_directly_in(path: Column, folder: str) -> Column:
    """Return whether ``path`` is a direct child of ``folder``, not of a subfolder or a sibling with the same prefix."""
    return path == concat(lit(f"{folder}/"), base_name(path))


def percent_encode(text: Column) -> Column:
    """Percent-encode ``text`` as a single URL path segment."""
    return replace(url_encode(text), lit("+"), lit("%20"))


def percent_decode(text: Column) -> Column:
    """Decode a percent-encoded URL path, treating plus signs as literals."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def escape_file_name(name: Column) -> Column:
    """Escape a landed file's name for storage. Ordinary names are unchanged.

    Spark skips files that start with ``_`` or ``.`` and cannot open names with a colon, and a slash would act
    as a path separator. Escaping these characters prevents readings from being lost because of their station id.
    """
    for pattern, escape in (
        ("%", "%25"),
        ("/", "%2F"),
        (":", "%3A"),
        (r"\A_", "%5F"),
        (r"\A\.", "%2E"),
    ):
        name = regexp_replace(name, pattern, escape)
    return name


def unescape_file_name(name: Column) -> Column:
    """Restore a stored file's original name. Inverse of :func:`escape_file_name`."""
    for escape, character in (
        ("%2E", "."),
        ("%5F", "_"),
        ("%3A", ":"),
        ("%2F", "/"),
        ("%25", "%"),
    ):
        name = replace(name, lit(escape), lit(character))
    return name


def scanned_file_name() -> Column:
    """Return the original name of the row's source file. Spark reports the name URL-encoded."""
    encoded_name = col("_metadata.file_name")
    return when(
        encoded_name.contains("%"), unescape_file_name(percent_decode(encoded_name))
    ).otherwise(encoded_name)
