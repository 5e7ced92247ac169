"""Python reference implementation of the raw file parsing rules, used to verify the Spark expressions."""

import csv
import gzip
import io
import string
import zlib
from decimal import Decimal, InvalidOperation

import numpy as np


def read_complete_lines(content: bytes) -> list[str]:
    """Return the non-blank lines of a gzip file, stopping at the last complete line if decompression fails."""
    text = b""
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as file:
            while chunk := file.read1():
                text += chunk
    except (EOFError, OSError, zlib.error):
        text = text.rpartition(b"\n")[0]
    return [
        line.removesuffix(b"\r").decode() for line in text.split(b"\n") if line.strip()
    ]


def parse_csv_line(line: str) -> list[str]:
    """Split one CSV line into fields."""
    return next(csv.reader([line]))


def to_int(text: str) -> int | None:
    """Truncate a decimal string with no exponent to a 32-bit integer; return ``None`` if invalid or out of range."""
    text = text.strip(string.whitespace)
    try:
        value = int(Decimal(text)) if set(text) <= set("+-.0123456789") else None
    except InvalidOperation:
        return None
    return value if value is not None and -(2**31) <= value < 2**31 else None


def to_float(text: str) -> float | None:
    """Parse a decimal with an optional exponent, ``NaN`` or ``Infinity`` as float32; return ``None`` if invalid."""
    text = text.strip(string.whitespace)
    if not (
        set(text) <= set("+-.eE0123456789")
        or text in ("NaN", "Infinity", "+Infinity", "-Infinity")
    ):
        return None
    try:
        with np.errstate(over="ignore"):
            return float(np.float32(text))
    except ValueError:
        return None


def parse_readings(files: dict[str, bytes]) -> list[tuple]:
    """Parse clean readings from ``files``, a mapping of file name to raw content."""
    converters = [to_int, to_int, *[to_float] * 6, to_int]
    readings = []
    for name, content in files.items():
        lines = (
            [parse_csv_line(line) for line in read_complete_lines(content)]
            if name.endswith(".gz")
            else []
        )
        if lines and len(lines[0]) == 9:
            for fields in lines:
                values = (
                    convert(text)
                    for convert, text in zip(converters, fields + [""] * 9)
                )
                readings.append((*values, name.split(".")[0]))
    return readings


def expected_file_verdict(name: str, content: bytes) -> tuple[str, int]:
    """Return the expected cleaning status and row count for a raw file."""
    if not name.endswith(".gz"):
        return "wrong_name", 0
    if not content.startswith(b"\x1f\x8b"):
        return "not_gzip" if content else "empty", 0
    n_rows = len(parse_readings({name: content}))
    try:
        text = gzip.decompress(content)
    except (EOFError, OSError, zlib.error):
        return "broken", n_rows
    return (
        "accepted" if n_rows else "wrong_width" if text.strip() else "no_lines"
    ), n_rows
