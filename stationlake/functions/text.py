"""Expressions for splitting raw CSV lines, casting their fields leniently, and validating JSON."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    concat,
    from_json,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    split,
    when,
)

ASCII_WHITE_SPACE = " \t\n\x0b\f\r"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Possessive quantifiers prevent regex backtracking, regardless of line length.
_NEXT_QUOTED_COMMA = r'\G((?:[^"]|"[^",]*+")*+)"[^"]*+"'
_QUOTED_FIELD = r'(?<![^,])\s*+"([^",]*+)"\s*+(?![^,])'
_DECIMAL = r"\A\s*+(?<sign>[+-]?+)(?=\.?+\d)(?<whole>\d*+)\.?+\d*+\s*+\z"
_FLOAT = r"\A\s*+(?:[+-]?+(?:(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+|Infinity)|NaN)\s*+\z"


def strip_to_null(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace from ``text``, returning null if the result is empty."""
    return nullif(btrim(text, lit(ASCII_WHITE_SPACE)), lit(""))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only ASCII whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def split_numeric_fields(line: Column) -> Column:
    """Split a CSV line of numbers into fields and strip their enclosing quotes.

    Commas inside double quotes are not delimiters. Text containing a comma is never numeric, so it becomes ``?``.
    """
    return split(_unquote_fields(line), ",")


def field_count(line: Column) -> Column:
    """Return the number of fields in ``line``, including empty ones, or null for a blank line."""
    unquoted = _unquote_fields(line)
    return when(
        ~is_blank(line),
        octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1,
    )


def lenient_int(text: Column) -> Column:
    """Parse the integer part of a signed decimal. Return null for exponents, other text and 32-bit overflow."""
    # Prepend a zero so that a bare fraction such as ".5" has an integer part.
    return when(
        text.rlike(_DECIMAL),
        regexp_replace(text, _DECIMAL, "${sign}0${whole}").try_cast("int"),
    )


def lenient_float(text: Column) -> Column:
    """Parse a signed decimal with an optional exponent, ``NaN`` or ``Infinity``. Return null for other text."""
    return when(text.rlike(_FLOAT), text.cast("float"))


def is_json(text: Column) -> Column:
    """Return whether ``text`` is exactly one valid JSON value. Never null.

    Spark's parser ignores anything after the first value. To detect trailing content, wrap the text in an array
    followed by a sentinel: its own hash, which it cannot contain. The sentinel must be the second of two elements.
    """
    sentinel = sha2(text, 256)
    elements = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        STRICT_JSON,
    )
    return F.slice(elements, 2, 2).eqNullSafe(array(sentinel))


def _unquote_fields(line: Column) -> Column:
    masked = regexp_replace(line, _NEXT_QUOTED_COMMA, '$1"?"')
    return when(
        line.contains('"'), regexp_replace(masked, _QUOTED_FIELD, "$1")
    ).otherwise(line)
