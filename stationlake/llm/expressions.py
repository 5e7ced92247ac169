"""Column expressions over full texts. Each runs in time linear in the text length."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_except,
    array_join,
    coalesce,
    col,
    from_json,
    get,
    lit,
    regexp_extract_all,
    sequence,
    size,
    split,
    transform,
    when,
)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` reuses it, including inside lambdas."""
    return transform(array(value), lambda x: body(x))[0]


def array_literal(values: list[int]) -> Column:
    """Build a large array as a single constant, avoiding an expression tree with one node per element."""
    return from_json(lit(json.dumps(values, separators=(",", ":"))), "array<bigint>")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column ``col_name`` with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def split_into_words(text: Column, separators: bytes = WHITE_SPACE) -> Column:
    """Split ``text`` into non-empty words on the ASCII ``separators``."""
    # List each character: Java regex uses a lookup table for those, but tests ranges sequentially, up to 15x slower.
    escaped_separators = "".join(f"\\x{code:02x}" for code in separators)
    return regexp_extract_all(text, lit(f"[^{escaped_separators}]+"), 0)


def split_into_lines(text: Column) -> Column:
    """Split ``text`` on line feeds."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains any character other than ASCII whitespace."""
    return text.rlike(r"\S")


def indices_where(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based indices of the elements of ``values`` that satisfy ``predicate``."""
    return array_compact(transform(values, lambda value, i: when(predicate(value), i)))


def join_lines_excluding(lines: Column, line_numbers: Column) -> Column:
    """Join ``lines`` with line feeds, skipping the zero-based ``line_numbers``."""
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), line_numbers)
    return array_join(transform(remaining_indices, lambda i: get(lines, i)), "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the zero-based ``line_numbers``. A null or empty array leaves ``text`` unchanged."""
    filtered_text = let(
        split_into_lines(text), lambda lines: join_lines_excluding(lines, line_numbers)
    )
    return when(size(line_numbers) > 0, filtered_text).otherwise(text)


def array_sum(values: Column, data_type: str = "bigint") -> Column:
    """Sum an array as ``data_type``, returning zero for an empty array."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)
