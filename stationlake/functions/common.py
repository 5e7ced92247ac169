"""Small column expressions shared across jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, rint, try_divide, when


def rounded(value: Column | str) -> Column:
    """Round ``value`` to nine decimal places to hide floating-point noise caused by summation order.

    ``F.round`` would convert every value to a decimal and back, which is many times slower.
    """
    value = col(value) if isinstance(value, str) else value
    return rint(value * 1e9) / 1e9 + 0.0


def total(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of ``columns``, or null if any of them is null."""
    return reduce(operator.add, columns)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return reduce(operator.and_, conditions)


def some(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical OR."""
    return reduce(operator.or_, conditions)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap ``value`` for use in a ``select`` so that downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the column's expression at every reference, which
    multiplies the cost of a large expression. It does not push such a filter below a generator.
    """
    return explode(array(value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the non-null values into a weighted mean, or null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
