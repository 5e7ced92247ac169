"""Calendar arithmetic on the ``year`` and ``month`` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    make_date,
    pmod,
    unix_micros,
    when,
)

MONTHS = tuple(range(1, 13))
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_VALID_YEAR = "year between 1 and 9999"
_VALID_PERIOD = f"{_VALID_YEAR} and month between 1 and 12"


def has_valid_year() -> Column:
    """Return whether the row's year is within the supported date range."""
    return expr(_VALID_YEAR)


def has_valid_period() -> Column:
    """Return whether the row's year and month form a valid calendar month."""
    return expr(_VALID_PERIOD)


def has_valid_key() -> Column:
    """Return whether the row has a station id and a valid calendar month. Never null, so it is safe to negate."""
    return expr(
        f"station_id is not null and year is not null and month is not null and {_VALID_PERIOD}"
    )


def to_month_index(
    year: Column | str = "year", month: Column | str = "month"
) -> Column:
    """Return months since January of year 0, so consecutive months differ by one, even across year boundaries."""
    year, month = (
        col(part) if isinstance(part, str) else part for part in (year, month)
    )
    return year * 12 + month - 1


def month_index_to_year(month_index: Column) -> Column:
    """Return the year of a :func:`to_month_index` value."""
    return floor(month_index / 12).cast("int")


def month_index_to_month(month_index: Column) -> Column:
    """Return the calendar month (1 to 12) of a :func:`to_month_index` value."""
    return (month_index % 12 + 1).cast("int")


def month_index_to_date(month_index: Column) -> Column:
    """Return the first day of the month for a :func:`to_month_index` value."""
    return make_date(
        month_index_to_year(month_index), month_index_to_month(month_index), lit(1)
    )


def days_in_month(year: Column, month: Column) -> Column:
    """Return the number of days in a month of the Gregorian calendar."""
    is_leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    return (
        when(month == 2, 28 + is_leap.cast("int"))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def decade_of(year: Column) -> Column:
    """Round ``year`` down to a multiple of ten."""
    return year - pmod(year, 10)


def parse_iso_date(text: Column) -> Column:
    """Parse ``text`` strictly as ``yyyy-MM-dd``, returning null for malformed or invalid dates."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def floor_divide(micros: Column, divisor: int) -> Column:
    """Floor-divide ``micros`` by ``divisor`` without converting to a double."""
    return call_function("div", micros - pmod(micros, divisor), lit(divisor))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of ``timestamp``, regardless of the session time zone."""
    return date_from_unix_date(
        floor_divide(unix_micros(timestamp), MICROS_PER_DAY).cast("int")
    )
