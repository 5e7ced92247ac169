"""Partition layout and pruning filters for stored tables with a ``year`` column.

Tables are partitioned by decade, with rows clustered by year and sorted. A year filter prunes other decades without
listing them and skips other years using Parquet statistics. Invalid years share one partition, so no input can create
more than a thousand partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, when

from stationlake.functions.periods import decade_of, has_valid_period, has_valid_year

DECADE = "decade"
NO_DECADE = -1


def with_decade(df: DataFrame) -> DataFrame:
    """Add the ``decade`` partition column."""
    return df.withColumn(
        DECADE, when(has_valid_year(), decade_of(col("year"))).otherwise(NO_DECADE)
    )


def build_year_filter(changes: DataFrame) -> Column:
    """Build a predicate matching the years in ``changes``, treating all invalid years as one. It is never null."""
    years = {
        year
        for (year,) in changes.select(when(has_valid_year(), col("year")))
        .distinct()
        .collect()
    }
    return _year_partition_filter(years - {None}) | (
        lit(None in years) & (col(DECADE) == NO_DECADE)
    )


def build_month_filter(changes: DataFrame) -> Column:
    """Build a predicate matching rows whose year and month each occur among the valid periods in ``changes``."""
    years, months = (
        changes.filter(has_valid_period())
        .agg(collect_set("year"), collect_set("month"))
        .first()
    )
    return _year_partition_filter(set(years)) & col("month").isin(months)


def _year_partition_filter(years: set[int]) -> Column:
    return col(DECADE).isin(sorted({year - year % 10 for year in years})) & col(
        "year"
    ).isin(sorted(years))
