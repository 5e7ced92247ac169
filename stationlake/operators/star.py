"""Star schema operators: join readings to stations, count them, and aggregate them by location and year.

The station dimension grows with the network, so no join here uses a broadcast hint. Spark broadcasts it while
it is small enough; the summaries pre-aggregate the readings to station-years, which avoids skew either way.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    lit,
    make_date,
    posexplode,
    quarter,
    shiftright,
    try_divide,
    when,
)

from stationlake.functions.common import rounded
from stationlake.functions.periods import decade_of, has_valid_period, has_valid_year
from stationlake.operators.monthly import build_monthly_array
from stationlake.operators.skew import (
    is_skew_join_enabled,
    skew_join,
    ensure_size_estimate,
)
from stationlake.operators.stations import station_dimension

TOTAL_TYPE = "decimal(28,4)"


def join_readings_stations(
    readings: DataFrame, stations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to flattened stations on ``station_id`` = ``id``.

    Once a large dimension is materialised, AQE can split skewed partitions and the readings are scanned only once.
    """
    stations = stations.withColumnRenamed("id", "station_id")
    if not is_skew_join_enabled(readings):
        return skew_join(readings, stations, ["station_id"], how)
    joined = readings.join(ensure_size_estimate(stations), "station_id", how)
    return joined.select(*readings.columns, *joined.columns[len(readings.columns) :])


def record_count(readings: DataFrame) -> DataFrame:
    """Count rows, stations and distinct keys. Keys that contain nulls are included in the key count."""
    # Pack months, valid or not, into 64-bit bitmaps to shuffle one row per year instead of one per month.
    year_counts = readings.groupBy("station_id", "year", shiftright("month", 6)).agg(
        count("*").alias("n_rows"),
        expr("bit_count(bit_or(shiftleft(1L, ifnull(month, 0) & 63)))").alias("n_keys"),
    )
    stations = year_counts.groupBy("station_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_keys").alias("n_keys")
    )
    return stations.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        count("station_id").alias("n_stations"),
        coalesce(F.sum("n_keys"), lit(0)).alias("n_keys"),
    )


def derive_dimension(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a dimension from the distinct ``keys`` of the fact table, with reading and station counts."""
    return readings.groupBy(*keys).agg(
        count("*").alias("n_readings"), count_distinct("station_id").alias("n_stations")
    )


def build_period_dimension(readings: DataFrame) -> DataFrame:
    """Build the time dimension. Invalid periods are kept, with null calendar columns, so that the counts reconcile."""
    # Count twelve months, valid or not, in one array per row, which avoids most of the shuffle.
    month_counts = (
        readings.withColumn("slot", expr("pmod(ifnull(month, 1) - 1L, 12)"))
        .groupBy(
            "station_id", "year", (col("month") - col("slot")).alias("first_month")
        )
        .agg(build_monthly_array("count_if(slot = {index})").alias("counts"))
        .select(
            "station_id", "year", "first_month", posexplode("counts").alias("slot", "n")
        )
        .filter(col("n") > 0)
        .groupBy("year", (col("first_month") + col("slot")).cast("int").alias("month"))
        .agg(F.sum("n").alias("n_readings"), count("station_id").alias("n_stations"))
    )
    month_start = when(has_valid_period(), make_date("year", "month", lit(1)))
    return month_counts.select(
        "year",
        "month",
        month_start.alias("month_start"),
        quarter(month_start).alias("quarter"),
        when(has_valid_period(), decade_of(col("year"))).alias("decade"),
        "n_readings",
        "n_stations",
    )


def compute_station_year_totals(readings: DataFrame) -> DataFrame:
    """Pre-aggregate counts, sums and extremes per station and year, ready to be rolled up by location."""
    return (
        readings.filter(col("station_id").isNotNull())
        .groupBy("station_id", "year")
        .agg(
            count("*").alias("n_readings"),
            count("tavg").alias("n_tavg"),
            F.sum(col("tavg").cast("double")).alias("sum_tavg"),
            F.min("tmin").alias("min_tmin"),
            F.max("tmax").alias("max_tmax"),
            F.sum("prcp").alias("total_prcp"),
        )
    )


def summarise_totals(totals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise totals from :func:`compute_station_year_totals` by ``keys``, which must be columns of ``totals``."""
    n_stations = count("*") if "year" in keys else count_distinct("station_id")
    return totals.groupBy(*keys).agg(*_summary_columns(n_stations))


def summarise_weather_by_location(
    readings: DataFrame, catalog: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate counts, mean and extreme temperatures and total precipitation by ``keys`` (station columns, ``year``)."""
    stations = station_dimension(catalog, *(key for key in keys if key != "year"))
    return summarise_totals(
        compute_station_year_totals(readings).join(stations, "station_id"), keys
    )


def build_location_rollup(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Roll up the weather summary to region, country and world level, per year and across all years (null year)."""
    # Counting each station only in its first year avoids a distinct count for the all-years rows.
    is_first_year = col("year") == F.min("year").over(Window.partitionBy("station_id"))
    totals = (
        compute_station_year_totals(readings.filter(has_valid_year()))
        .withColumn("is_first_year", is_first_year)
        .join(station_dimension(catalog, "country", "region"), "station_id")
    )
    area_keys = (["country", "region"], ["country"], [])
    area_level = (
        when(grouping("country") == 1, "world")
        .when(grouping("region") == 1, "country")
        .otherwise("region")
    )
    n_stations = when(grouping("year") == 1, count_if("is_first_year")).otherwise(
        count("*")
    )
    summary = totals.groupingSets(
        [area + period for area in area_keys for period in (["year"], [])],
        "country",
        "region",
        "year",
    ).agg(*_summary_columns(n_stations), area_level.alias("area_level"))
    return summary.select("area_level", *summary.columns[:-1])


def _summary_columns(n_stations: Column) -> list[Column]:
    return [
        F.sum("n_readings").alias("n_readings"),
        n_stations.alias("n_stations"),
        rounded(try_divide(F.sum("sum_tavg"), F.sum("n_tavg"))).alias("mean_tavg"),
        F.min("min_tmin").alias("min_tmin"),
        F.max("max_tmax").alias("max_tmax"),
        F.sum("total_prcp").cast(TOTAL_TYPE).alias("total_prcp"),
    ]
