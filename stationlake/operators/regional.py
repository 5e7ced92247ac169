"""Country, grid cell and global weather aggregates. Stations are weighted equally, however often they report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    desc,
    floor,
    radians,
    row_number,
    when,
)

from stationlake.functions.common import rounded, weighted_mean
from stationlake.functions.geo import grid_cell
from stationlake.operators.distributions import exact_percentiles
from stationlake.operators.monthly import (
    MIN_NORMAL_YEARS,
    NORMAL_PERIOD,
    as_double,
    explode_non_null_months,
    explode_present_months,
    precipitation_amount,
    sum_monthly_array,
    with_anomalies,
    build_year_grid,
)
from stationlake.operators.star import TOTAL_TYPE
from stationlake.operators.stations import located_stations, station_dimension

SEASONS = ("winter", "spring", "summer", "autumn")
CELL_DEGREES = 5


def seasonal_weather(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute seasonal mean temperatures by country and year. December counts towards the following year.

    Seasons are shifted by six months in the southern hemisphere.
    """
    stations = station_dimension(catalog, "country", "latitude").filter(
        col("latitude").between(-90, 90)
    )
    months = explode_non_null_months(
        build_year_grid(readings, tavg=as_double("tavg")).join(stations, "station_id"),
        "tavg",
    )
    season = (floor(col("month") / 3) + when(col("latitude") < 0, 2).otherwise(0)) % 4
    season_year = col("year") + (col("month") == 12).cast("int")
    means = (
        rounded(avg(when(col("season") == index, col("tavg")))).alias(name)
        for index, name in enumerate(SEASONS)
    )
    return (
        months.withColumn("season", season)
        .groupBy("country", season_year.alias("season_year"))
        .agg(*means, count("*").alias("n_values"))
    )


def wettest_stations(
    readings: DataFrame, catalog: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` stations by total precipitation per country and year, among those with all 12 months."""
    total_prcp = sum_monthly_array("prcp").cast(TOTAL_TYPE).alias("total_prcp")
    annual_totals = (
        build_year_grid(readings, "max", prcp=precipitation_amount())
        .select("station_id", "year", total_prcp)
        .dropna()
    )
    # Spark applies the rank limit in each task before the shuffle, so large countries do not cause skew.
    rank_window = Window.partitionBy("country", "year").orderBy(
        desc("total_prcp"), "station_id"
    )
    return (
        annual_totals.join(
            station_dimension(catalog, "country", "english_name"), "station_id"
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("country", "year", "rank", "station_id", "english_name", "total_prcp")
    )


def compute_precipitation_percentiles(
    readings: DataFrame,
    catalog: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90, 99),
) -> DataFrame:
    """Compute exact percentiles of monthly precipitation by country and calendar month."""
    grid = build_year_grid(readings, amount=precipitation_amount().cast("double"))
    amounts = explode_non_null_months(
        grid.join(station_dimension(catalog, "country"), "station_id"), "amount"
    )
    return exact_percentiles(amounts, ["country", "month"], "amount", percentiles)


def grid_monthly_weather(
    readings: DataFrame, catalog: DataFrame, cell_degrees: int = CELL_DEGREES
) -> DataFrame:
    """Compute the mean station temperature and precipitation for each grid cell and month."""
    grid = build_year_grid(readings, tavg=as_double("tavg"), prcp=as_double("prcp"))
    return (
        explode_present_months(
            grid.join(_assign_station_cells(catalog, cell_degrees), "station_id"),
            "tavg",
            "prcp",
        )
        .groupBy("cell_lat", "cell_lon", "year", "month")
        .agg(
            count("*").alias("n_stations"),
            rounded(avg("tavg")).alias("mean_tavg"),
            rounded(avg("prcp")).alias("mean_prcp"),
        )
    )


def compute_global_anomaly_series(
    readings: DataFrame, catalog: DataFrame, cell_degrees: int = CELL_DEGREES
) -> DataFrame:
    """Compute the global monthly temperature anomaly as the area-weighted mean of per-cell station averages."""
    grid = with_anomalies(
        build_year_grid(readings, tavg=as_double("tavg")),
        "tavg",
        NORMAL_PERIOD,
        MIN_NORMAL_YEARS,
    )
    station_anomalies = grid.select("station_id", "year", "anomaly").join(
        _assign_station_cells(catalog, cell_degrees), "station_id"
    )
    cell_anomalies = (
        explode_non_null_months(station_anomalies, "anomaly")
        .groupBy("year", "month", "cell_lat", "cell_lon")
        .agg(count("*").alias("n_stations"), avg("anomaly").alias("anomaly"))
    )
    area_weight = cos(radians(col("cell_lat") + cell_degrees / 2))
    return cell_anomalies.groupBy("year", "month").agg(
        F.sum("n_stations").alias("n_stations"),
        count("*").alias("n_cells"),
        rounded(weighted_mean(col("anomaly"), area_weight)).alias("anomaly"),
    )


def _assign_station_cells(catalog: DataFrame, cell_degrees: int) -> DataFrame:
    return located_stations(catalog).select("station_id", *grid_cell(cell_degrees))
