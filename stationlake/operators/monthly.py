"""Aggregate readings to one value per station and month, the first step of nearly every analysis.

The fact table has no unique key, and a station may report the same month any number of times. Aggregating here,
with a map-side combine, leaves at most one row per station, year and month. This bounds the skew between
stations, which makes per-station windows and arrays safe downstream.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    get,
    posexplode_outer,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from stationlake.functions.common import all_of
from stationlake.functions.periods import MONTHS, has_valid_key, to_month_index
from stationlake.workspace import repartition_by_input_size

PLAUSIBLE_TEMPERATURE_RANGE = (-90, 60)
NORMAL_PERIOD = (1991, 2020)
MIN_NORMAL_YEARS = 10


def as_double(measure: str) -> Column:
    """Cast the measure to double, which averages faster than decimal and keeps more digits."""
    return col(measure).cast("double")


def plausible_temperature(measure: str = "tavg") -> Column:
    """Return the temperature as a double, or null if it is outside ``PLAUSIBLE_TEMPERATURE_RANGE``."""
    return when(col(measure).between(*PLAUSIBLE_TEMPERATURE_RANGE), as_double(measure))


def precipitation_amount() -> Column:
    """Return ``prcp``, or null if it is negative."""
    return when(col("prcp") >= 0, col("prcp"))


def build_monthly_array(template: str) -> Column:
    """Build a 12-month array from a SQL ``template``, where ``{month}`` is 1-based and ``{index}`` is 0-based."""
    return expr(
        f"array({', '.join(template.format(month=month, index=month - 1) for month in MONTHS)})"
    )


def sum_monthly_array(name: str) -> Column:
    """Sum the monthly array column ``name``, returning null if any month is null."""
    return expr(" + ".join(f"{name}[{month - 1}]" for month in MONTHS))


def has_all_twelve(name: str) -> Column:
    """Check whether all 12 months of the array column ``name`` are non-null."""
    return size(array_compact(name)) == 12


def build_year_grid(
    readings: DataFrame, agg_func: str = "avg", **values: Column
) -> DataFrame:
    """Pivot readings to one row per ``station_id`` and ``year``, with a 12-month array for each of ``values``.

    Each month is aggregated with the SQL function ``agg_func``. The ``present`` bitmask marks the months that have
    a row, with January as the lowest bit. Rows with an invalid key are dropped.

    Station data is stored year by year, so this shuffles about a twelfth of the rows that grouping by month would.
    With more than four averages, Spark disables whole-stage code generation and grouping by month is faster.
    """
    valid_readings = readings.filter(has_valid_key()).withColumns(values)
    monthly_arrays = (
        build_monthly_array(f"{agg_func}(if(month = {{month}}, {name}, null))").alias(
            name
        )
        for name in values
    )
    return valid_readings.groupBy("station_id", "year").agg(
        *monthly_arrays, expr("bit_or(shiftleft(1, month - 1)) as present")
    )


def explode_non_null_months(grid: DataFrame, *array_cols: str) -> DataFrame:
    """Explode ``array_cols`` to one row per ``month``, keeping the months where the first array is non-null."""
    first_col, *other_cols = array_cols
    passthrough_cols = [name for name in grid.columns if name != first_col]
    months = grid.select(
        *passthrough_cols, posexplode_outer(first_col).alias("month", first_col)
    ).filter(col(first_col).isNotNull())
    return months.withColumns(
        {"month": col("month") + 1} | {name: get(name, "month") for name in other_cols}
    )


def explode_present_months(grid: DataFrame, *array_cols: str) -> DataFrame:
    """Explode ``array_cols`` to one row per ``month`` set in the ``present`` bitmask, even if all values are null."""
    months = grid.withColumn("month", explode(build_monthly_array("{month}"))).filter(
        "bit_get(present, month - 1) = 1"
    )
    return months.withColumns({name: expr(f"{name}[month - 1]") for name in array_cols})


def build_station_series(
    readings: DataFrame, agg_func: str = "avg", **values: Column
) -> DataFrame:
    """Explode :func:`build_year_grid` by month, partitioned so per-station windows and aggregations need no shuffle."""
    return explode_non_null_months(
        repartition_by_input_size(
            build_year_grid(readings, agg_func, **values), "station_id"
        ),
        *values,
    )


def average_complete_years(readings: DataFrame, temperature: Column) -> DataFrame:
    """Compute the mean ``temperature`` for each station-year with a value in all 12 months."""
    grid = build_year_grid(readings, tavg=temperature)
    return grid.select(
        "station_id", "year", (sum_monthly_array("tavg") / 12).alias("temperature")
    ).dropna()


def compute_monthly_climatology(readings: DataFrame, **values: Column) -> DataFrame:
    """Average ``values`` by station and calendar month over all years, dropping stations missing any monthly mean."""
    means = (
        build_monthly_array(f"avg({name}[{{index}}])").alias(name) for name in values
    )
    climatology = build_year_grid(readings, **values).groupBy("station_id").agg(*means)
    return climatology.filter(all_of(map(has_all_twelve, values)))


def with_anomalies(
    grid: DataFrame,
    name: str = "tavg",
    period: tuple[int, int] | None = None,
    min_years: int = 1,
) -> DataFrame:
    """Add ``normal`` and ``anomaly`` (``name`` minus the normal) arrays to a :func:`build_year_grid` result.

    A normal is the station's mean for the calendar month over ``period``, or over all years by default.
    It is null if fewer than ``min_years`` years have a value.
    """
    baseline = when(col("year").between(*period), col(name)) if period else col(name)
    station_window = "over (partition by station_id)"
    normal = build_monthly_array(
        f"if(count(basis[{{index}}]) {station_window} >= {min_years}, avg(basis[{{index}}]) {station_window}, null)"
    )
    normals = (
        grid.withColumn("basis", baseline).withColumn("normal", normal).drop("basis")
    )
    return normals.withColumn(
        "anomaly", build_monthly_array(f"{name}[{{index}}] - normal[{{index}}]")
    )


def build_temperature_series(readings: DataFrame, *value_cols: str) -> DataFrame:
    """Collect the months with a plausible ``tavg`` into chronological arrays, one row per station.

    The arrays are ``number`` (the month index) and ``value_cols``, which may include ``tavg`` and its ``anomaly``
    from the all-years mean.
    """
    grid = with_anomalies(build_year_grid(readings, tavg=plausible_temperature()))
    month_struct = struct(to_month_index().alias("number"), *value_cols)
    series = (
        explode_non_null_months(grid, *value_cols)
        .groupBy("station_id")
        .agg(sort_array(collect_list(month_struct)).alias("months"))
    )
    return series.select(
        "station_id", *(f"months.{name}" for name in ("number", *value_cols))
    )


def consecutive_run_id(sequence: Column, *partition_cols: str) -> Column:
    """Return a gaps-and-islands id for each run of consecutive ``sequence`` values per station and ``partition_cols``."""
    return sequence - row_number().over(
        Window.partitionBy("station_id", *partition_cols).orderBy(sequence)
    )
