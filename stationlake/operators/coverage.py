"""Monthly station coverage: completeness, delivery reconciliation, and gap detection and filling.

The months present in a year are stored as a 12-bit mask, so duplicates are removed by map-side
aggregation and sets of months can be compared with bitwise operations.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    call_function,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    least,
    lit,
    month,
    sequence,
    when,
    year,
)

from stationlake.functions.common import rounded
from stationlake.functions.periods import (
    month_index_to_date,
    parse_iso_date,
    to_month_index,
    month_index_to_month,
    month_index_to_year,
)
from stationlake.operators.monthly import (
    as_double,
    explode_present_months,
    build_station_series,
    build_year_grid,
)
from stationlake.operators.stations import station_dimension


def reconcile_readings(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Count the months added, lost and kept per station if ``incoming`` replaces the ``existing`` readings."""
    join_keys = ["station_id", "year"]
    years = (
        build_year_grid(incoming)
        .toDF(*join_keys, "new")
        .join(build_year_grid(existing).toDF(*join_keys, "old"), join_keys, "full")
    )
    new_mask = coalesce("new", lit(0))
    old_mask = coalesce("old", lit(0))
    n_kept = bit_count(new_mask.bitwiseAND(old_mask))
    return years.groupBy("station_id").agg(
        F.sum(bit_count(new_mask) - n_kept).alias("n_added"),
        F.sum(bit_count(old_mask) - n_kept).alias("n_lost"),
        F.sum(n_kept).alias("n_kept"),
    )


def coverage_completeness(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each station with a valid coverage period, count the months with readings inside and outside it."""
    start = parse_iso_date(col("start"))
    end = parse_iso_date(col("end"))
    declared_periods = (
        station_dimension(catalog, "start", "end")
        .filter(start <= end)
        .select(
            "station_id",
            to_month_index(year(start), month(start)).alias("first"),
            (to_month_index(year(end), month(end)) + 1).alias("after_last"),
        )
    )
    january_index = col("year") * 12
    declared_mask = _month_bitmask(col("after_last") - january_index) - _month_bitmask(
        col("first") - january_index
    )
    present_mask = coalesce("present", lit(0))
    n_inside = F.sum(bit_count(present_mask.bitwiseAND(declared_mask))).cast("int")
    stations = (
        declared_periods.join(build_year_grid(readings), "station_id", "left")
        .groupBy("station_id", (col("after_last") - col("first")).alias("n_declared"))
        .agg(
            n_inside.alias("n_inside"),
            (F.sum(bit_count(present_mask)).cast("int") - n_inside).alias("n_outside"),
        )
    )
    return stations.withColumn("completeness", col("n_inside") / col("n_declared"))


def reading_gaps(readings: DataFrame) -> DataFrame:
    """Find runs of missing months between each station's readings."""
    months = explode_present_months(
        build_year_grid(readings).repartition("station_id")
    ).withColumn("number", to_month_index())
    month_pairs = months.withColumn("next", lead("number").over(_station_time_window()))
    return month_pairs.filter(col("next") > col("number") + 1).select(
        "station_id",
        month_index_to_date(col("number") + 1).alias("first_month"),
        month_index_to_date(col("next") - 1).alias("last_month"),
        (col("next") - col("number") - 1).alias("n_months"),
    )


def fill_short_gaps(readings: DataFrame, max_months: int = 3) -> DataFrame:
    """Build a dense monthly ``tavg`` series per station, with ``origin`` set to ``observed``, ``filled`` or ``missing``.

    Gaps of up to ``max_months`` are linearly interpolated; longer gaps remain null.
    """
    observed = build_station_series(readings, tavg=as_double("tavg")).withColumn(
        "number", to_month_index()
    )
    dense_series = observed.withColumns(
        {
            "span": coalesce(
                lead("number").over(_station_time_window()) - col("number"), lit(1)
            ),
            "rise": lead("tavg").over(_station_time_window()) - col("tavg"),
        }
    ).withColumn("step", explode(sequence(lit(0), col("span") - 1)))
    step = col("step")
    span = col("span")
    tavg = col("tavg")
    is_observed = step == 0
    is_short_gap = span <= max_months + 1
    return dense_series.select(
        "station_id",
        month_index_to_year(col("number") + step).alias("year"),
        month_index_to_month(col("number") + step).alias("month"),
        rounded(
            when(is_observed, tavg).when(is_short_gap, tavg + col("rise") * step / span)
        ).alias("tavg"),
        when(is_observed, "observed")
        .when(is_short_gap, "filled")
        .otherwise("missing")
        .alias("origin"),
    )


def _station_time_window() -> WindowSpec:
    return Window.partitionBy("station_id").orderBy("number")


def _month_bitmask(n_months: Column) -> Column:
    """Return a bitmask of a year's first ``n_months`` months. The count is clamped to 0-12, with null treated as 0."""
    return (
        call_function("shiftleft", lit(1), least(greatest(n_months, lit(0)), lit(12)))
        - 1
    )
