"""Weather extremes: record highs and lows, record alerts and dry spells."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    median,
    negative,
    positive,
    struct,
    when,
)

from stationlake.functions.common import rounded
from stationlake.functions.periods import (
    month_index_to_date,
    has_valid_key,
    to_month_index,
    month_index_to_month,
    month_index_to_year,
)
from stationlake.operators.monthly import (
    explode_non_null_months,
    explode_present_months,
    precipitation_amount,
    consecutive_run_id,
    build_station_series,
    build_year_grid,
)
from stationlake.operators.skew import skew_join
from stationlake.schemas import MEASURE_TYPE, READING_KEY

MIN_HISTORY_YEARS = 10

# Maps each record kind to its measure and a sign function that makes the most extreme value the maximum.
ALL_TIME_RECORDS = {
    "hottest": ("tmax", positive),
    "coldest": ("tmin", negative),
    "wettest": ("prcp", positive),
    "windiest": ("wspd", positive),
    "sunniest": ("tsun", positive),
}
CALENDAR_RECORDS = {
    "heat": ("tmax", positive),
    "cold": ("tmin", negative),
    "rain": ("prcp", positive),
}


def station_records(readings: DataFrame) -> DataFrame:
    """Return each station's all-time record per ``kind``, the month it was first set and how many months reached it."""
    signed_measures = {
        kind: sign(col(measure).cast(MEASURE_TYPE))
        for kind, (measure, sign) in ALL_TIME_RECORDS.items()
    }
    station_window = Window.partitionBy("station_id")
    record_structs = (
        struct(
            lit(kind).alias("kind"),
            col(kind).alias("value"),
            col(f"{kind}_ever").alias("record"),
        )
        for kind in signed_measures
    )
    record_years = (
        build_year_grid(readings, "max", **signed_measures)
        .withColumns(
            {
                f"{kind}_ever": F.max(array_max(kind)).over(station_window)
                for kind in signed_measures
            }
        )
        .select("station_id", "year", inline(array(*record_structs)))
        .filter(array_contains("value", col("record")))
    )
    record = col("record")
    first_month_index = F.min(to_month_index())
    return (
        explode_non_null_months(record_years, "value")
        .filter(col("value") == record)
        .groupBy(
            "station_id",
            "kind",
            _with_sign(ALL_TIME_RECORDS, record).alias("record_value"),
        )
        .agg(
            month_index_to_year(first_month_index).alias("year"),
            month_index_to_month(first_month_index).alias("month"),
            count("*").cast("int").alias("n_months"),
        )
    )


def broken_records_by_year(
    readings: DataFrame, min_years: int = MIN_HISTORY_YEARS
) -> DataFrame:
    """Count new heat and cold records per year among station-months with at least ``min_years`` years of history."""
    # Negate tmin so that one max aggregation finds both record highs and record lows.
    months = build_station_series(
        readings, "max", heat=col("tmax"), cold=-col("tmin")
    ).dropna(subset="cold")
    history_window = (
        Window.partitionBy("station_id", "month")
        .orderBy("year")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    record_flags = months.select(
        "year",
        count("*").over(history_window).alias("n_earlier"),
        *(
            (col(kind) > F.max(kind).over(history_window)).alias(kind)
            for kind in ("heat", "cold")
        ),
    )
    return (
        record_flags.filter(col("n_earlier") >= min_years)
        .groupBy("year")
        .agg(
            count("*").alias("n_eligible"),
            count_if("heat").alias("n_heat_records"),
            count_if("cold").alias("n_cold_records"),
        )
    )


def calendar_records(
    readings: DataFrame, min_years: int = MIN_HISTORY_YEARS
) -> DataFrame:
    """Return the ``heat``, ``cold`` and ``rain`` records per station and calendar month.

    A record is null if there are fewer than ``min_years`` years of data for it.
    """
    signed_measures = {
        kind: sign(measure) for kind, (measure, sign) in CALENDAR_RECORDS.items()
    }
    months = explode_present_months(
        build_year_grid(readings, "max", **signed_measures).repartition("station_id"),
        *signed_measures,
    )
    record_aggregates = (
        when(count(kind) >= min_years, sign(F.max(kind))).alias(kind)
        for kind, (_, sign) in CALENDAR_RECORDS.items()
    )
    return months.groupBy("station_id", "month").agg(*record_aggregates)


def record_alerts(updates: DataFrame, records: DataFrame) -> DataFrame:
    """Return one row per distinct update and ``kind`` that breaks a :func:`calendar_records` record, excluding ties."""
    candidates = (
        struct(
            lit(kind).alias("kind"),
            col(measure).alias("new_value"),
            col(kind).alias("old_record"),
        )
        for kind, (measure, _) in CALENDAR_RECORDS.items()
    )
    return (
        skew_join(updates.filter(has_valid_key()), records, ["station_id", "month"])
        .select("update_id", *READING_KEY, inline(array(*candidates)))
        .filter(_with_sign(CALENDAR_RECORDS, col("new_value") - col("old_record")) > 0)
        .distinct()
    )


def dry_spells(
    readings: DataFrame, min_months: int = 3, min_years: int = MIN_HISTORY_YEARS
) -> DataFrame:
    """Find runs of at least ``min_months`` months with less than half the calendar month's median precipitation."""
    monthly_prcp = build_station_series(
        readings, "max", amount=precipitation_amount().cast("double")
    )
    calendar_month_window = Window.partitionBy("station_id", "month")
    with_baseline = monthly_prcp.withColumns(
        {
            "usual": median("amount").over(calendar_month_window),
            "n_years": count("*").over(calendar_month_window),
        }
    )
    is_dry = (col("n_years") >= min_years) & (
        rounded(col("usual") - 2 * col("amount")) > 0
    )
    spells = (
        with_baseline.filter(is_dry)
        .withColumn("spell", consecutive_run_id(to_month_index()))
        .groupBy("station_id", "spell")
        .agg(
            month_index_to_date(F.min(to_month_index())).alias("first_month"),
            month_index_to_date(F.max(to_month_index())).alias("last_month"),
            count("*").cast("int").alias("n_months"),
            rounded(F.sum(col("usual") - col("amount"))).alias("deficit"),
        )
    )
    return spells.filter(col("n_months") >= min_months).drop("spell")


def _with_sign(record_specs: dict, value: Column) -> Column:
    """Apply the sign function for the row's ``kind`` to ``value``."""
    return coalesce(
        *(
            when(col("kind") == kind, sign(value))
            for kind, (_, sign) in record_specs.items()
        )
    )
