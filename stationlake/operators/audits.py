"""Data quality audits of the catalogue and fact table for invalid, duplicate and unmatched records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    stddev_samp,
    struct,
    trim,
    when,
)

from stationlake.functions.common import some, total
from stationlake.functions.geo import has_valid_coordinates
from stationlake.functions.periods import (
    month_index_to_date,
    has_valid_key,
    parse_iso_date,
    to_month_index,
)
from stationlake.operators.monthly import (
    PLAUSIBLE_TEMPERATURE_RANGE,
    has_all_twelve,
    consecutive_run_id,
    build_station_series,
    build_year_grid,
)
from stationlake.operators.skew import skew_join
from stationlake.operators.stations import flatten_stations, is_covered
from stationlake.schemas import (
    MAX_TEXT_LENGTH,
    MEASURE_TYPE,
    MEASURES,
    RAW_FIELDS,
    READING_COLUMNS,
    READING_KEY,
)
from stationlake.workspace import checkpoint

# Physically plausible monthly values, with inclusive bounds. The longest month has 44,640 minutes.
PLAUSIBLE_RANGES = {
    "prcp": (0, 10_000),
    "wspd": (0, 200),
    "pres": (850, 1100),
    "tsun": (0, 44_640),
}


def catalog_audit(catalog: DataFrame) -> DataFrame:
    """Return one row per catalogue record and ``problem`` with its id, coverage, coordinates, name or country."""
    records = flatten_stations(catalog, "record_no")
    duplicate_ids = (
        records.groupBy("id")
        .agg(count("*").alias("n_records"))
        .filter(col("n_records") > 1)
    )
    name = col("english_name")
    problems = {
        "null_id": col("id").isNull(),
        "repeated_id": col("n_records").isNotNull(),
        "no_coverage": ~is_covered(),
        "bad_coverage": is_covered()
        & _is_not_true(parse_iso_date(col("start")) <= parse_iso_date(col("end"))),
        "bad_position": ~has_valid_coordinates(),
        "no_name": _is_not_true(trim(name) != ""),
        "long_name": length(name) > MAX_TEXT_LENGTH,
        "bad_country": _is_not_true(col("country").rlike(r"\A[A-Z]{2}\z")),
    }
    findings = _explode_findings(
        skew_join(records, duplicate_ids, ["id"], "left"), "problem", problems
    )
    return findings.select("record_no", "id", "problem")


def implausible_readings(readings: DataFrame) -> DataFrame:
    """Return one row per reading and violated ``rule``. Null measures neither cause nor mask a violation."""
    tavg = col("tavg")
    tmin = col("tmin")
    tmax = col("tmax")
    rules = {
        "key": ~has_valid_key(),
        "temperature": some(
            ~value.between(*PLAUSIBLE_TEMPERATURE_RANGE) for value in (tavg, tmin, tmax)
        ),
        "order": (tmin > tavg) | (tavg > tmax) | (tmin > tmax),
        **{
            name: ~col(name).between(*bounds)
            for name, bounds in PLAUSIBLE_RANGES.items()
        },
    }
    return _explode_findings(readings.select(*READING_COLUMNS), "rule", rules)


def unmatched_stations(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return station ids that have readings but no dimension row, or a dimension row but no readings."""
    reading_stats = readings.groupBy("station_id").agg(
        count("*").alias("n_readings"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    catalog_stations = (
        flatten_stations(catalog)
        .filter(col("id").isNotNull())
        .groupBy(col("id").alias("station_id"))
        .agg(bool_or(is_covered()).alias("covered"))
    )
    has_readings = col("n_readings").isNotNull()
    covered = col("covered")
    problem = (
        when(col("station_id").isNull(), "null_id")
        .when(covered.isNull(), "not_listed")
        .when(has_readings & ~covered, "not_covered")
        .when(~has_readings & covered, "no_readings")
    )
    n_readings = coalesce("n_readings", lit(0)).alias("n_readings")
    return (
        reading_stats.join(catalog_stations, "station_id", "full")
        .select(
            "station_id",
            problem.alias("problem"),
            n_readings,
            "first_year",
            "last_year",
        )
        .dropna(subset="problem")
    )


def readings_profile(readings: DataFrame) -> DataFrame:
    """Profile each numeric column: value, null and exact distinct counts, range, mean and standard deviation."""

    def build_column_stats(name: str) -> Column:
        value = col(name).cast("double")
        return struct(
            count(value).alias("n_values"),
            count_if(value.isNull()).alias("n_nulls"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("sd_value"),
        ).alias(name)

    profiles = readings.agg(*map(build_column_stats, RAW_FIELDS)).unpivot(
        [], list(RAW_FIELDS), "column_name", "profile"
    )
    numeric_df = readings.select(*(col(name).cast(MEASURE_TYPE) for name in RAW_FIELDS))
    distinct_values = numeric_df.unpivot(
        [], list(RAW_FIELDS), "column_name", "value"
    ).distinct()
    distinct_counts = distinct_values.groupBy("column_name").agg(
        count("value").alias("n_distinct")
    )
    return profiles.join(distinct_counts, "column_name", "left").select(
        "column_name",
        "profile.n_values",
        "profile.n_nulls",
        coalesce("n_distinct", lit(0)).alias("n_distinct"),
        *(f"profile.{statistic}_value" for statistic in ("min", "max", "mean", "sd")),
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the most complete row per valid station-month, breaking ties by the highest measure values.

    ``n_rows`` and ``n_variants`` count each key's total and distinct input rows. Identical rows are aggregated
    first, which also distributes the variants of a hot key across all tasks.
    """
    variants = readings.filter(has_valid_key()).groupBy(*READING_KEY, *MEASURES).count()
    n_non_null = total(col(name).isNotNull().cast("int") for name in MEASURES)
    deduplicated = variants.groupBy(*READING_KEY).agg(
        F.max(struct(n_non_null, *MEASURES)).alias("best"),
        F.sum("count").alias("n_rows"),
        count("*").alias("n_variants"),
    )
    return deduplicated.select(
        *READING_KEY, *(f"best.{name}" for name in MEASURES), "n_rows", "n_variants"
    )


def stuck_sensor_runs(readings: DataFrame, min_months: int = 4) -> DataFrame:
    """Find runs of at least ``min_months`` consecutive months in which a station's ``tavg`` is constant."""
    months = build_station_series(readings, "max", tavg=col("tavg")).withColumn(
        "run", consecutive_run_id(to_month_index(), "tavg")
    )
    runs = months.groupBy("station_id", "tavg", "run").agg(
        month_index_to_date(F.min(to_month_index())).alias("first_month"),
        month_index_to_date(F.max(to_month_index())).alias("last_month"),
        count("*").cast("int").alias("n_months"),
    )
    long_runs = runs.filter(col("n_months") >= min_months)
    return long_runs.select(
        "station_id", "first_month", "last_month", "n_months", "tavg"
    )


def find_duplicate_station_years(readings: DataFrame) -> DataFrame:
    """Return station-years that share all twelve monthly temperatures, each with its group's earliest member.

    Constant years are handled by :func:`stuck_sensor_runs`. Groups are aggregated without collecting their
    members or generating pairs.
    """
    years = build_year_grid(readings, "max", tavg=col("tavg")).drop("present")
    years = checkpoint(
        years.filter(has_all_twelve("tavg") & (array_min("tavg") < array_max("tavg")))
    )
    groups = years.groupBy("tavg").agg(
        count("*").alias("group_size"),
        F.min(struct("year", "station_id")).alias("first"),
    )
    return skew_join(years, groups.filter(col("group_size") > 1), ["tavg"]).select(
        "station_id",
        "year",
        "group_size",
        col("first.station_id").alias("first_station_id"),
        col("first.year").alias("first_year"),
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _explode_findings(
    df: DataFrame, label_column: str, conditions: Mapping[str, Column]
) -> DataFrame:
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return (
        df.filter(some(conditions.values()))
        .withColumn(label_column, explode(labels))
        .dropna(subset=label_column)
    )
