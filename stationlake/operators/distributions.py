"""Exact and approximate percentiles, and sketch-based distinct counts, for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    log1p,
    map_from_arrays,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from stationlake.functions.common import rounded, some
from stationlake.functions.periods import decade_of, has_valid_year
from stationlake.operators.monthly import as_double
from stationlake.schemas import MEASURES
from stationlake.workspace import checkpoint

BUCKETS_PER_LOG_UNIT = 64

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
SKETCH_REGISTER_BITS = 14
STATION_SKETCHES_SCHEMA = "year int, measure string, n_values bigint, stations binary"


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Compute ``n_values`` and interpolated percentiles ``p<percent>`` of the non-negative ``value_column`` by ``keys``.

    Spark's built-in exact percentile collects a group's distinct values in one task. This function instead counts
    them and assigns them to narrow log-scale buckets. Only the bucket counts, a few hundred per group, go to
    a single task, and only buckets containing a requested rank are sorted.
    """
    counts = df.groupBy(*keys, value_column).count()
    bucket = floor(log1p(value_column) * BUCKETS_PER_LOG_UNIT).alias("band")
    counts = checkpoint(
        counts.select(struct(*keys).alias("group"), bucket, value_column, "count")
    )

    def interpolation_weight(percent: int) -> Column:
        """Return the weight in this percentile of the ``count`` values starting at zero-based rank ``below``."""
        scaled_rank = f"(n_values - 1) * {percent}"
        return expr(
            f"greatest(0, least(100 * (below + count), {scaled_rank} + 100) - greatest(100 * below, {scaled_rank})) / 100"
        )

    group_window = Window.partitionBy("group")
    count = col("count")
    target_buckets = (
        counts.groupBy("group", "band")
        .agg(F.sum(count).alias("count"))
        .withColumns(
            {
                "n_values": F.sum(count).over(group_window),
                "below": F.sum(count).over(group_window.orderBy("band")) - count,
            }
        )
        .filter(some(interpolation_weight(percent) > 0 for percent in percents))
        .drop("count")
    )
    bucket_window = Window.partitionBy("group", "band").orderBy(value_column)
    percentiles = (
        counts.join(target_buckets, ["group", "band"])
        .withColumn("below", col("below") + F.sum(count).over(bucket_window) - count)
        .groupBy("group", "n_values")
        .agg(
            *(
                rounded(F.sum(col(value_column) * interpolation_weight(percent))).alias(
                    f"p{percent}"
                )
                for percent in percents
            )
        )
    )
    return percentiles.select("group.*", *percentiles.columns[1:])


def approx_measure_quantiles(
    readings: DataFrame,
    percents: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 5000,
) -> DataFrame:
    """Estimate percentiles per decade and measure, with a rank error of at most ``n_values / accuracy``."""
    fractions = [percent / 100 for percent in percents]
    summaries = (
        struct(
            F.count(name).alias("n_values"),
            percentile_approx(as_double(name), fractions, accuracy).alias("values"),
        ).alias(name)
        for name in MEASURES
    )
    decades = (
        readings.filter(has_valid_year())
        .groupBy(decade_of(col("year")).alias("decade"))
        .agg(*summaries)
    )
    return (
        decades.unpivot("decade", list(MEASURES), "measure", "summary")
        .select(
            "decade",
            "measure",
            "summary.n_values",
            posexplode("summary.values").alias("index", "estimate"),
        )
        .select(
            "decade",
            "measure",
            get(lit(list(percents)), "index").alias("pct"),
            "n_values",
            "estimate",
        )
    )


def yearly_station_sketches(readings: DataFrame) -> DataFrame:
    """Compute the value count and a HyperLogLog sketch of reporting ``stations`` per year and measure."""
    # Pre-aggregate by station and year so the slower sketch aggregate avoids processing every month and duplicate.
    station_counts = (
        readings.filter(col("station_id").isNotNull() & has_valid_year())
        .groupBy("year", xxhash64("station_id").alias("station"))
        .agg(*(F.count(name).alias(name) for name in MEASURES))
    )
    summaries = (
        struct(
            F.sum(name).alias("n_values"),
            hll_sketch_agg(
                when(col(name) > 0, col("station")), SKETCH_REGISTER_BITS
            ).alias("stations"),
        ).alias(name)
        for name in MEASURES
    )
    years = (
        station_counts.groupBy("year")
        .agg(*summaries)
        .unpivot("year", list(MEASURES), "measure", "summary")
    )
    return years.select("year", "measure", "summary.*").filter(col("n_values") > 0)


def approx_station_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct reporting stations per year, per decade and overall from :func:`yearly_station_sketches` alone."""
    period_starts = {
        "year": col("year"),
        "decade": decade_of(col("year")),
        "all": lit(0),
    }
    periods = map_from_arrays(lit(list(period_starts)), array(*period_starts.values()))
    return (
        sketches.select("*", explode(periods).alias("period_kind", "period_start"))
        .groupBy("measure", "period_kind", "period_start")
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("stations")).alias("approx_stations"),
        )
    )
