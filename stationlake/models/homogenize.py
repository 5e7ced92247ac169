"""Homogenize temperature series by removing artificial level shifts.

Real weather affects neighbouring stations too, so a shift relative to their median is treated as artificial. Each
iteration detects these breakpoints and adjusts the preceding months to the station's latest level. This also
improves the station as a reference, so it and the stations that use it are re-evaluated until no breakpoints are
found. A station's breakpoints must be at least three years apart, which prevents repeated adjustment of a short
run of bad values and guarantees termination.

Nearby stations share most of their neighbours, so they are processed in tiles with a bounded station count. Each
iteration shuffles a series once to each tile that needs it.
"""

import logging
import math
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    max_by,
    shiftleft,
    size,
    sort_array,
    spark_partition_id,
)

from stationlake.functions.common import rounded, total
from stationlake.functions.periods import month_index_to_month, month_index_to_year
from stationlake.models.breakpoints import MIN_SEGMENT_MONTHS, binary_segmentation
from stationlake.operators.monthly import build_temperature_series
from stationlake.operators.neighbours import find_station_neighbours
from stationlake.operators.skew import bloom_filter_by_key
from stationlake.operators.stations import located_stations
from stationlake.workspace import checkpoint, materialise_to_parquet

log = logging.getLogger(__name__)

MIN_NEIGHBOURS = 3
MIN_STANDARD_ERRORS = 6
SMOOTHING_MONTHS = 13
LEVELLING_TOLERANCE = 0.01
OUTLIER_THRESHOLD = 3.0
STATIONS_PER_TILE = 2048
Z_ORDER_BITS = 16

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normal noise.
MAD_SCALE_FACTOR = 1.4826


def homogenize_temperatures(
    readings: DataFrame,
    catalog: DataFrame,
    k: int = 24,
    within_km: float = 1000,
    min_shift: float = 0.6,
) -> DataFrame:
    """Return ``tavg``, its ``adjustment`` and their sum, ``homogenized_tavg``, for each station-month.

    Each station is compared with its ``k`` nearest neighbours that have readings, and shifts of at least
    ``min_shift`` degrees are removed. Stations without coordinates or with fewer than three neighbours cannot be
    evaluated and are left unchanged.
    """
    original = materialise_to_parquet(
        build_temperature_series(readings, "tavg", "anomaly")
    )
    reporting_stations = checkpoint(
        located_stations(catalog).join(original, "station_id", "semi")
    )
    n_cores = readings.sparkSession.sparkContext.defaultParallelism
    n_tiles = max(math.ceil(reporting_stations.count() / STATIONS_PER_TILE), n_cores)
    network = materialise_to_parquet(
        _build_neighbour_network(reporting_stations, k, within_km, n_tiles)
    )
    zero_adjustment = array_repeat(lit(0.0), size("number"))
    initial = materialise_to_parquet(
        original.drop("tavg").join(
            network.select("station_id", "needed_in"), "station_id"
        )
    )
    initial = initial.withColumns({"adjustment": zero_adjustment, "version": lit(0)})

    revisions, candidates = initial.limit(0), network
    for iteration in count(1):
        tile_series = _get_latest_series_by_tile(candidates, initial, revisions)
        revised = materialise_to_parquet(
            _adjust_series(candidates, tile_series, n_tiles, min_shift)
        )
        if revised.isEmpty():
            log.info("The network agrees after %d passes.", iteration)
            break
        revisions = revisions.unionByName(revised)
        # Bloom filter false positives are harmless: the station is rechecked and still has no breakpoint.
        affected = bloom_filter_by_key(
            _explode_members(network),
            revised.select(col("station_id").alias("member")),
            ["member"],
        )
        candidates = materialise_to_parquet(
            bloom_filter_by_key(network, affected, ["station_id"])
        )

    latest_adjustments = revisions.groupBy("station_id").agg(
        max_by("adjustment", "version").alias("adjustment")
    )
    # Force a sort-merge join: adjustments compress so well that Spark would underestimate and broadcast them.
    series = original.join(latest_adjustments.hint("merge"), "station_id", "left")
    series = series.withColumn("adjustment", coalesce("adjustment", zero_adjustment))
    month_index = col("number")
    return series.select(
        "station_id", inline(arrays_zip("number", "tavg", "adjustment"))
    ).select(
        "station_id",
        month_index_to_year(month_index).alias("year"),
        month_index_to_month(month_index).alias("month"),
        rounded("tavg").alias("tavg"),
        rounded("adjustment").alias("adjustment"),
        rounded(col("tavg") + col("adjustment")).alias("homogenized_tavg"),
    )


def _build_neighbour_network(
    stations: DataFrame, k: int, within_km: float, n_tiles: int
) -> DataFrame:
    """Return each station's ``neighbours``, its ``tile`` and the tiles that need its series (``needed_in``)."""
    neighbours = sort_array(collect_list("neighbour_id")).alias("neighbours")
    neighbour_lists = (
        find_station_neighbours(stations, k, within_km)
        .groupBy("station_id")
        .agg(neighbours)
    )
    network = materialise_to_parquet(
        neighbour_lists.join(_assign_tiles(stations, n_tiles), "station_id")
    )
    target_tiles = (
        _explode_members(network)
        .groupBy(col("member").alias("station_id"))
        .agg(collect_set("tile").alias("needed_in"))
    )
    return network.join(target_tiles, "station_id")


def _assign_tiles(stations: DataFrame, n_tiles: int) -> DataFrame:
    """Assign each station a ``tile`` by range partitioning on Z-order into ``n_tiles`` balanced partitions."""
    scaled_coords = (col("latitude") + 90) / 180, (col("longitude") + 180) / 360
    quantised = stations.select(
        "station_id", *(floor(coord * (2**Z_ORDER_BITS - 1)) for coord in scaled_coords)
    )
    z_order = total(
        shiftleft(col(axis).bitwiseAND(1 << bit), bit + offset)
        for offset, axis in enumerate(("north", "east"))
        for bit in range(Z_ORDER_BITS)
    )
    partitioned = quantised.toDF("station_id", "north", "east").repartitionByRange(
        n_tiles, z_order, "station_id"
    )
    return materialise_to_parquet(
        partitioned.select("station_id", spark_partition_id().alias("tile"))
    )


def _explode_members(network: DataFrame) -> DataFrame:
    """Return one row per ``member`` of each comparison group: the station itself and its neighbours."""
    members = array_append("neighbours", col("station_id"))
    return network.select("station_id", "tile", explode(members).alias("member"))


def _get_latest_series_by_tile(
    candidates: DataFrame, initial: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Return, for each ``tile``, the latest version of every series that its ``candidates`` need.

    The result may include Bloom filter false positives.
    """
    latest_versions = revisions.groupBy("station_id").agg(
        F.max("version").alias("version")
    )
    members = (
        _explode_members(candidates)
        .select("tile", col("member").alias("station_id"))
        .distinct()
    )
    required_keys = members.join(latest_versions, "station_id", "left").fillna(
        0, "version"
    )
    all_versions = (
        initial.unionByName(revisions)
        .withColumn("tile", explode("needed_in"))
        .drop("needed_in")
    )
    return bloom_filter_by_key(
        all_versions, required_keys, ["tile", "station_id", "version"]
    )


def _adjust_series(
    candidates: DataFrame, series: DataFrame, n_tiles: int, min_shift: float
) -> DataFrame:
    """Return a new series version for each candidate station with a breakpoint relative to its neighbours."""

    def adjust_tile(stations: pd.DataFrame, tile_series: pd.DataFrame) -> pd.DataFrame:
        latest = {
            row.station_id: row
            for row in tile_series.sort_values("version").itertuples(index=False)
        }
        revised = []
        for station in stations.itertuples(index=False):
            target = latest[station.station_id]
            neighbours = [latest[station_id] for station_id in station.neighbours]
            if (delta := _compute_adjustment(target, neighbours, min_shift)).any():
                values = (
                    target.number,
                    _subtract_monthly_means(target.number, target.anomaly + delta),
                    target.adjustment + delta,
                )
                revised.append(
                    (target.station_id, target.version + 1, station.needed_in, *values)
                )
        return pd.DataFrame(revised)

    array_fields = "needed_in array<int>, number array<int>, anomaly array<double>, adjustment array<double>"
    left, right = (
        df.repartition(n_tiles, "tile").groupBy("tile") for df in (candidates, series)
    )
    return left.cogroup(right).applyInPandas(
        adjust_tile, f"station_id string, version int, {array_fields}"
    )


def _compute_adjustment(
    station: tuple, neighbours: list[tuple], min_shift: float
) -> np.ndarray:
    """Compute the additive monthly correction that removes a station's shifts relative to its ``neighbours``."""
    month_indices = station.number
    neighbour_anomalies = np.full((len(neighbours), len(month_indices)), np.nan)
    for row, neighbour in zip(neighbour_anomalies, neighbours):
        _, station_idx, neighbour_idx = np.intersect1d(
            month_indices, neighbour.number, assume_unique=True, return_indices=True
        )
        row[station_idx] = neighbour.anomaly[neighbour_idx]
    valid_idx = np.flatnonzero(
        np.isfinite(neighbour_anomalies).sum(axis=0) >= MIN_NEIGHBOURS
    )
    correction = np.zeros(len(month_indices))
    if len(valid_idx) < 2 * MIN_SEGMENT_MONTHS:
        return correction

    difference = station.anomaly[valid_idx] - _build_reference_series(
        neighbour_anomalies[:, valid_idx]
    )
    prior_breakpoints = np.flatnonzero(np.diff(station.adjustment)) + 1
    can_split = (
        np.abs(np.subtract.outer(valid_idx, prior_breakpoints)) >= MIN_SEGMENT_MONTHS
    ).all(axis=1)
    for position, shift in _find_significant_breakpoints(
        difference, can_split, min_shift
    ):
        correction[: valid_idx[position]] += shift
    return correction


def _build_reference_series(series: np.ndarray) -> np.ndarray:
    """Return the monthly median of series with gaps, levelled so that it does not shift where a series ends.

    Levelling iterates until no series moves by more than ``LEVELLING_TOLERANCE`` relative to the others. Steps are
    damped because they may otherwise stop shrinking around a median.
    """
    series = series[np.isfinite(series).any(axis=1)]
    present = np.isfinite(series)
    months = np.arange(series.shape[1])
    lower = (present.sum(axis=0) - 1) // 2
    upper = present.sum(axis=0) // 2
    max_step = np.inf
    while max_step > LEVELLING_TOLERANCE:
        ordered = np.sort(series, axis=0)
        median = (ordered[lower, months] + ordered[upper, months]) / 2
        offsets = np.nan_to_num(series - median).clip(
            -OUTLIER_THRESHOLD, OUTLIER_THRESHOLD
        ).sum(axis=1) / present.sum(axis=1)
        steps = (offsets - offsets.mean()).clip(-0.9 * max_step, 0.9 * max_step)
        series = series - steps[:, None]
        max_step = np.abs(steps).max()
    return median


def _find_significant_breakpoints(
    values: np.ndarray, can_split: np.ndarray, min_shift: float
) -> list[tuple[int, float]]:
    """Return the position and shift of each significant breakpoint, after clipping isolated outliers."""
    padded = np.pad(values, SMOOTHING_MONTHS // 2, mode="symmetric")
    rolling_median = np.median(
        np.lib.stride_tricks.sliding_window_view(padded, SMOOTHING_MONTHS), axis=1
    )
    noise_std = MAD_SCALE_FACTOR * np.median(np.abs(values - rolling_median))
    clipped = np.clip(
        values, rolling_median - 3 * noise_std, rolling_median + 3 * noise_std
    )
    # A shift that is later reversed looks small at first, so segment with a lower threshold and then prune.
    candidates = binary_segmentation(
        clipped, min_shift / 2, (MIN_STANDARD_ERRORS * noise_std) ** 2
    )
    breakpoints = [position for position, _, _ in candidates if can_split[position]]
    while breakpoints:
        shifts = np.diff([segment.mean() for segment in np.split(clipped, breakpoints)])
        if np.abs(shifts).min() >= min_shift:
            return list(zip(breakpoints, shifts))
        del breakpoints[np.abs(shifts).argmin()]
    return []


def _subtract_monthly_means(
    month_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    month = month_indices % 12
    return values - np.bincount(month, values)[month] / np.bincount(month)[month]
