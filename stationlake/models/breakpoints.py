"""Change point detection for persistent shifts in station temperature, e.g. after a relocation or instrument change."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationlake.functions.periods import month_index_to_month, month_index_to_year
from stationlake.operators.monthly import build_temperature_series

MIN_SEGMENT_MONTHS = 36


def temperature_breakpoints(readings: DataFrame, min_shift: float = 1.0) -> DataFrame:
    """Return the first month after each breakpoint in a station's anomaly series, with its ``depth`` and ``shift``."""

    def detect_breakpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            breakpoints = [
                (station.station_id, station.number[position], depth, shift)
                for station in batch.itertuples()
                for position, depth, shift in binary_segmentation(
                    station.anomaly, min_shift
                )
            ]
            yield pd.DataFrame(
                breakpoints, columns=["station_id", "number", "depth", "shift"]
            )

    series = build_temperature_series(readings, "anomaly")
    breakpoints = series.mapInPandas(
        detect_breakpoints, "station_id string, number int, depth int, shift double"
    )
    month_index = col("number")
    return breakpoints.select(
        "station_id",
        month_index_to_year(month_index).alias("year"),
        month_index_to_month(month_index).alias("month"),
        "depth",
        "shift",
    )


def binary_segmentation(
    values: np.ndarray, min_shift: float, min_gain: float = 0.0
) -> list[tuple[int, int, float]]:
    """Find mean shifts by recursively splitting ``values`` at the point that explains the most variance.

    A split requires the two means to differ by at least ``min_shift`` and must reduce the sum of squares by at least
    ``min_gain``. Each is returned as (index of the first value after it, depth, mean after minus mean before).
    """
    breakpoints, segments = [], [(0, len(values), 1)]
    while segments:
        start, end, depth = segments.pop()
        length = end - start
        if length < 2 * MIN_SEGMENT_MONTHS:
            continue
        n_before = np.arange(MIN_SEGMENT_MONTHS, length - MIN_SEGMENT_MONTHS + 1)
        sum_before = np.cumsum(values[start:end] - values[start:end].mean())[
            n_before - 1
        ]
        shifts = -sum_before * length / (n_before * (length - n_before))
        gains = -sum_before * shifts
        # Pick the earliest split when gains are tied within floating-point error.
        best = np.argmax(gains >= gains.max() * (1 - 1e-12))
        if round(abs(shifts[best]), 9) >= min_shift and gains[best] >= min_gain:
            split_index = start + n_before[best]
            breakpoints.append((split_index, depth, shifts[best]))
            segments += [(start, split_index, depth + 1), (split_index, end, depth + 1)]
    return sorted(breakpoints)
