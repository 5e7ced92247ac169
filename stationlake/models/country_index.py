"""Annual temperature index per country, corrected for bias from warm or cold stations opening and closing.

The model is ``temperature = level[year] + offset[station]``. Given the levels, a station's optimal offset is its
mean residual. Substituting it leaves one normal equation per *year*, with an additive term from each station. Spark
aggregates these terms, and each country's small linear system is solved exactly without iterating over the data.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, pmod, struct, xxhash64

from stationlake.operators.monthly import average_complete_years, plausible_temperature
from stationlake.operators.stations import station_dimension
from stationlake.workspace import repartition_across_cores

ZERO_CELSIUS_IN_KELVIN = 273.15
MAX_SHARDS = 256

# Sums per year: station count, departures from station means, weight and weighted temperature, where each
# station's weights sum to 1. Overlap per pair of years: total weight of the stations present in both.
_YEAR_SUM_COLUMNS = ["n_stations", "departure", "weight", "weighted_temperature"]
_EQUATIONS_SCHEMA = f"""
    country string, year int, {", ".join(f"{name} double" for name in _YEAR_SUM_COLUMNS)},
    other_years array<int>, overlaps array<double>
"""


def country_temperature_index(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate ``level_k`` (in kelvin) per country and year by least squares over complete station-years.

    Years connected through shared stations form a block, identified by its first year, ``block_start``. Levels
    are not comparable across blocks. Within a block, station offsets are constrained to have zero mean.
    """
    stations = (
        average_complete_years(readings, plausible_temperature())
        .groupBy("station_id")
        .agg(collect_list(struct("year", "temperature")).alias("years"))
        .join(station_dimension(catalog, "country").dropna(), "station_id")
    )
    shard = pmod(
        xxhash64("station_id"),
        min(readings.sparkSession.sparkContext.defaultParallelism, MAX_SHARDS),
    )
    sharded = stations.select(
        "country", shard.alias("shard"), "years.year", "years.temperature"
    )
    return (
        repartition_across_cores(sharded, "country", "shard")
        .groupBy("country", "shard")
        .applyInPandas(_build_shard_equations, _EQUATIONS_SCHEMA)
        .groupBy("country")
        .applyInPandas(
            _solve_country,
            "country string, year int, n_stations bigint, block_start int, level_k double",
        )
    )


def _build_shard_equations(
    key: tuple, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    """Accumulate a shard's normal equations batch by batch, so memory use depends only on the number of years."""
    years = np.zeros(0, dtype=np.int32)
    sums = np.zeros((0, len(_YEAR_SUM_COLUMNS)))
    overlap = np.zeros((0, 0))
    for batch in batches:
        prev_years = years
        batch_years = np.concatenate(batch["year"].to_list())
        years = np.union1d(prev_years, batch_years)
        indices = np.repeat(
            np.arange(len(batch)), batch["year"].map(len)
        ), years.searchsorted(batch_years)
        present, temperature = np.zeros((2, len(batch), len(years)))
        present[indices], temperature[indices] = 1, np.concatenate(
            batch["temperature"].to_list()
        )
        weight = present / present.sum(axis=1, keepdims=True)
        departure = temperature - present * (weight * temperature).sum(
            axis=1, keepdims=True
        )

        new_sums = np.column_stack(
            [
                term.sum(axis=0)
                for term in (present, departure, weight, weight * temperature)
            ]
        )
        new_overlap = weight.T @ present
        prev_indices = years.searchsorted(prev_years)
        new_sums[prev_indices] += sums
        new_overlap[np.ix_(prev_indices, prev_indices)] += overlap
        sums, overlap = new_sums, new_overlap
    equations = pd.DataFrame(sums, columns=_YEAR_SUM_COLUMNS)
    yield equations.assign(
        country=key[0],
        year=years,
        other_years=[years] * len(years),
        overlaps=list(overlap),
    )


def _solve_country(equations: pd.DataFrame) -> pd.DataFrame:
    sums = equations.groupby("year")[_YEAR_SUM_COLUMNS].sum()
    years = sums.index.to_numpy()
    n_stations, departure, weight, weighted_temperature = sums.to_numpy().T
    overlap = np.zeros((len(years), len(years)))
    for year, other_years, overlaps in zip(
        equations["year"], equations["other_years"], equations["overlaps"]
    ):
        overlap[years.searchsorted(year), years.searchsorted(other_years)] += overlaps

    block_start, prev_block_start = years, None
    while not np.array_equal(block_start, prev_block_start):
        block_start, prev_block_start = (
            np.where(overlap > 0, block_start, years[-1]).min(axis=1),
            block_start,
        )

    level = np.zeros(len(years))
    for start in np.unique(block_start):
        block = block_start == start
        # Levels are only determined up to a constant, so add the zero-mean offset constraint to each equation.
        norm_weight = weight[block] / weight[block].sum()
        matrix = (
            np.diag(n_stations[block])
            - overlap[np.ix_(block, block)]
            + np.outer(n_stations[block], norm_weight)
        )
        mean_temperature = weighted_temperature[block].sum() / weight[block].sum()
        level[block] = np.linalg.solve(
            matrix, departure[block] + n_stations[block] * mean_temperature
        )
    return pd.DataFrame(
        {
            "country": equations["country"].iloc[0],
            "year": years,
            "n_stations": n_stations.astype(np.int64),
            "block_start": block_start,
            "level_k": level + ZERO_CELSIUS_IN_KELVIN,
        }
    )
