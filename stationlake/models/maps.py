"""Build gap-free monthly land maps with per-cell uncertainty using local regression kriging.

1. For each calendar month, regress each measure on latitude and elevation.
2. For each decade, find each cell's nearest stations among those that reported the measure in that decade.
3. Fit a variogram to the residuals of station pairs that are neighbours of the same cell.
4. For each month, estimate each cell from its reporting stations, weighted by the fitted covariance model.

A task processes one decade of one small tile of cells, so its size is independent of the network and grid sizes.
For both fitting and estimation, a series is shuffled once to each tile that needs it.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from stationlake.functions.common import rounded
from stationlake.functions.geo import (
    EARTH_RADIUS_KM,
    cartesian_point,
    has_valid_coordinates,
    grid_cell,
)
from stationlake.functions.periods import (
    to_month_index,
    month_index_to_month,
    month_index_to_year,
)
from stationlake.models.linear import (
    compute_gram_matrices,
    predict,
    solve_normal_equations,
)
from stationlake.models.place_climate import plausible_elevation, terrain_features
from stationlake.operators.monthly import (
    explode_non_null_months,
    plausible_temperature,
    precipitation_amount,
    build_monthly_array,
    build_year_grid,
)
from stationlake.operators.nearest import nearest_join
from stationlake.operators.skew import bloom_filter_by_key
from stationlake.operators.stations import located_stations
from stationlake.workspace import (
    checkpoint,
    repartition_across_cores,
    materialise_to_parquet,
)

MAPPED_MEASURES = ("tavg", "prcp")
MONTHS_PER_PERIOD = 120
TILE_CELLS = 12
TILE_KEY = ("tile", "period")
DISTANCE_BINS_PER_DOUBLING = 3
CANDIDATE_RANGES_KM = np.geomspace(20, 20_000, 120)
MIN_NUGGET_FRACTION = 1e-3


@dataclass(frozen=True)
class CovarianceModel:
    """Exponential residual covariance with partial sill ``shared``, range ``range_km`` and nugget ``station``."""

    shared: float
    range_km: float
    station: float

    def at(self, distance_km: np.ndarray) -> np.ndarray:
        """Return the covariance between two locations at a straight-line distance of ``distance_km``."""
        return self.shared * np.exp(-distance_km / self.range_km)


def interpolated_weather_maps(
    readings: DataFrame,
    catalog: DataFrame,
    terrain: DataFrame | None = None,
    degrees: int = 1,
    k: int = 12,
) -> DataFrame:
    """Estimate ``tavg`` and ``prcp`` with standard errors for each land cell and each month with a located reading.

    Cells come from :func:`land_cells`, and each is estimated at its centre from up to ``k`` stations.
    ``n_stations`` is the larger station count of the two measures. A measure that no station reports is null.
    Standard errors ignore regression uncertainty, so they are underestimated at latitudes far beyond all stations.
    """
    if degrees < 1 or 90 % degrees or not 1 <= k <= 48:
        raise ValueError(
            f"Cells must divide 90 degrees and use 1 to 48 stations, not {degrees} and {k}."
        )
    stations = located_stations(catalog, "elevation")
    cells = materialise_to_parquet(land_cells(stations, terrain, degrees))
    years = build_year_grid(
        readings,
        tavg=plausible_temperature(),
        prcp=precipitation_amount().cast("double"),
    )
    years = checkpoint(years.join(stations, "station_id"))
    any_measure = build_monthly_array("coalesce(tavg[{index}], prcp[{index}])")
    months = explode_non_null_months(
        years.withColumn("either", any_measure), "either", *MAPPED_MEASURES
    )
    # Safe to collect to the driver: there are fewer than 120,000 distinct months.
    month_indices = months.select(to_month_index()).distinct().toArrow()[0].to_numpy()

    trends = {name: _fit_trend(months, name) for name in MAPPED_MEASURES}
    series = materialise_to_parquet(_build_residual_series(months, trends))
    tile_y, tile_x = (
        floor(col(axis) / (TILE_CELLS * degrees)) for axis in ("cell_lat", "cell_lon")
    )
    neighbours = materialise_to_parquet(
        _find_nearest_series(cells, series, k)
    ).withColumn("tile", tile_y * 1000 + tile_x)
    tile_series = _replicate_series_to_tiles(neighbours, series)
    estimates = _krige_residuals(
        neighbours,
        tile_series,
        _fit_covariances(neighbours, tile_series, series),
        month_indices,
    )
    maps = (
        estimates.withColumns(
            {
                "year": month_index_to_year(col("number")),
                "month": month_index_to_month(col("number")),
            }
        )
        .withColumn("latitude", col("cell_lat") + degrees / 2)
        .withColumns({name: trend + col(name) for name, trend in trends.items()})
        .withColumn("prcp", when(col("prcp") < 0, 0.0).otherwise(col("prcp")))
    )
    values = (
        rounded(column).alias(column)
        for name in MAPPED_MEASURES
        for column in (name, f"{name}_sd")
    )
    return maps.select(
        "cell_lat",
        "cell_lon",
        "year",
        "month",
        rounded("elevation").alias("elevation"),
        "n_stations",
        *values,
    )


def land_cells(
    stations: DataFrame, terrain: DataFrame | None, degrees: int
) -> DataFrame:
    """Return the cells that contain a station or a ``terrain`` point, with their centre and ``elevation``.

    Elevation is the mean over distinct terrain points, falling back to the station mean and then to sea level.
    """
    station_points = stations.select(
        "latitude", "longitude", plausible_elevation().alias("of_station")
    )
    terrain_points = (stations.limit(0) if terrain is None else terrain).filter(
        has_valid_coordinates()
    )
    terrain_points = terrain_points.groupBy("latitude", "longitude").agg(
        avg(plausible_elevation()).alias("of_ground")
    )
    return (
        station_points.unionByName(terrain_points, allowMissingColumns=True)
        .groupBy(*grid_cell(degrees))
        .agg(coalesce(avg("of_ground"), avg("of_station"), lit(0.0)).alias("elevation"))
        .withColumns(
            {
                "latitude": col("cell_lat") + degrees / 2,
                "longitude": col("cell_lon") + degrees / 2,
            }
        )
    )


def _fit_trend(months: DataFrame, measure: str) -> Column:
    features = terrain_features()
    calendar_month = col("month") - 1
    grams = compute_gram_matrices(months, features, col(measure), calendar_month, 12)
    # Calendar months with no data fall back to the regression pooled over all months.
    return predict(
        [
            solve_normal_equations(gram if gram.any() else grams.sum(axis=0))
            for gram in grams
        ],
        features,
        calendar_month,
    )


def _build_residual_series(months: DataFrame, trends: dict[str, Column]) -> DataFrame:
    """Return one row per station, ``measure`` and ``period`` with an ``id``, a ``point`` and monthly residuals."""
    residuals = create_map(
        *(
            part
            for name, trend in trends.items()
            for part in (lit(name), col(name) - trend)
        )
    )
    period = floor(to_month_index() / MONTHS_PER_PERIOD).cast("int").alias("period")
    entry = struct((to_month_index() % MONTHS_PER_PERIOD).alias("slot"), "residual")
    return (
        months.select("*", explode(residuals).alias("measure", "residual"))
        .dropna(subset="residual")
        .groupBy("station_id", "latitude", "longitude", "measure", period)
        .agg(collect_list(entry).alias("months"))
        .select("measure", "period", cartesian_point().alias("point"), "months")
        .withColumn("id", monotonically_increasing_id())
    )


def _find_nearest_series(cells: DataFrame, series: DataFrame, k: int) -> DataFrame:
    """Return the ``id``, ``rank`` and ``distance`` of the nearest series for each cell, measure and period.

    Measure and period are encoded as a fourth coordinate, spaced wider than the Earth's diameter, so a single
    nearest-neighbour join handles every combination.
    """
    layer = col("period") * len(MAPPED_MEASURES) + array_position(
        lit(list(MAPPED_MEASURES)), col("measure")
    )
    point = array_append("point", layer * 4 * EARTH_RADIUS_KM).alias("point")
    # The collected set is small: two measures and at most a thousand periods.
    layers = series.select(collect_set(struct("measure", "period"))).scalar()
    queries = cells.withColumn("layers", layers).select(
        "*", cartesian_point().alias("point"), inline("layers")
    )
    queries = queries.select(
        struct("cell_lat", "cell_lon", "elevation", "measure", "period").alias("id"),
        point,
    )
    matches = nearest_join(
        queries, series.select("id", point), k, rounded, within=3 * EARTH_RADIUS_KM
    )
    return matches.select(
        "query_id.*", "rank", col("target_id").alias("id"), "distance"
    )


def _replicate_series_to_tiles(neighbours: DataFrame, series: DataFrame) -> DataFrame:
    """Replicate each series, as flat arrays, to every tile that uses it. In a dense network most series are unused."""
    required_keys = materialise_to_parquet(
        neighbours.select(*TILE_KEY, "id").distinct()
    )
    flattened = series.select("id", "point", "months.slot", "months.residual")
    return required_keys.join(
        bloom_filter_by_key(flattened, required_keys, ["id"]), "id"
    )


def _cogroup_by_tile(
    df: DataFrame, tile_series: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    left, right = (
        repartition_across_cores(side, *TILE_KEY).groupBy(*TILE_KEY)
        for side in (df, tile_series)
    )
    return left.cogroup(right).applyInArrow(func, schema)


def _residuals_and_points(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return residual and coordinate matrices with one row per series and NaN for missing months.

    An extra final row is padding for cells with missing neighbours.
    """
    slots, values = (series[name].combine_chunks() for name in ("slot", "residual"))
    residuals = np.full((len(series) + 1, MONTHS_PER_PERIOD), np.nan)
    residuals[pc.list_parent_indices(slots).to_numpy(), slots.flatten().to_numpy()] = (
        values.flatten().to_numpy()
    )
    return residuals, np.vstack([*series["point"].to_numpy(), np.zeros(3)])


def _compute_semivariance_sums(pairs: pa.Table, series: pa.Table) -> pa.Table:
    """Compute each pair's distance, overlapping month count ``n`` and sum of half the squared differences."""
    residuals, points = _residuals_and_points(series)
    left, right = (
        pc.index_in(pairs[column], series["id"].combine_chunks()).to_numpy()
        for column in ("id", "other")
    )
    semivariances = (residuals[left] - residuals[right]) ** 2 / 2
    distance_km = np.linalg.norm(points[left] - points[right], axis=1)
    n = np.isfinite(semivariances).sum(axis=1)
    return pa.table(
        {
            "measure": pairs["measure"],
            "km": distance_km,
            "n": n,
            "half_squares": np.nansum(semivariances, axis=1),
        }
    )


def _fit_covariances(
    neighbours: DataFrame, tile_series: DataFrame, series: DataFrame
) -> dict[str, CovarianceModel]:
    """Fit a covariance model to each measure's empirical semivariogram.

    Each cell's nearest series is paired with the cell's other series. Pairs are deduplicated and assigned to the
    lowest-numbered tile that contains them.
    """
    pair_key = least("nearest", "other").alias("id"), greatest(
        "nearest", "other"
    ).alias("other")
    pairs = (
        neighbours.groupBy(*TILE_KEY, "cell_lat", "cell_lon", "measure")
        .agg(
            min_by("id", "rank").alias("nearest"),
            expr("collect_list(id) filter (where rank > 1) as ids"),
        )
        .withColumn("other", explode("ids"))
        .groupBy("measure", "period", *pair_key)
        .agg(F.min("tile").alias("tile"))
    )
    n = F.sum("n")
    distance_bins = (
        _cogroup_by_tile(
            pairs,
            tile_series,
            _compute_semivariance_sums,
            "measure string, km double, n bigint, half_squares double",
        )
        .filter(col("n") > 0)
        .groupBy("measure", floor(DISTANCE_BINS_PER_DOUBLING * log2(col("km") + 1)))
        .agg(
            array(F.sum(col("km") * col("n")) / n, n, F.sum("half_squares") / n).alias(
                "figures"
            )
        )
        .collect()
    )
    variances = (
        series.select("measure", inline("months"))
        .groupBy("measure")
        .agg(avg(col("residual") ** 2))
    )
    return {
        name: _fit_variogram(
            max(variance, 1e-9),
            [row.figures for row in distance_bins if row.measure == name],
        )
        for name, variance in variances.collect()
    }


def _fit_variogram(
    variance: float, distance_bins: list[list[float]]
) -> CovarianceModel:
    """Fit a variogram by least squares on relative errors, favouring the close pairs that dominate an estimate."""
    distance_km, n, semivariances = np.reshape(distance_bins, (-1, 3)).T
    weight = n / np.maximum(semivariances, MIN_NUGGET_FRACTION * variance) ** 2
    decay = np.exp(-distance_km / CANDIDATE_RANGES_KM[:, None])
    observed = variance - semivariances
    partial_sills = decay @ (weight * observed) / np.maximum(decay**2 @ weight, 1e-300)
    partial_sills = partial_sills.clip(0, (1 - MIN_NUGGET_FRACTION) * variance)
    best = ((partial_sills[:, None] * decay - observed) ** 2 @ weight).argmin()
    return CovarianceModel(
        partial_sills[best], CANDIDATE_RANGES_KM[best], variance - partial_sills[best]
    )


def _krige_residuals(
    neighbours: DataFrame,
    tile_series: DataFrame,
    covariances: dict[str, CovarianceModel],
    month_indices: np.ndarray,
) -> DataFrame:
    """Return the kriged residuals for each cell and month index (``number``)."""

    def estimate_tile(neighbours: pa.Table, series: pa.Table) -> pa.Table:
        return _krige_tile(neighbours, series, covariances, month_indices)

    fields = ", ".join(f"{name} double, {name}_sd double" for name in MAPPED_MEASURES)
    schema = f"cell_lat int, cell_lon int, elevation double, number bigint, n_stations bigint, {fields}"
    return _cogroup_by_tile(neighbours, tile_series, estimate_tile, schema)


def _krige_tile(
    neighbours: pa.Table,
    series: pa.Table,
    covariances: dict[str, CovarianceModel],
    month_indices: np.ndarray,
) -> pa.Table:
    residuals, points = _residuals_and_points(series)
    period_months = month_indices[
        month_indices // MONTHS_PER_PERIOD == neighbours["period"][0].as_py()
    ].astype(np.int64)

    cell_keys = (
        neighbours["cell_lat"].to_numpy() * 1000 + neighbours["cell_lon"].to_numpy()
    )
    _, first_rows, cell = np.unique(cell_keys, return_index=True, return_inverse=True)
    rank = neighbours["rank"].to_numpy() - 1
    row = pc.index_in(neighbours["id"], series["id"].combine_chunks()).to_numpy()
    repeated_rows = first_rows.repeat(len(period_months))
    columns = {
        name: neighbours[name].take(repeated_rows)
        for name in ("cell_lat", "cell_lon", "elevation")
    }
    columns |= {"number": np.tile(period_months, len(first_rows)), "n_stations": 0}
    for name in MAPPED_MEASURES:
        columns[name] = columns[f"{name}_sd"] = pa.nulls(
            len(columns["number"]), pa.float64()
        )
    for name, model in covariances.items():
        mask = pc.equal(neighbours["measure"], name).to_numpy()
        series_idx = np.full((len(first_rows), rank.max() + 1), -1)
        distance_km = np.zeros((len(first_rows), rank.max() + 1))
        series_idx[cell[mask], rank[mask]], distance_km[cell[mask], rank[mask]] = (
            row[mask],
            neighbours["distance"].to_numpy()[mask],
        )
        values = residuals[
            series_idx[:, None], period_months[:, None] % MONTHS_PER_PERIOD
        ]
        columns[name], columns[f"{name}_sd"] = _krige(
            model, points[series_idx], distance_km, values
        )
        columns["n_stations"] = np.maximum(
            columns["n_stations"], np.isfinite(values).sum(axis=2).ravel()
        )
    return pa.table(columns)


def _krige(
    model: CovarianceModel,
    points: np.ndarray,
    distance_km: np.ndarray,
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute estimates and standard errors from ``values`` indexed by cell, month and neighbour (NaN if missing).

    The weights depend only on which neighbours report, so they are solved once per cell and missing-data pattern.
    """
    n_cells, n_months, k = values.shape
    values = values.reshape(-1, k)
    cell = np.arange(n_cells).repeat(n_months)
    present = np.isfinite(values)
    _, first_rows, pattern_idx = np.unique(
        cell << k | present @ (1 << np.arange(k)),
        return_index=True,
        return_inverse=True,
    )
    cell = cell[first_rows]
    present = present[first_rows]
    neighbour_cov = model.at(
        np.linalg.norm(points[:, :, None] - points[:, None], axis=3)
    )[cell]
    cell_cov = model.at(distance_km)[cell] * present
    system = neighbour_cov * (
        present[:, :, None] & present[:, None]
    ) + model.station * np.eye(k)
    weights = np.linalg.solve(system, cell_cov[:, :, None])[:, :, 0]
    std_errors = np.sqrt((model.shared - (weights * cell_cov).sum(axis=1)).clip(min=0))
    return (weights[pattern_idx] * np.nan_to_num(values)).sum(axis=1), std_errors[
        pattern_idx
    ]
