"""Tests for the fitted models: holdout accuracy, data leakage and recovery of synthetic ground truth."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, crc32, median, when

from stationlake.functions.geo import grid_cell
from stationlake.models import clusters
from stationlake.models.forecast import forecast_temperature
from stationlake.models.homogenize import homogenize_temperatures
from stationlake.models.imputation import impute_mean_temperature
from stationlake.models.maps import interpolated_weather_maps
from stationlake.models.place_climate import place_climate_model
from stationlake.operators.stations import located_stations
from stationlake.queries import modelling
from stationlake.sources.stored_table import StoredTable
from stationlake.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    catalog,
    make_df,
    measured,
    make_reading,
    record,
    collect_sorted_rows,
    run_plain_sql,
    run_sql,
    settings,
)

KEY = ["station_id", "year", "month"]


def halve_temperatures(readings, condition):
    """Halve plausible ``tavg`` values where ``condition`` holds, so they change but stay in the valid range."""
    tavg = col("tavg")
    perturbed = when(condition & tavg.between(-90, 60), tavg / 2).otherwise(tavg)
    return readings.withColumn("tavg", perturbed.cast("decimal(18,4)"))


def test_imputation_covers_eligible_months(spark, any_dir):
    months = (
        run_plain_sql(any_dir, "plausible_means")
        .to_pandas()
        .dropna(subset=["tmin", "tmax"])
    )
    expected = months[months.tavg.isna() | (months.year % 5 == 0)]
    merged = (
        modelling.impute_mean_temperature(spark, any_dir)
        .toPandas()
        .merge(expected, "outer", KEY, validate="1:1")
    )
    assert len(merged) == len(expected) and np.isfinite(merged.predicted).all()
    assert (merged.role == np.where(merged.tavg.isna(), "imputed", "test")).all()
    assert merged.observed.to_numpy() == pytest.approx(
        merged.tavg.to_numpy(), abs=1e-9, nan_ok=True
    )


def test_imputation_beats_midpoint_baseline_without_test_set_leakage(spark, data_dir):
    readings = read_table(spark, data_dir, "readings")
    model, perturbed_model = (
        impute_mean_temperature(df)
        for df in (readings, halve_temperatures(readings, col("year") % 5 == 0))
    )
    errors = model.errors.first()
    assert errors.model_error < 0.9 * errors.baseline_error
    assert_same_rows(
        model.predictions.drop("observed"), perturbed_model.predictions.drop("observed")
    )


def test_forecast_covers_stations_with_recent_history(spark, any_dir):
    months = run_plain_sql(any_dir, "plausible_means").to_pandas()
    recent = (
        months.query("2011 <= year <= 2020")
        .groupby(["station_id", "month"])
        .tavg.agg(["mean", "count"])
    )
    recent = (
        recent.query("count >= 5")
        .groupby("station_id")
        .filter(lambda group: len(group) == 12)
        .reset_index()
    )
    expected = recent.merge(pd.DataFrame({"year": [2021, 2022, 2023]}), "cross").merge(
        months, "left", KEY
    )
    merged = (
        modelling.forecast_temperature(spark, any_dir)
        .toPandas()
        .merge(expected, "outer", KEY, validate="1:1")
    )
    assert len(merged) == len(expected) and np.isfinite(merged.predicted).all()
    assert merged.baseline.to_numpy() == pytest.approx(
        merged["mean"].to_numpy(), abs=1e-9
    )
    assert merged.observed.to_numpy() == pytest.approx(
        merged.tavg.to_numpy(), abs=1e-9, nan_ok=True
    )


def test_forecast_beats_baseline_without_future_data_leakage(spark, data_dir):
    readings = read_table(spark, data_dir, "readings")
    model = forecast_temperature(readings)
    history_only_model = forecast_temperature(readings.where("year <= 2020"))
    errors = model.errors.first()
    assert errors.model_error < errors.baseline_error
    assert_same_rows(
        model.predictions.drop("observed"),
        history_only_model.predictions.drop("observed"),
    )


def test_forecast_extrapolates_seasonality_and_trend(spark):
    rows = [
        make_reading("A", 2000 + year, month, month + 0.1 * year)
        for year in range(24)
        for month in range(1, 13)
    ]
    assert forecast_temperature(
        make_df(spark, "readings", rows)
    ).errors.first().model_error == pytest.approx(0, abs=1e-6)


def test_forecast_uses_earliest_years(spark, data_dir):
    readings = read_table(spark, data_dir, "readings")
    full, truncated = (
        forecast_temperature(df).predictions
        for df in (readings, readings.where("year > 1990"))
    )
    assert (
        full.join(truncated, KEY)
        .agg(avg(F.abs(full.predicted - truncated.predicted)))
        .first()[0]
        > 0.01
    )


def test_place_climate_covers_every_located_station_and_place(spark, any_dir):
    annual_means_sql = """
        select station_id, avg(mean) as mean
        from (select station_id, month, avg(tavg) as mean from readings
              where tavg between -90 and 60 and month between 1 and 12 group by all)
        group by all having count(*) = 12
    """
    stations = (
        run_sql(any_dir, annual_means_sql)
        .to_pandas()
        .merge(run_plain_sql(any_dir, "located_stations").to_pandas())
    )
    places = run_sql(
        any_dir,
        "select place_id from places where abs(latitude) <= 90 and abs(longitude) <= 180",
    )
    expected = [("station", *row) for row in zip(stations.station_id, stations["mean"])]
    expected += [
        ("place", str(place_id), None) for (place_id,) in collect_sorted_rows(places)
    ]
    result = modelling.place_climate_model(spark, any_dir)
    assert_same_rows(
        result.drop("predicted"),
        make_df(spark, "kind string, target_id string, observed double", expected),
    )
    assert np.isfinite(result.toPandas().predicted).all()


def test_place_climate_beats_baseline_without_target_leakage(spark, data_dir):
    readings, *dimension_tables = read_tables(
        spark, data_dir, "readings", "station_catalog", "places"
    )
    model = place_climate_model(readings, *dimension_tables)
    errors = model.errors.first()
    assert errors.model_error < 0.25 * errors.baseline_error
    station = model.predictions.where("kind = 'station'").first()
    perturbed_model = place_climate_model(
        halve_temperatures(readings, col("station_id") == station.target_id),
        *dimension_tables,
    )
    perturbed = perturbed_model.predictions.where(
        col("target_id") == station.target_id
    ).first()
    assert (
        perturbed.observed != station.observed
        and perturbed.predicted == pytest.approx(station.predicted, abs=1e-9)
    )


def test_cluster_inertia_is_no_worse_than_binning_by_mean_temperature(
    spark, data_dir, tmp_path
):
    def compute_inertia(groups: list[np.ndarray]) -> float:
        return sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups)

    result = modelling.climate_clusters(spark, data_dir, str(tmp_path))
    stations = (
        run_plain_sql(data_dir, "temperature_profiles")
        .to_pandas()
        .merge(result.toPandas(), "outer")
    )
    profiles = np.stack(stations.profile)
    groups = [profiles[stations.cluster == cluster] for cluster in range(8)]
    nearest = np.argmin(
        [np.linalg.norm(profiles - group.mean(axis=0), axis=1) for group in groups],
        axis=0,
    )
    assert stations.mean_tavg.to_numpy() == pytest.approx(
        profiles.mean(axis=1), abs=1e-9
    )
    assert (nearest == stations.cluster).mean() >= 0.99
    assert compute_inertia(groups) <= compute_inertia(
        np.array_split(profiles[stations.mean_tavg.argsort()], 8)
    )

    centres = StoredTable(spark, str(tmp_path), clusters.CLUSTER_CENTRES_SCHEMA).read()
    new_station = make_df(
        spark,
        "station_id string, profile array<double>",
        [("new", groups[3].mean(axis=0))],
    )
    assert clusters.assign_clusters(new_station, centres).first().cluster == 3


def test_clusters_are_refitted_until_assignments_converge(spark):
    # These profiles are so close together that the initial fit treats its centres as converged after one iteration.
    points = np.random.default_rng(1).normal(0, 1e-3, (300, 12))
    rows = [(f"{i:03d}", profile) for i, profile in enumerate(points)]
    profiles = make_df(spark, "station_id string, profile array<double>", rows)
    assignments = clusters.assign_clusters(
        profiles, clusters.fit_cluster_centres(profiles)
    )
    labels = np.array([row[-1] for row in collect_sorted_rows(assignments)])
    centres = np.array([points[labels == label].mean(axis=0) for label in range(8)])
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1) == labels
        )
        >= 0.99
    )


def test_identical_profiles_share_a_cluster_in_small_dataset(spark):
    rows = [(name, [value] * 12) for name, value in zip("abc", (1.0, 1.0, 7.0))]
    profiles = make_df(spark, "station_id string, profile array<double>", rows)
    a, b, c = collect_sorted_rows(
        clusters.assign_clusters(profiles, clusters.fit_cluster_centres(profiles))
    )
    assert a[2] == b[2] != c[2]


def test_homogenization_corrects_station_breakpoints_and_preserves_regional_shifts(
    spark, caplog
):
    caplog.set_level("INFO", "stationlake")
    rng = np.random.default_rng(7)
    months = np.arange(480)
    regional_signal = (
        10 * np.sin(months * np.pi / 6) + rng.normal(0, 1.5, 480) + 2 * (months >= 200)
    )
    breakpoints = {
        "S0": {120: 2.0, 300: -1.2},
        "S1": {130: 1.5},
        "S2": {360: -3.0},
        "S3": {100: 1.0, 200: -1.0},
    }
    positions = {f"S{i}": (50 + i / 20, 8) for i in range(12)}
    positions |= {"remote": (-50, 8), "lost": (None, None)}
    rows, expected = [], []
    for station in positions:
        offset = sum(
            (
                shift * (months < month)
                for month, shift in breakpoints.get(station, {}).items()
            ),
            np.zeros(480),
        )
        values = (
            regional_signal
            - offset
            + rng.normal(0, 0.3, 480)
            + 25 * (rng.random(480) < 0.005)
        )
        rows += [
            make_reading(station, 1980 + month // 12, month % 12 + 1, values[month])
            for month in months
        ]
        expected += [
            (station, 1980 + month // 12, month % 12 + 1, offset[month])
            for month in months
        ]

    stations = catalog(
        spark, [record(station, *position) for station, position in positions.items()]
    )
    result = homogenize_temperatures(
        make_df(spark, "readings", rows), stations
    ).toPandas()
    merged = result.merge(
        pd.DataFrame(expected, columns=[*KEY, "offset"]), validate="1:1"
    )
    assert len(merged) == len(rows)
    assert (merged.adjustment - merged.offset).abs().groupby(
        merged.station_id
    ).mean().max() < 0.1
    assert not merged.adjustment[~merged.station_id.isin(breakpoints)].any()
    assert merged.homogenized_tavg.to_numpy() == pytest.approx(
        (merged.tavg + merged.adjustment).to_numpy(), abs=1e-8
    )

    assert caplog.records[-1].args[0] >= 2
    homogenized = [
        make_reading(*row)
        for row in result[[*KEY, "homogenized_tavg"]].itertuples(index=False)
    ]
    assert (
        homogenize_temperatures(make_df(spark, "readings", homogenized), stations)
        .where("adjustment != 0")
        .isEmpty()
    )


def test_maps_estimate_unobserved_cells_with_calibrated_uncertainty(spark):
    rng = np.random.default_rng(8)
    latitude, longitude = (
        axis.ravel() for axis in np.mgrid[-85.0:90:10, -175.0:180:10]
    )
    lat_rad, lon_rad = np.radians([latitude, longitude])
    points = 6371 * np.column_stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
    covariance = 4 * np.exp(-np.linalg.norm(points[:, None] - points, axis=2) / 2500)
    climatology = 28 - 45 * (latitude / 90) ** 2
    ground_truth = climatology + rng.multivariate_normal(
        np.zeros(648), covariance, 120, method="cholesky"
    )

    cells = np.repeat(rng.choice(648, 200, replace=False), 2)
    station_elevations = rng.integers(0, 3000, len(cells))
    stations = [
        record(str(n), latitude[cell], longitude[cell], station_elevations[n])
        for n, cell in enumerate(cells)
    ]
    values = (
        ground_truth[:, cells]
        - 0.0065 * station_elevations
        + rng.normal(0, 0.5, (120, len(cells)))
    )
    rows = [
        make_reading(str(n), 2000 + month // 12, month % 12 + 1, value)
        for (month, n), value in np.ndenumerate(values)
    ]

    cell_elevations = rng.integers(0, 3000, 648)
    terrain = make_df(
        spark,
        "terrain_points",
        list(zip(range(648), latitude, longitude, cell_elevations)),
    )
    maps = interpolated_weather_maps(
        make_df(spark, "readings", rows), catalog(spark, stations), terrain, degrees=10
    )
    maps = (
        maps.toArrow()
        .to_pandas()
        .sort_values(["year", "month", "cell_lat", "cell_lon"])
    )
    error = maps.tavg - (ground_truth - 0.0065 * cell_elevations).ravel()
    unobserved = np.tile(~np.isin(range(648), cells), 120)
    assert np.isfinite(maps.tavg).all() and maps.prcp.isna().all()
    assert error[unobserved].std() < 0.7 * 2
    assert error[~unobserved].std() < 0.4
    for mask in (unobserved, ~unobserved):
        assert (error / maps.tavg_sd)[mask].std() == pytest.approx(1, abs=0.15)


def test_one_degree_maps_are_accurate_at_held_out_stations(spark, data_dir):
    readings, stations, terrain = read_tables(
        spark, data_dir, "readings", "station_catalog", "terrain_points"
    )
    is_held_out = crc32("station_id") % 5 == 0
    maps = interpolated_weather_maps(readings.where(~is_held_out), stations, terrain)
    held_out = (
        located_stations(stations, "elevation")
        .where(is_held_out)
        .select("*", *grid_cell(1))
    )
    observed = readings.where("tavg between -90 and 60").join(held_out, "station_id")
    at_sea_level = [
        df.withColumn("level", df.tavg + 0.0065 * df.elevation)
        for df in (observed, maps)
    ]
    error = F.abs(at_sea_level[0].level - at_sea_level[1].level)
    joined = at_sea_level[0].join(
        at_sea_level[1], ["cell_lat", "cell_lon", "year", "month"]
    )
    n_compared, median_error = joined.agg(count(error), median(error)).first()
    assert n_compared > 5000 and median_error < 1


def test_maps_have_no_gaps_on_edge_cases(spark, odd_dir):
    maps = modelling.interpolated_weather_maps(spark, odd_dir).toPandas()
    coordinates = collect_sorted_rows(
        run_plain_sql(odd_dir, "located_stations"), "latitude", "longitude"
    )
    cells = {
        (min(latitude // 1, 89), (longitude + 180) % 360 // 1 - 180)
        for latitude, longitude in coordinates
    }
    assert {*zip(maps.cell_lat, maps.cell_lon)} == cells
    assert (maps.groupby(["year", "month"]).size() == len(cells)).all()
    assert np.isfinite(maps.to_numpy()).all() and (
        maps[["prcp", "tavg_sd", "prcp_sd"]] >= 0
    ).all(axis=None)


def make_dense_network(spark, n_stations: int, n_months: int):
    """Return pseudorandom temperature readings and a catalog for stations on a one-degree grid, 20 per row."""
    readings = spark.range(n_stations * n_months).selectExpr(
        f"string(id div {n_months}) as station_id",
        f"int(1980 + id % {n_months} div 12) as year",
        "int(id % 12 + 1) as month",
        "cast(pmod(hash(id), 100000) / 1e5 as decimal(18,4)) as tavg",
        "cast(null as decimal(18,4)) as prcp",
    )
    return readings, catalog(
        spark, [record(str(n), n // 20 + 0.3, n % 20 + 0.4) for n in range(n_stations)]
    )


def test_homogenization_does_not_shuffle_series_per_neighbour(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
        spark
    ) as metrics:
        assert (
            homogenize_temperatures(*make_dense_network(spark, 800, 480))
            .where("adjustment = 0")
            .count()
            == 800 * 480
        )
    assert metrics["shuffled_bytes"] < 16 * 8 * 800 * 480


def test_maps_do_not_shuffle_series_per_station_pair(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
        spark
    ) as metrics:
        assert (
            interpolated_weather_maps(
                *make_dense_network(spark, 400, 120), k=48
            ).count()
            == 400 * 120
        )
    assert metrics["shuffled_bytes"] < 16 * 8 * 400 * 120
