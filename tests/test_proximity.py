"""Tests comparing nearest neighbours, connected components and site clustering with brute-force results."""

import numpy as np
import pytest

from stationlake.functions.common import rounded
from stationlake.operators import nearest, neighbours, sites
from stationlake.operators.components import connected_components
from stationlake.queries import proximity
from tests.support import (
    assert_same_rows,
    catalog,
    make_df,
    make_reading,
    record,
    collect_sorted_rows,
    run_plain_sql,
)


def make_skewed_points(
    rng: np.random.Generator, n_points: int, dimensions: int
) -> np.ndarray:
    """Generate points: a third identical, a third tightly clustered and a third on a wide lattice with many distance ties."""
    shape = (n_points // 3, dimensions)
    groups = [np.ones(shape), rng.normal(5, 0.001, shape), rng.integers(-9, 9, shape)]
    return rng.permutation(np.vstack(groups))


@pytest.mark.parametrize(
    "dimensions, within, exclude_self",
    [(3, np.inf, False), (3, 2, True), (12, np.inf, True)],
)
def test_nearest_join_matches_brute_force(
    spark, monkeypatch, dimensions, within, exclude_self
):
    for name, value in {
        "TARGETS_PER_TILE": 64,
        "SAMPLES_PER_TILE": 8,
        "POINTS_PER_LEAF": 6,
    }.items():
        monkeypatch.setattr(nearest, name, value)
    monkeypatch.setattr(nearest, "QUERIES_PER_SLICE", 200)
    rng = np.random.default_rng(4)
    targets = make_skewed_points(rng, 1500, dimensions)
    queries = (
        targets
        if exclude_self
        else np.vstack([targets[:300], rng.normal(0, 200, (300, dimensions))])
    )

    expected = []
    for query_id, query in enumerate(queries):
        distances = np.linalg.norm(targets - query, axis=1).round(9)
        ranked = [
            i
            for i in distances.argsort(kind="stable")[:5]
            if not (exclude_self and i == query_id)
        ][:4]
        expected += [
            (query_id, rank, i, distances[i])
            for rank, i in enumerate(ranked, 1)
            if distances[i] <= within
        ]
    input_dfs = (
        make_df(spark, "id int, point array<double>", list(enumerate(points)))
        for points in (queries, targets)
    )
    actual = nearest.nearest_join(*input_dfs, 4, rounded, within, exclude_self)
    assert_same_rows(
        actual,
        make_df(
            spark, "query_id int, rank int, target_id int, distance double", expected
        ),
    )


def test_nearest_join_bounds_tile_visits_and_task_size_beyond_sample_limit(
    spark, monkeypatch
):
    for name, value in {"TARGETS_PER_TILE": 256, "MAX_SAMPLES": 1200}.items():
        monkeypatch.setattr(nearest, name, value)
    search_stats = []
    original_search = nearest._search

    def search_spy(queries, targets, k, parts):
        max_tile_size = targets.groupBy("tile").count().agg({"count": "max"}).first()[0]
        search_stats.append((queries.count(), max_tile_size / parts))
        return original_search(queries, targets, k, parts)

    monkeypatch.setattr(nearest, "_search", search_spy)
    rng = np.random.default_rng(9)
    mean = rng.uniform(-10, 30, (20_000, 1))
    amplitude = rng.uniform(-15, 15, (20_000, 1))
    profiles = (
        mean
        + amplitude * np.cos(np.arange(12) * np.pi / 6)
        + rng.normal(0, 0.1, (20_000, 12))
    )
    points = make_df(spark, "id int, point array<double>", list(enumerate(profiles)))
    actual = nearest.nearest_join(points, points, 3, rounded, exclude_self=True).filter(
        "query_id < 200"
    )
    expected_ids = [
        np.linalg.norm(profiles - profile, axis=1).argsort()[1:4]
        for profile in profiles[:200]
    ]
    assert [row[2] for row in collect_sorted_rows(actual)] == np.concatenate(
        expected_ids
    ).tolist()
    assert sum(n_visits for n_visits, _ in search_stats) < 2 * len(profiles)
    assert max(n_targets for _, n_targets in search_stats) < 2 * 256


def find_components(edges: list[tuple], nodes: list) -> list[list]:
    """Return the connected components as a sorted list of sorted node lists."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return sorted(
        map(sorted, {id(members): members for members in components.values()}.values())
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(600)]
        + [(-1, -node) for node in range(1, 300)]
        + [(999, 999)]
    )
    edges += np.random.default_rng(5).integers(1000, 1500, (240, 2)).tolist()
    actual = collect_sorted_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)),
        "node",
        "component",
    )
    nodes = sorted({node for edge in edges for node in edge})
    assert [node for node, _ in actual] == nodes
    assert find_components(actual, nodes) == find_components(edges, nodes)
    assert len({component for _, component in actual}) == len(
        find_components(edges, nodes)
    )


def expected_sites(stations: list[tuple]) -> list[tuple]:
    located = [
        row
        for row in stations
        if None not in row and abs(row[1]) <= 90 and abs(row[2]) <= 180
    ]
    latitude, longitude = np.radians([row[1:] for row in located]).T
    haversine = np.sin(np.subtract.outer(latitude, latitude) / 2) ** 2
    haversine += (
        np.outer(np.cos(latitude), np.cos(latitude))
        * np.sin(np.subtract.outer(longitude, longitude) / 2) ** 2
    )
    nearby_pairs = np.argwhere(
        2 * 6371 * np.arcsin(np.sqrt(haversine.clip(max=1))) <= 5
    )
    components = find_components(
        [(located[a][0], located[b][0]) for a, b in nearby_pairs],
        [row[0] for row in stations],
    )
    return sorted(
        (station, members[0], len(members))
        for members in components
        for station in members
    )


def test_station_sites_match_brute_force(spark, any_dir):
    stations = collect_sorted_rows(
        run_plain_sql(any_dir, "station_dimension"),
        "station_id",
        "latitude",
        "longitude",
    )
    assert collect_sorted_rows(
        proximity.station_sites(spark, any_dir)
    ) == expected_sites(stations)


def test_site_clustering_handles_dense_clusters_near_distance_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(sites, "PROBES_PER_BOX", 4)
    rng = np.random.default_rng(6)
    centres = np.cumsum(rng.uniform(0.05, 0.058, 12))
    positions = [
        (centre + a, b)
        for centre in centres
        for a, b in rng.uniform(-0.005, 0.005, (80, 2))
    ]
    positions += [
        (40, 179.99),
        (40, -179.99),
        (89.99, 0),
        (89.99, 180),
        *[(-5, -5)] * 200,
    ]
    stations = [(f"S{i}", *position) for i, position in enumerate(positions)]
    expected = expected_sites(stations)
    assert 5 < len({site for _, site, _ in expected}) < 14
    assert (
        collect_sorted_rows(
            sites.cluster_station_sites(
                catalog(spark, [record(*station) for station in stations])
            )
        )
        == expected
    )


def test_place_interpolation_partition_count_scales_with_sources(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SOURCES_PER_TASK", 5, raising=False)
    places = make_df(
        spark,
        "places",
        [(place_id, "Somewhere", 0.0, 0.0, 0) for place_id in range(100)],
    )
    readings = make_df(
        spark,
        "readings",
        [
            make_reading(name, 2020, 1, tavg)
            for name, tavg in (("A", 1), ("B", 3), ("C", 9))
        ],
    )
    weather = neighbours.interpolate_place_weather(
        places, catalog(spark, [record("A"), record("B"), record("C", 50.0)]), readings
    )
    assert weather.rdd.getNumPartitions() >= 40
    assert collect_sorted_rows(weather) == [
        (place_id, 2020, 1, 2, 2.0, None) for place_id in range(100)
    ]
