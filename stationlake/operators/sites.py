"""Group stations into sites using single-linkage clustering with a distance threshold.

Station pairs are never materialised. Space is partitioned into cubes small enough that all stations in a cube are
linked, so it is enough to check whether *any* link connects each pair of nearby cubes.
"""

import math
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    greatest,
    lit,
    row_number,
    size,
    sqrt,
    when,
    xxhash64,
)

from stationlake.functions.common import total
from stationlake.functions.geo import (
    AXES,
    EARTH_RADIUS_KM,
    chord_km,
    arc_to_chord,
    cartesian_point,
    has_valid_coordinates,
)
from stationlake.operators.components import connected_components
from stationlake.operators.skew import skew_join
from stationlake.operators.stations import station_dimension
from stationlake.workspace import checkpoint

PROBES_PER_BOX = 32
CUBES_PER_AXIS = 1 << 21


def cluster_station_sites(catalog: DataFrame, link_km: float = 5) -> DataFrame:
    """Assign each station a ``site_id`` (the smallest station id in its cluster) and a ``site_size``.

    Stations at most ``link_km`` apart are linked. A station with no links or no valid coordinates forms its own site.
    """
    max_chord = arc_to_chord(link_km)
    cube_size = max_chord / math.sqrt(3)
    if cube_size * CUBES_PER_AXIS <= 2 * EARTH_RADIUS_KM:
        raise ValueError(
            f"A link of {link_km} km is too short for the cubes to be numbered."
        )
    cube_id = total(
        floor(col("point")[axis] / cube_size) * CUBES_PER_AXIS**axis for axis in AXES
    )
    stations = checkpoint(
        station_dimension(catalog, "latitude", "longitude")
        .select(
            "station_id",
            when(has_valid_coordinates(), cartesian_point()).alias("point"),
        )
        .withColumn("cube", cube_id)
    )
    geolocated = stations.dropna(subset="cube")
    components = connected_components(
        _find_linked_cubes(
            geolocated.select("cube", "point").distinct(), cube_size, max_chord
        )
    )

    cubes = checkpoint(
        geolocated.groupBy("cube")
        .agg(F.min("station_id").alias("first_id"), count("*").alias("size"))
        .join(components.withColumnRenamed("node", "cube"), "cube", "left")
        .withColumn("component", coalesce("component", "cube"))
    )
    sites = cubes.groupBy("component").agg(
        F.min("first_id").alias("site_id"), F.sum("size").alias("site_size")
    )
    site_lookup = skew_join(cubes.select("cube", "component"), sites, ["component"])
    return skew_join(stations.drop("point"), site_lookup, ["cube"], "left").select(
        "station_id",
        coalesce("site_id", "station_id").alias("site_id"),
        coalesce("site_size", lit(1)).alias("site_size"),
    )


def _find_linked_cubes(
    points: DataFrame, box_size: float, max_chord: float
) -> DataFrame:
    """Find the cube pairs ``a`` and ``b`` connected by two points at most ``max_chord`` apart.

    Boxes, initially whole cubes, are compared using a sample of their points. If no link is found and either box
    may have unsampled points, the box size is halved and their sub-boxes are compared, until every pair is resolved.
    """
    neighbour_offsets = expr(
        f"array({', '.join(f'array{offset}' for offset in product((-1, 0, 1), repeat=3))})"
    )
    candidate_pairs = (
        points.select(_point_box_index(2 * box_size).alias("parent_a"))
        .distinct()
        .withColumn("step", explode(neighbour_offsets))
        .select(
            "parent_a",
            array(*(col("parent_a")[axis] + col("step")[axis] for axis in AXES)),
        )
    )
    box_gap = sqrt(
        total(
            greatest(F.abs(col("box_a")[axis] - col("box_b")[axis]) - 1, lit(0)) ** 2
            for axis in AXES
        )
    )
    is_linked = exists(
        "probes_a", lambda a: exists("probes_b", lambda b: chord_km(a, b) <= max_chord)
    )
    is_sample_full = greatest(size("probes_a"), size("probes_b")) == PROBES_PER_BOX

    edges = []
    while True:
        boxes = _sample_box_points(points, box_size)
        compared_pairs = checkpoint(
            candidate_pairs.toDF("parent_a", "parent_b")
            .join(boxes.toDF("b", "parent_b", "box_b", "probes_b"), "parent_b")
            .join(boxes.toDF("a", "parent_a", "box_a", "probes_a"), "parent_a")
            .filter((col("a") < col("b")) & (box_gap * box_size <= max_chord))
            .select(
                "a",
                "b",
                "box_a",
                "box_b",
                is_linked.alias("linked"),
                is_sample_full.alias("has_more"),
            )
        )
        edges.append(compared_pairs.filter("linked").select("a", "b"))
        unresolved_pairs = compared_pairs.filter("has_more and not linked")
        if unresolved_pairs.isEmpty():
            return reduce(DataFrame.union, edges)
        candidate_pairs = checkpoint(
            unresolved_pairs.join(edges[-1], ["a", "b"], "anti").select(
                "box_a", "box_b"
            )
        )
        candidate_boxes = candidate_pairs.select(
            explode(array("box_a", "box_b")).alias("box")
        )
        points = checkpoint(
            skew_join(
                points.withColumn("box", _point_box_index(box_size)),
                candidate_boxes,
                ["box"],
                "semi",
            )
        )
        box_size /= 2


def _point_box_index(box_size: float) -> Column:
    return array(*(floor(col("point")[axis] / box_size) for axis in AXES))


def _sample_box_points(points: DataFrame, box_size: float) -> DataFrame:
    """Return each box of side ``box_size`` with its cube, its parent box (twice the side) and a sample of its points."""
    indexed_points = points.withColumns(
        {"parent": _point_box_index(2 * box_size), "box": _point_box_index(box_size)}
    )
    ranked_points = indexed_points.withColumn(
        "draw", row_number().over(Window.partitionBy("box").orderBy(xxhash64("point")))
    )
    return (
        ranked_points.filter(col("draw") <= PROBES_PER_BOX)
        .groupBy("cube", "parent", "box")
        .agg(collect_list("point"))
    )
