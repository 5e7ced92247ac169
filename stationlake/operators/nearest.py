"""An exact k-nearest-neighbour join that adapts to point density.

A fixed grid degrades to all-pairs comparison in dense areas and finds no candidates for remote points. Instead,
as in range partitioning, a bounded sample of the targets is used to split space into tiles with roughly equal
point counts. Each query first searches its home tile. The k-th distance found there is an upper bound on the true
one, so searching only the other tiles within that distance and ranking all candidates gives an exact result.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    least,
    lit,
    pandas_udf,
    pmod,
    row_number,
    sequence,
    sort_array,
    xxhash64,
)

from stationlake.workspace import checkpoint, repartition_across_cores

TARGETS_PER_TILE = 16_384
SAMPLES_PER_TILE = 32
MAX_SAMPLES = 500_000
QUERIES_PER_SLICE = 10_000
POINTS_PER_LEAF = 128

# Distances are ranked at nine decimal places, so any within this margin of the k-th may still tie with it.
TIE_MARGIN = 2e-9


def nearest_join(
    queries: DataFrame,
    targets: DataFrame,
    k: int,
    transform_distance: Callable[[Column], Column],
    within: float = np.inf,
    exclude_self: bool = False,
) -> DataFrame:
    """Return the ``k`` nearest targets for each query as ``query_id``, ``rank``, ``target_id`` and ``distance``.

    Both inputs need a unique ``id`` and a ``point`` (an array of doubles). ``within`` limits the Euclidean distance,
    and ``transform_distance`` converts it to the distance that is ranked and returned. Ties go to the smaller id.
    With ``exclude_self``, a query never matches the target with the same id.
    """
    search_k = k + exclude_self
    # Among targets with identical coordinates, only those with the smallest ids can be selected.
    rank_at_point = row_number().over(Window.partitionBy("point").orderBy("id"))
    targets = checkpoint(
        targets.select("id", "point", rank_at_point.alias("n"))
        .where(col("n") <= search_k)
        .drop("n")
    )

    n_targets = targets.count()
    fraction = min(SAMPLES_PER_TILE / TARGETS_PER_TILE, MAX_SAMPLES / max(n_targets, 1))
    sample = (
        targets.select("point")
        .sample(fraction, seed=0)
        .limit(2 * MAX_SAMPLES)
        .toArrow()["point"]
    )
    tree = KDTree(
        np.stack(sample.to_numpy()) if len(sample) else np.empty(0), SAMPLES_PER_TILE
    )
    # Tiles grow once the sample size is capped, so split each into enough parts to keep the task size constant.
    search = partial(
        _search,
        k=search_k,
        parts=math.ceil(SAMPLES_PER_TILE / fraction / TARGETS_PER_TILE),
    )
    queries = queries.select("id", "point", lit(within + TIE_MARGIN).alias("radius"))
    if len(tree.leaves) == 1:
        candidates = search(
            checkpoint(queries.withColumn("tile", lit(0))),
            targets.withColumn("tile", lit(0)),
        )
    else:
        broadcast_tree = queries.sparkSession.sparkContext.broadcast(
            cloudpickle.dumps(tree)
        )
        queries, targets = (
            checkpoint(_assign_home_tile(df, broadcast_tree))
            for df in (queries, targets)
        )
        home_candidates = checkpoint(search(queries, targets))
        candidates = home_candidates.union(
            search(
                checkpoint(
                    _expand_to_nearby_tiles(
                        queries, home_candidates, broadcast_tree, search_k
                    )
                ),
                targets,
            )
        )

    candidates = candidates.withColumn("distance", transform_distance(col("distance")))
    if exclude_self:
        candidates = candidates.where(col("query_id") != col("target_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "target_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "target_id", "distance"
    ).where(col("rank") <= k)


def _assign_home_tile(df: DataFrame, broadcast_tree: Broadcast) -> DataFrame:
    @pandas_udf("int")
    def find_home_tile(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tree = cloudpickle.loads(broadcast_tree.value)
        return (pd.Series(tree.home_leaves(np.stack(points))) for points in batches)

    return df.withColumn("tile", find_home_tile("point"))


def _expand_to_nearby_tiles(
    queries: DataFrame, candidates: DataFrame, broadcast_tree: Broadcast, k: int
) -> DataFrame:
    """Cap each query's ``radius`` at its ``k``-th candidate distance and emit a row for every other tile in range."""

    @pandas_udf("array<int>")
    def find_tiles_in_radius(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        tree = cloudpickle.loads(broadcast_tree.value)
        for points, radii in batches:
            tiles_per_query = [[] for _ in points]
            for tile, query_indices in tree.leaves_within(
                np.stack(points), radii.to_numpy()
            ):
                for query_index in query_indices:
                    tiles_per_query[query_index].append(tile)
            yield pd.Series(tiles_per_query)

    kth_distance = get(sort_array(collect_list("distance")), k - 1) + TIE_MARGIN
    bounded_queries = queries.join(
        candidates.groupBy(col("query_id").alias("id")).agg(kth_distance.alias("kth")),
        "id",
        "left",
    )
    nearby_tile = explode_outer(
        array_remove(find_tiles_in_radius("point", "radius"), col("tile"))
    ).alias("tile")
    capped_queries = bounded_queries.withColumn("radius", least("radius", "kth"))
    return capped_queries.select("id", "point", "radius", nearby_tile).dropna(
        subset="tile"
    )


def _search(queries: DataFrame, targets: DataFrame, k: int, parts: int) -> DataFrame:
    """Find each query's nearest targets in each of the ``parts`` of its ``tile``, salting tiles with many queries."""
    # The sample size cap also bounds the number of tiles, so this is safe to broadcast.
    slice_counts = broadcast(
        queries.groupBy("tile").agg(
            ceil(count("*") / QUERIES_PER_SLICE).alias("slices")
        )
    )
    n_slices = col("slices")
    n_parts = lit(parts).cast("bigint")
    group_cols = ("tile", "slice", "part")

    def salt_and_group(
        df: DataFrame,
        salt_col: str,
        n_salts: Column,
        replica_col: str,
        n_replicas: Column,
    ) -> GroupedData:
        df = df.join(slice_counts, "tile").withColumn(
            salt_col, pmod(xxhash64("id"), n_salts)
        )
        df = df.withColumn(replica_col, explode(sequence(lit(0), n_replicas - 1))).drop(
            "slices"
        )
        # Re-alias the columns to avoid ambiguous references when a table is cogrouped with itself.
        return repartition_across_cores(df.toDF(*df.columns), *group_cols).groupBy(
            *group_cols
        )

    query_type, target_type = (
        df.schema["id"].dataType.simpleString() for df in (queries, targets)
    )
    grouped_queries = salt_and_group(queries, "slice", n_slices, "part", n_parts)
    cogrouped = grouped_queries.cogroup(
        salt_and_group(targets, "part", n_parts, "slice", n_slices)
    )
    schema = f"query_id {query_type}, target_id {target_type}, distance double"
    return cogrouped.applyInPandas(
        lambda left, right: _find_nearest_in_tile(left, right, k), schema
    )


def _find_nearest_in_tile(
    queries: pd.DataFrame, targets: pd.DataFrame, k: int
) -> pd.DataFrame:
    matches = []
    if len(queries) and len(targets):
        points = np.stack(queries["point"])
        tree = KDTree(np.stack(targets["point"]), POINTS_PER_LEAF)
        radii = tree.search_radii(points, k, queries["radius"].to_numpy())
        for leaf, indices in tree.leaves_within(points, radii):
            distances = tree.distances(points[indices], leaf)
            rows, cols = np.nonzero(distances <= radii[indices, None])
            matches.append(
                (indices[rows], tree.leaves[leaf][cols], distances[rows, cols])
            )
    if not matches:
        return pd.DataFrame()
    query_indices, target_indices, match_distances = map(np.concatenate, zip(*matches))
    ids = {
        "query_id": queries["id"].values[query_indices],
        "target_id": targets["id"].values[target_indices],
    }
    return pd.DataFrame({**ids, "distance": match_distances})


class KDTree:
    """A k-d tree that splits recursively on the widest axis until each leaf has at most ``leaf_size`` points."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.points = points
        self.leaves: list[np.ndarray] = []
        self._root = self._split(np.arange(len(points)), leaf_size)

    def home_leaves(self, queries: np.ndarray) -> np.ndarray:
        """Return the leaf containing each query. Queries on a boundary go to the upper leaf."""
        leaf_ids = np.zeros(len(queries), dtype=np.int32)
        for leaf, indices in self.leaves_within(queries, np.zeros(len(queries))):
            leaf_ids[indices] = leaf
        return leaf_ids

    def search_radii(
        self, queries: np.ndarray, k: int, within: np.ndarray
    ) -> np.ndarray:
        """Return the radius needed to cover each query's ``k`` nearest points, capped at ``within``."""
        radii = within.copy()
        if len(self.points) < k:
            return radii
        # The first pass searches only each query's own leaf. The second shrinks the radii during traversal.
        for pass_radii in (np.zeros(len(queries)), radii):
            top_k = np.full((len(queries), k), np.inf)
            for leaf, indices in self.leaves_within(queries, pass_radii):
                top_k[indices] = np.partition(
                    np.hstack([top_k[indices], self.distances(queries[indices], leaf)]),
                    k - 1,
                )[:, :k]
                radii[indices] = np.minimum(
                    radii[indices], top_k[indices, k - 1] + TIE_MARGIN
                )
        return radii

    def leaves_within(
        self, queries: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield leaves in ascending order, each with the indices of the queries whose search radius overlaps it."""
        stack = [(self._root, np.arange(len(queries)), np.zeros(queries.shape))]
        while stack:
            node, indices, offsets = stack.pop()
            in_radius = np.linalg.norm(offsets, axis=1) <= radii[indices]
            indices = indices[in_radius]
            offsets = offsets[in_radius]
            if not len(indices):
                continue
            if isinstance(node, int):
                yield node, indices
                continue
            axis, split_value, lower, upper = node
            for child, offset in (
                (upper, split_value - queries[indices, axis]),
                (lower, queries[indices, axis] - split_value),
            ):
                child_offsets = offsets.copy()
                child_offsets[:, axis] = np.maximum(offsets[:, axis], offset)
                stack.append((child, indices, child_offsets))

    def distances(self, queries: np.ndarray, leaf: int) -> np.ndarray:
        """Return the pairwise Euclidean distances between ``queries`` and the points in ``leaf``."""
        leaf_points = self.points[self.leaves[leaf]]
        return np.sqrt(
            sum(np.subtract.outer(a, b) ** 2 for a, b in zip(queries.T, leaf_points.T))
        )

    def _split(self, indices: np.ndarray, leaf_size: int) -> int | tuple:
        if (
            len(indices) <= leaf_size
            or not (extent := np.ptp(self.points[indices], axis=0)).any()
        ):
            self.leaves.append(indices)
            return len(self.leaves) - 1
        axis = extent.argmax()
        values = np.unique(self.points[indices, axis])
        split_value = values[len(values) // 2]
        is_lower = self.points[indices, axis] < split_value
        return (
            axis,
            split_value,
            self._split(indices[is_lower], leaf_size),
            self._split(indices[~is_lower], leaf_size),
        )
