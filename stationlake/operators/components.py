"""Connected components of a graph by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from stationlake.operators.skew import skew_join
from stationlake.workspace import checkpoint, materialise_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with a representative node of its ``component``.

    Each iteration maps every node to the one with the smallest hash among itself and its neighbours. This shrinks
    any graph by a constant fraction, so the iteration count is logarithmic in the length of the longest path.
    """
    mappings = []
    while not mappings or not edges.isEmpty():
        seed = lit(len(mappings))
        min_hash_node = when(
            xxhash64(seed, "a") < xxhash64(seed, "b"), col("a")
        ).otherwise(col("b"))
        candidates = edges.select(
            explode(array("a", "b")).alias("node"), min_hash_node.alias("offer")
        )
        mapping = checkpoint(
            candidates.groupBy("node").agg(
                min_by("offer", xxhash64(seed, "offer")).alias("component")
            )
        )
        mappings.append(mapping)
        contracted = _relabel(_relabel(edges, "a", mapping), "b", mapping).filter(
            col("a") != col("b")
        )
        edges = materialise_to_parquet(
            contracted.select(least("a", "b"), greatest("a", "b"))
            .toDF("a", "b")
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel(mapping, "component", components)
    return components


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = skew_join(
        df, mapping.select("node", "component").toDF(column, "merged"), [column], "left"
    )
    return joined.withColumn(column, coalesce("merged", column)).drop("merged")
