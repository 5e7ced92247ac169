"""K-means clustering of stations into climate types, based on their 12 monthly mean temperatures."""

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, avg, col, expr, lit

from stationlake.functions.common import rounded
from stationlake.operators.monthly import (
    compute_monthly_climatology,
    plausible_temperature,
    sum_monthly_array,
    build_monthly_array,
)
from stationlake.workspace import checkpoint

CLUSTER_CENTRES_SCHEMA = "cluster int, centre array<double>"
UNLIMITED_ITERATIONS = 2**31 - 1


def temperature_profiles(readings: DataFrame) -> DataFrame:
    """Compute and checkpoint the ``profile`` (12 monthly means over all years) of each station that has one."""
    return checkpoint(
        compute_monthly_climatology(readings, profile=plausible_temperature())
    )


def fit_cluster_centres(
    profiles: DataFrame, k: int = 8, seed: int = 0, min_stable_fraction: float = 0.99
) -> DataFrame:
    """Fit at most ``k`` cluster centres, numbered from coldest to warmest.

    There is no iteration limit. Fitting stops once the centres converge and recomputing them as cluster means would
    leave at least ``min_stable_fraction`` of the station assignments unchanged.
    """
    if profiles.isEmpty():
        return _build_centres_df(profiles, [])
    vectors = profiles.select(array_to_vector("profile").alias("features"))
    tolerance = 1e-2
    while True:
        # The default solver fails when there are fewer distinct profiles than clusters.
        model = KMeans(
            k=k, seed=seed, maxIter=UNLIMITED_ITERATIONS, tol=tolerance, solver="row"
        ).fit(vectors)
        centres = _build_centres_df(profiles, model.clusterCenters())
        if _stable_assignment_fraction(profiles, centres) >= min_stable_fraction:
            return centres
        if not tolerance:
            raise RuntimeError(
                "The centres rest, but too many stations lie between two of them."
            )
        tolerance = tolerance / 100 if tolerance > 1e-5 else 0.0


def _stable_assignment_fraction(profiles: DataFrame, centres: DataFrame) -> float:
    assignments = profiles.withColumn("cluster", _nearest_centre(centres))
    cluster_means = assignments.groupBy("cluster").agg(
        build_monthly_array("avg(profile[{index}])")
    )
    return assignments.agg(
        avg((col("cluster") == _nearest_centre(cluster_means)).cast("double"))
    ).first()[0]


def _build_centres_df(profiles: DataFrame, centres: list) -> DataFrame:
    columns = {
        "cluster": pa.array(range(len(centres)), pa.int32()),
        "centre": pa.array(sorted(centres, key=sum), pa.list_(pa.float64())),
    }
    return profiles.sparkSession.createDataFrame(pa.table(columns))


def assign_clusters(profiles: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each station's ``mean_tavg`` and nearest ``cluster``, including stations not seen during fitting."""
    mean_tavg = rounded(sum_monthly_array("profile") / 12)
    return profiles.select(
        "station_id",
        mean_tavg.alias("mean_tavg"),
        _nearest_centre(centres).alias("cluster"),
    )


def _nearest_centre(centres: DataFrame) -> Column:
    def build_candidate(cluster: int, centre: list[float]) -> Column:
        squared_distance = " + ".join(
            f"pow(profile[{index}] - {value!r}D, 2)"
            for index, value in enumerate(centre)
        )
        return expr(f"struct({squared_distance} as cost, {cluster} as cluster)")

    candidates = [build_candidate(*row) for row in centres.collect()]
    return (
        array_min(array(*candidates))["cluster"]
        if candidates
        else lit(None).cast("int")
    )
