"""Extract the leading patterns of monthly temperature variation shared across stations."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from stationlake.operators.monthly import NORMAL_PERIOD, build_temperature_series

# Upper bound on the anomalies that floating-point error produces for a constant series.
NUMERICAL_TOLERANCE = 1e-12

_GRAM_ROWS_SCHEMA = "index int, n bigint, sums array<double>"


def anomaly_patterns(
    readings: DataFrame,
    n_patterns: int = 3,
    period: tuple[int, int] = NORMAL_PERIOD,
    min_months: int = 240,
) -> DataFrame:
    """Compute the leading right singular vectors of the stations-by-months anomaly matrix, filling gaps with zero.

    The matrix is tall and skinny, so each task computes a months-by-months Gram matrix for its partition and Spark
    sums the results. Only that sum, whose size depends on the period alone, is decomposed on the driver.
    """
    first_year, last_year = period
    n_months = 12 * (last_year - first_year + 1)
    series = build_temperature_series(
        readings.where(col("year").between(*period)), "anomaly"
    )
    gram_rows = (
        series.where(size("number") >= min_months)
        .mapInPandas(
            lambda batches: _compute_gram_rows(batches, 12 * first_year, n_months),
            _GRAM_ROWS_SCHEMA,
        )
        .groupBy("index")
        .agg(
            F.sum("n").alias("n_stations"),
            Summarizer.sum(array_to_vector("sums")).alias("sums"),
        )
        .collect()
    )

    gram = np.zeros((n_months, n_months))
    for row in gram_rows:
        gram[row["index"]] = row.sums.toArray()
    n_components = (
        n_patterns if gram_rows and gram_rows[0].n_stations >= n_patterns else 0
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues = eigenvalues[::-1][:n_components].clip(min=0)
    eigenvectors = eigenvectors.T[::-1][:n_components]
    eigenvectors *= np.sign(
        eigenvectors[np.arange(n_components), np.abs(eigenvectors).argmax(axis=1)]
    )[:, None]

    pattern, month_offset = np.divmod(
        np.arange(eigenvectors.size, dtype=np.int32), n_months
    )
    variance_shares = (
        eigenvalues[pattern] / gram.trace()
        if gram.any()
        else pa.nulls(len(pattern), pa.float64())
    )
    columns = {
        "pattern": pattern + 1,
        "year": first_year + month_offset // 12,
        "month": month_offset % 12 + 1,
        "amplitude": eigenvectors.ravel(),
        "variance_share": variance_shares,
    }
    return readings.sparkSession.createDataFrame(pa.table(columns))


def _compute_gram_rows(
    batches: Iterator[pd.DataFrame], first_month: int, n_months: int
) -> Iterator[pd.DataFrame]:
    gram = np.zeros((n_months, n_months))
    n_stations = 0
    for batch in batches:
        matrix = np.zeros((len(batch), n_months))
        for row, station in zip(matrix, batch.itertuples()):
            row[station.number - first_month] = station.anomaly
        matrix[np.abs(matrix) < NUMERICAL_TOLERANCE] = 0
        gram += matrix.T @ matrix
        n_stations += len(batch)
    if n_stations:
        yield pd.DataFrame(
            {"index": range(n_months), "n": n_stations, "sums": list(gram)}
        )
