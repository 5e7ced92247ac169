"""Tests for queries with no SQL equivalent, checked against naive reference implementations or error bounds."""

import statistics
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from stationlake.queries import climate, modelling, quality
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_plain_sql,
    run_sql,
    settings,
)


def load_plausible_temperatures(data_dir: str) -> pd.DataFrame:
    monthly_df = (
        run_plain_sql(data_dir, "plausible_means").to_pandas().dropna(subset="tavg")
    )
    return monthly_df.sort_values(["station_id", "year", "month"])


def with_anomaly(df: pd.DataFrame) -> pd.DataFrame:
    return df.assign(
        anomaly=df.tavg - df.groupby(["station_id", "month"]).tavg.transform("mean")
    )


def test_clipped_normals(spark, any_dir):
    samples = defaultdict(list)
    for station, month, tavg in collect_sorted_rows(
        run_plain_sql(any_dir, "monthly_means"), "station_id", "month", "tavg"
    ):
        samples[station, month] += [] if tavg is None else [tavg]
    expected = []
    for key, values in samples.items():
        history = [values]
        while len(values) >= 10:
            mean, sd = statistics.fmean(history[-1]), statistics.stdev(history[-1])
            inliers = [
                value for value in history[-1] if abs(value - mean) <= 3 * sd + 1e-6
            ]
            if inliers == history[-1]:
                expected.append(
                    (*key, len(values), len(inliers), len(history) - 1, mean, sd)
                )
                break
            history.append(inliers)
    result = climate.clipped_normals(spark, any_dir)
    assert max(row[4] for row in expected) > 1
    assert_same_rows(result, make_df(spark, result.schema.toDDL(), expected))


def test_temperature_breakpoints(spark, any_dir):
    def find_breakpoints(segment: pd.DataFrame, depth: int) -> list[tuple]:
        values = segment.anomaly.to_numpy()
        if len(values) < 72:
            return []
        split = min(
            range(36, len(values) - 35),
            key=lambda i: sum(len(v) * v.var() for v in np.split(values, [i])),
        )
        shift = values[split:].mean() - values[:split].mean()
        split_row = segment.iloc[split]
        if round(abs(shift), 9) < 1:
            return []
        breakpoint_row = (
            split_row.station_id,
            split_row.year,
            split_row.month,
            depth,
            shift,
        )
        return [
            breakpoint_row,
            *find_breakpoints(segment[:split], depth + 1),
            *find_breakpoints(segment[split:], depth + 1),
        ]

    stations = with_anomaly(load_plausible_temperatures(any_dir)).groupby("station_id")
    expected = [row for _, series in stations for row in find_breakpoints(series, 1)]
    result = modelling.temperature_breakpoints(spark, any_dir)
    assert max(row[3] for row in expected) > 1
    assert_same_rows(result, make_df(spark, result.schema.toDDL(), expected))


def test_country_temperature_index(spark, any_dir):
    annual_df = (
        load_plausible_temperatures(any_dir)
        .groupby(["station_id", "year"])
        .tavg.agg(["mean", "size"])
        .reset_index()
    )
    annual_df = annual_df[annual_df["size"] == 12].merge(
        run_plain_sql(any_dir, "station_dimension").to_pandas(), on="station_id"
    )
    annual_df["block"] = annual_df.year
    for _ in range(100):
        annual_df["block"] = annual_df.groupby("station_id").block.transform("min")
        annual_df["block"] = annual_df.groupby(
            ["country", "year"], dropna=False
        ).block.transform("min")

    expected = []
    for (country, block), rows in annual_df.groupby(["country", "block"]):
        year_dummies, station_dummies = pd.get_dummies(rows.year), pd.get_dummies(
            rows.station_id
        )
        design_matrix = np.vstack(
            [
                np.hstack([year_dummies, station_dummies]),
                [0] * year_dummies.shape[1] + [1] * station_dummies.shape[1],
            ]
        )
        solution = np.linalg.lstsq(design_matrix, [*(rows["mean"] + 273.15), 0])[0]
        expected += [
            (country, year, year_dummies[year].sum(), block, level)
            for year, level in zip(year_dummies, solution)
        ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        result = modelling.country_temperature_index(spark, any_dir)
        assert_same_rows(result, make_df(spark, result.schema.toDDL(), expected))


def test_anomaly_patterns(spark, any_dir):
    monthly_df = with_anomaly(
        load_plausible_temperatures(any_dir).query("1991 <= year <= 2020")
    )
    matrix = monthly_df.pivot(
        index="station_id", columns=["year", "month"], values="anomaly"
    ).dropna(thresh=240)
    matrix = matrix.reindex(
        columns=pd.MultiIndex.from_product([range(1991, 2021), range(1, 13)])
    ).fillna(0)
    _, singular_values, vectors = np.linalg.svd(matrix)

    result = (
        modelling.anomaly_patterns(spark, any_dir)
        .toPandas()
        .sort_values(["pattern", "year", "month"])
    )
    amplitudes = result.amplitude.to_numpy().reshape(3, 360)
    signs = np.sign((amplitudes * vectors[:3]).sum(axis=1, keepdims=True))
    assert amplitudes == pytest.approx(signs * vectors[:3], abs=1e-8)
    assert result.variance_share[::360].tolist() == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )


def test_approx_station_counts_are_within_error_bound(spark, any_dir):
    exact = run_sql(
        any_dir,
        """
        select measure, period_kind, period_start, count(*), count(distinct station_id)
        from (select *, unnest(['year', 'decade', 'all']) as period_kind,
                     unnest([year, year // 10 * 10, 0]) as period_start
              from readings unpivot (value for measure in (tavg, tmin, tmax, prcp, wspd, pres, tsun))
              where station_id is not null and year between 1 and 9999)
        group by all
        """,
    )
    for approx_row, exact_row in zip(
        collect_sorted_rows(quality.approx_station_counts(spark, any_dir)),
        collect_sorted_rows(exact),
        strict=True,
    ):
        assert approx_row[:-1] == exact_row[:-1]
        assert abs(approx_row[-1] - exact_row[-1]) <= 0.05 * exact_row[-1]


def test_approx_measure_quantiles_are_within_error_bound(spark, any_dir):
    exact = run_sql(
        any_dir,
        """
        select year // 10 * 10, measure, list(value::double order by value)
        from readings unpivot (value for measure in (tavg, tmin, tmax, prcp, wspd, pres, tsun))
        where year between 1 and 9999
        group by all
        """,
    )
    values = {
        (decade, measure): np.array(sorted_values)
        for decade, measure, sorted_values in collect_sorted_rows(exact)
    }
    estimates = collect_sorted_rows(quality.approx_measure_quantiles(spark, any_dir))
    assert [row[:3] for row in estimates] == [
        (*key, pct) for key in values for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    for decade, measure, pct, n, estimate in estimates:
        sorted_values, rank_tolerance = values[decade, measure], 0.001 * n + 1
        assert n == len(sorted_values) and estimate in sorted_values
        assert (
            (sorted_values < estimate).sum() - rank_tolerance
            <= n * pct / 100
            <= (sorted_values <= estimate).sum() + rank_tolerance
        )
