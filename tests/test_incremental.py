"""Tests that incremental batches update results without rescanning the full history for each batch."""

import gzip

import pytest
from pyspark.sql.functions import col

from stationlake.operators.star import summarise_weather_by_location
from stationlake.queries.loading import maintain_country_summary
from stationlake.sources.tables import stream_table, table_path
from stationlake.streaming.dashboards import CountryWeather, RecordAlerts
from tests.support import (
    catalog,
    make_df,
    measured,
    record,
    collect_sorted_rows,
    settings,
    update,
)

N_STATIONS, N_YEARS = 50, 40
N_ROWS = N_STATIONS * N_YEARS * 12


@pytest.fixture
def network(spark, tmp_path):
    """Write a full history to ``readings`` and yield its catalogue and update feed, with auto-broadcast disabled."""
    history = spark.range(N_ROWS).selectExpr(
        "id as update_id",
        "timestamp_seconds(0) as issued_at",
        f"string(id div {N_YEARS * 12}) as station_id",
        f"int(1981 + id div 12 % {N_YEARS}) as year",
        "int(id % 12 + 1) as month",
        *(
            f"cast(1 as decimal(18,4)) as {name}"
            for name in ("tavg", "tmin", "tmax", "prcp")
        ),
    )
    history.drop("update_id", "issued_at").write.parquet(f"{tmp_path}/readings")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield catalog(
            spark, [record(str(index)) for index in range(N_STATIONS)]
        ), history


def make_single_month_updates(spark, year: int):
    return make_df(
        spark,
        "reading_updates",
        [update(N_ROWS + n, 1, 1, str(n), year, 3, 7, tmax=9) for n in range(5)],
    )


def test_micro_batch_does_not_rescan_unaffected_months(
    spark, network, empty_dir, tmp_path
):
    stations, history = network
    baseline = history.withColumn("tmax", col("tmax") - 1)
    jobs = CountryWeather(spark, f"{tmp_path}/weather", stations), RecordAlerts(
        spark, f"{tmp_path}/alerts", baseline
    )
    for job in jobs:
        job.writer(stream_table(spark, empty_dir, "reading_updates"))
        job._apply(history, 0)
        with measured(spark) as metrics:
            job._apply(make_single_month_updates(spark, 2024), 1)
        assert 0 < metrics["read"] < 2 * N_ROWS / N_YEARS
        assert not job.result().filter("year = 2024").isEmpty()


def test_backlog_does_not_rescan_history_per_batch(spark, network, tmp_path):
    input_dir = str(tmp_path)
    updates = [
        update(N_ROWS + n, 1, n % 3, str(n % 3), 1981 + n // 3, 3, tmax=9)
        for n in range(3 * N_YEARS)
    ]
    make_df(spark, "reading_updates", updates).write.parquet(
        table_path(input_dir, "reading_updates")
    )
    spark.read.parquet(f"{input_dir}/readings").write.parquet(
        table_path(input_dir, "readings")
    )
    network[0].write.parquet(table_path(input_dir, "station_catalog"))
    with measured(spark) as metrics:
        summary = maintain_country_summary(spark, input_dir)
    # Expect one scan to partition the history, one to aggregate it, and one shared by all three batches.
    assert metrics["read"] < 4.5 * N_ROWS
    assert (
        collect_sorted_rows(summary, "n_readings", "max_tmax")
        == [(N_STATIONS * 12, 9)] * N_YEARS
    )
