"""Tests for the physical plan properties that determine performance at scale."""

import gzip
import re

import pytest

from stationlake.operators.cleaning import clean_readings
from stationlake.plans.cleaning import clean_delivery
from stationlake.queries import climate, quality, raw_files, summaries
from stationlake.sources.clean_zone import CleanZone
from stationlake.sources.raw import list_folder
from stationlake.sources.tables import read_table
from tests.support import (
    make_df,
    measured,
    make_reading,
    collect_sorted_rows,
    settings,
    write_files,
)


@pytest.fixture
def plan_of(spark, capsys):
    def get_physical_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    with settings(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        yield get_physical_plan


def test_dimension_is_broadcast_only_below_threshold(spark, data_dir, plan_of):
    assert "BroadcastHashJoin" in plan_of(
        summaries.readings_with_stations(spark, data_dir)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 100}):
        assert "Broadcast" not in plan_of(
            summaries.readings_with_stations(spark, data_dir)
        )


def test_deduplication_and_star_join_scan_fact_table_once(spark, data_dir, plan_of):
    n_readings = read_table(spark, data_dir, "readings").count()
    for query in (quality.deduplicate_readings, summaries.readings_with_stations):
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), measured(
            spark
        ) as metrics:
            query(spark, data_dir).write.format("noop").mode("append").save()
        assert n_readings <= metrics["read"] < 1.05 * n_readings
    assert plan_of(quality.deduplicate_readings(spark, data_dir)).count("FileScan") == 1


def test_deduplication_parallelism_scales_with_input_in_every_stage(
    spark, data_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("stationlake.workspace.STORED_BYTES_PER_PORTION", 10_000)
    original_conf = spark.conf.getAll
    df = quality.deduplicate_readings(spark, data_dir)
    n_first_partitions, n_second_partitions = map(
        int, re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan_of(df))
    )
    with measured(spark) as metrics:
        df.write.format("noop").mode("append").save()
    assert min(metrics["scan_tasks"], n_first_partitions, n_second_partitions) > 30
    assert spark.conf.getAll == original_conf


def test_deduplication_preaggregates_before_shuffle_and_drops_invalid_keys(
    spark, tmp_path
):
    invalid_rows = [
        make_reading(None, 2000, 1, 1),
        make_reading("A", None, 1, 1),
        make_reading("A", 2000, None),
        make_reading("A", 2000, 13),
    ]
    hot_key_rows = [
        *[make_reading("A", 2000, 1, 1)] * 5000,
        make_reading("A", 2000, 1, tmin=1),
    ]
    input_rows = [*invalid_rows, *hot_key_rows, *[make_reading("", 1, 1)] * 2]
    make_df(spark, "readings", input_rows).write.parquet(f"{tmp_path}/readings.parquet")
    with measured(spark) as metrics:
        rows = collect_sorted_rows(quality.deduplicate_readings(spark, str(tmp_path)))
    assert rows == [
        ("", 1, 1, *[None] * 7, 2, 1),
        ("A", 2000, 1, 1, *[None] * 6, 5001, 2),
    ]
    assert 0 < metrics["shuffled"] < 500


def test_cleaning_uses_no_python_udfs(spark, data_dir, plan_of):
    assert not re.search(
        "Python|Pandas|Arrow",
        plan_of(clean_readings(read_table(spark, data_dir, "reading_lines"))),
    )


def test_filter_on_cast_columns_does_not_recompute_split(spark, data_dir, plan_of):
    assert plan_of(raw_files.reconcile_delivery(spark, data_dir)).count("split(") == 1


def test_normals_period_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "GreaterThanOrEqual(year,1991)" in plan_of(
        climate.climate_normals(spark, data_dir)
    )


@pytest.mark.parametrize(
    "query",
    [climate.temperature_anomalies, climate.dry_spells, climate.clipped_normals],
)
def test_single_measure_query_reads_four_columns_and_shuffles_twice(
    spark, data_dir, plan_of, query
):
    plan = plan_of(query(spark, data_dir))
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert read_schema.count(":") == 4
    assert plan.count("Exchange") == 2


def test_ranking_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        plan_of(summaries.wettest_stations(spark, data_dir)),
    )


def test_cleaning_job_count_is_independent_of_file_count(spark, tmp_path):
    def count_jobs(n_files: int) -> int:
        folder = tmp_path / str(n_files)
        sc = spark.sparkContext
        write_files(
            folder,
            {
                f"raw/{i}.csv.gz": gzip.compress(b"2020,1,,,,,,,")
                for i in range(n_files)
            },
        )
        sc.setLocalProperty("spark.jobGroup.id", str(folder))
        clean_delivery(
            list_folder(spark, f"{folder}/raw"), CleanZone(spark, f"{folder}/clean")
        )
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(str(folder)))

    assert 0 < count_jobs(2) == count_jobs(80)


def test_cleaning_writes_one_file_per_small_station(spark, tmp_path):
    write_files(
        tmp_path,
        {f"raw/{i}.csv.gz": gzip.compress(b"2020,1,,,,,,,\n" * 3) for i in range(40)},
    )
    zone = CleanZone(spark, f"{tmp_path}/clean")
    clean_delivery(list_folder(spark, f"{tmp_path}/raw"), zone)
    assert len(list(tmp_path.glob("clean/**/station=*/*"))) == 40
    assert zone.readings().count() == 120


def test_stuck_sensor_partition_count_scales_with_input(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        "stationlake.workspace.STORED_BYTES_PER_PORTION", 10_000, raising=False
    )
    assert quality.stuck_sensor_runs(spark, data_dir).rdd.getNumPartitions() > 30


def test_station_year_summary_shuffles_once_into_many_partitions(
    spark, data_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(
        "stationlake.workspace.STORED_BYTES_PER_PORTION", 10_000, raising=False
    )
    summary = climate.station_year_summary(spark, data_dir)
    assert plan_of(summary).count("Exchange") == 1
    assert summary.rdd.getNumPartitions() > 30


def test_skewed_station_year_is_preaggregated_before_shuffle(spark, tmp_path):
    measure_exprs = (
        f"cast(2 as decimal(18,4)) as {name}"
        for name in ("tavg", "tmin", "tmax", "prcp", "wspd", "pres")
    )
    key_exprs = (
        "if(id < 12, 'calm', 'busy') as station_id",
        "2020 as year",
        "int(id % 12 + 1) as month",
    )
    spark.range(200_000).selectExpr(
        *key_exprs, *measure_exprs, "1 as tsun"
    ).write.parquet(f"{tmp_path}/readings.parquet")
    with measured(spark) as metrics:
        totals = (
            climate.station_year_summary(spark, str(tmp_path))
            .select("station_id", "total_prcp")
            .collect()
        )
    assert sorted(totals) == [("busy", 24), ("calm", 24)]
    assert metrics["shuffled"] < 2000
