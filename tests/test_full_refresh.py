"""End-to-end tests against a provider in a local directory. All its files, including corrupt ones, are synthetic."""

import gzip
import json

import pytest

from stationlake import cli
from stationlake.operators import archives
from stationlake.plans import cleaning, full_refresh
from stationlake.plans.full_refresh import Provider
from stationlake.plans.zones import Zones
from stationlake.queries import loading
from stationlake.schemas import CATALOG_SCHEMA
from stationlake.sources.clean_zone import CleanZone
from stationlake.sources.raw import list_folder
from stationlake.sources.tables import read_table
from stationlake.sources.warehouse import READINGS_TABLE, STATION_TABLE, Warehouse
from tests.support import (
    SPARK_FAILURES,
    SimulatedCrash,
    assert_same_rows,
    measured,
    record,
    collect_sorted_rows,
    run_plain_sql,
    stop_after,
    write_files,
)

PASSING_REPORT = [
    ("key_not_null", STATION_TABLE, 0, True),
    ("populated", READINGS_TABLE, 3, True),
    ("populated", STATION_TABLE, 4, True),
]


@pytest.fixture
def zones(tmp_path):
    return Zones.below(str(tmp_path))


@pytest.fixture
def provider(tmp_path):
    records = [
        record("01001"),
        record("01001"),
        record("narrow"),
        record("no file"),
        record("uncovered", end=None),
    ]
    file_contents = {
        "site/full.json.gz": json.dumps(records, indent=2),
        "site/01001.csv.gz": "2020,1,1.5,,,,,,\n2020,2,x\n",
        "site/narrow.csv.gz": "2020,1\n2020,2,1.5,,,,,,\n",
        "site/uncovered.csv.gz": "2020,1,1.5,,,,,,\n",
        "raw/raw_readings_data/01001.csv.gz": "1999,1,1.5,,,,,,\n",
        "raw/raw_readings_data/orphan.csv.gz": "2019,1,1.5,,,,,,\n",
    }
    write_files(
        tmp_path,
        {name: gzip.compress(text.encode()) for name, text in file_contents.items()},
    )
    return Provider(
        [f"file://{tmp_path}/site/full.json.gz"],
        f"file://{tmp_path}/site/{{id}}.csv.gz",
    )


def test_rerun_recovers_interrupted_refresh(spark, provider, zones, monkeypatch):
    with stop_after(monkeypatch, Warehouse, "refresh_table"), pytest.raises(
        SimulatedCrash
    ):
        full_refresh.refresh_warehouse(spark, provider, zones)

    result = full_refresh.refresh_warehouse(spark, provider, zones)
    warehouse = Warehouse(spark, zones.warehouse)
    assert result.passed and collect_sorted_rows(result.report) == PASSING_REPORT
    assert collect_sorted_rows(
        warehouse.table(READINGS_TABLE).read(), "station_id", "year", "month", "tavg"
    ) == [
        ("01001", 2020, 1, 1.5),
        ("01001", 2020, 2, None),
        ("orphan", 2019, 1, 1.5),
    ]
    assert collect_sorted_rows(zones.clean_zone(spark).skipped_files()) == [
        ("narrow.csv.gz", 2, "wrong_width")
    ]
    assert (
        collect_sorted_rows(warehouse.load_log().read(), "status")
        == [("succeeded",)] * 3
    )


def test_failed_check_is_reported_logged_and_exits_nonzero(
    spark, provider, zones, tmp_path, capsys
):
    raw_catalog = json.dumps([record("01001"), record(None), record(" ")]).encode()
    write_files(
        tmp_path, {"raw/raw_station_data/full/full.json.gz": gzip.compress(raw_catalog)}
    )
    path_args = [
        "--raw",
        f"{tmp_path}/raw",
        "--clean",
        f"{tmp_path}/clean",
        "--warehouse",
        zones.warehouse,
    ]
    source_args = [
        "--catalog-url",
        *provider.catalog_urls,
        "--readings-url",
        provider.readings_url,
    ]
    assert (
        cli.main(["refresh", *path_args, *source_args, "--database", "unchecked"]) == 1
    )
    assert "key_not_null" in capsys.readouterr().out
    failed_checks = (
        Warehouse(spark, zones.warehouse).load_log().read().filter("not passed")
    )
    assert collect_sorted_rows(failed_checks, "status", "check_name", "observed") == [
        ("failed", "key_not_null", 2)
    ]
    write_files(
        tmp_path,
        {
            "listing.csv": f"file_name,url,sha256\nnew.gz,{tmp_path}/site/01001.csv.gz,".encode()
        },
    )
    assert (
        cli.main(
            [
                "daily",
                *path_args,
                "--listing",
                f"{tmp_path}/listing.csv",
                "--database",
                "unchecked",
            ]
        )
        == 1
    )
    assert not spark.catalog.databaseExists("unchecked")


def test_refresh_with_custom_paths_and_schema_reports_every_file(
    spark, provider, tmp_path, capsys
):
    long_id, line = "L" * 257, b"2020,1,1.5,,,,,,\n"
    records = [record("01001", elevation=12.5), record("narrow"), record(long_id)]
    raw_files = {
        "page.gz": b"<html>",
        "empty.gz": b"",
        "blank.gz": gzip.compress(b" \n"),
        "notes.txt": line,
    }
    write_files(tmp_path / "b", raw_files | {"cut.gz": gzip.compress(3 * line)[:-4]})
    write_files(tmp_path, {"site/own.json": json.dumps(records).encode()})
    write_files(
        tmp_path, {"own.ddl": CATALOG_SCHEMA.replace("bigint", "double").encode()}
    )
    folders = dict(
        zip(
            [
                "raw-stations",
                "raw-readings",
                "clean-stations",
                "clean-readings",
                "warehouse",
            ],
            "abcde",
        )
    )
    path_args = [
        f"--{option}={tmp_path}/{folder}" for option, folder in folders.items()
    ]
    source_args = [
        f"--catalog-url={tmp_path}/site/own.json",
        "--readings-url",
        provider.readings_url,
    ]
    assert (
        cli.main(
            [
                "refresh",
                *path_args,
                *source_args,
                f"--catalog-schema={tmp_path}/own.ddl",
            ]
        )
        == 0
    )

    warehouse = Warehouse(spark, f"{tmp_path}/e")
    stdout = capsys.readouterr().out
    assert collect_sorted_rows(warehouse.file_ledger().read()) == [
        ("01001.csv.gz", "fetched", "accepted", 2, None),
        (f"{long_id}.csv.gz", "failed", "absent", 0, "UnusableName"),
        ("blank.gz", "not_requested", "no_lines", 0, None),
        ("cut.gz", "not_requested", "broken", 3, None),
        ("empty.gz", "not_requested", "empty", 0, None),
        ("narrow.csv.gz", "fetched", "wrong_width", 0, None),
        ("notes.txt", "not_requested", "wrong_name", 0, None),
        ("page.gz", "not_requested", "not_gzip", 0, None),
    ]
    assert all(
        name in stdout for name in [*raw_files, long_id, f"{tmp_path}/d/manifest.jsonl"]
    )
    assert warehouse.table(READINGS_TABLE).read().count() == 5
    assert collect_sorted_rows(
        warehouse.table(STATION_TABLE).read(), "id", "elevation"
    ) == [("01001", "13"), ("narrow", "0")]
    assert collect_sorted_rows(warehouse.set_aside(STATION_TABLE).read(), "id") == [
        (long_id,)
    ]

    first_load_paths = {f"file:{path}" for path in tmp_path.glob("[cd]/load-*")}
    assert (
        cli.main(["clean", *path_args, *source_args[1:], "--catalog-schema=infer"])
        == cli.main(["unused", *path_args])
        == 0
    )
    assert len(first_load_paths) == 2 and first_load_paths <= set(
        capsys.readouterr().out.splitlines()
    )


def test_missing_raw_file_fails_run_and_preserves_existing_rows(spark, tmp_path):
    write_files(tmp_path, {"raw/A.gz": gzip.compress(b"2020,1,1.5,,,,,,")})
    zone = CleanZone(spark, f"{tmp_path}/clean")
    listing = list_folder(spark, f"{tmp_path}/raw")
    cleaning.clean_delivery(listing, zone)
    with pytest.raises(SPARK_FAILURES):
        cleaning.clean_delivery(
            listing.selectExpr("file_name", "path || '.gone' as path"), zone
        )
    assert zone.readings().count() == 1


@pytest.mark.parametrize(
    "broken", [json.dumps([record("A"), record("B")])[:-20], "<html>", ""]
)
def test_malformed_catalog_leaves_clean_zone_intact(
    spark, provider, zones, tmp_path, broken
):
    zone = zones.clean_zone(spark)
    full_refresh.publish_stations(
        full_refresh.read_covered_stations(spark, provider.catalog_urls[0]), zone
    )
    write_files(tmp_path, {"raw/raw_station_data/full/full.json": broken.encode()})
    with pytest.raises((*SPARK_FAILURES, ValueError)):
        full_refresh.build_clean_zone(spark, provider.readings_url, zones)
    assert zone.stations().count() == 4


def test_catalog_fetch_failure_raises(spark, zones, tmp_path):
    with pytest.raises(OSError, match="absent.json.gz could not be fetched"):
        full_refresh.land_full_catalog(
            spark, [f"file://{tmp_path}/absent.json.gz"], zones
        )


def test_load_without_clean_zone_raises(spark, zones):
    with pytest.raises(FileNotFoundError):
        full_refresh.load_and_validate(spark, zones)


def test_large_file_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cleaning, "LINES_PER_SHARE", 100)
    write_files(
        tmp_path, {"raw/long.csv.gz": gzip.compress(b"2020,1,1.5,,,,,,\n" * 5000)}
    )
    zone = CleanZone(spark, f"{tmp_path}/clean")
    cleaning.clean_delivery(list_folder(spark, f"{tmp_path}/raw"), zone)
    assert len(list(tmp_path.rglob("station=long/*.csv"))) in range(2, 17)
    assert zone.readings().count() == 5000


def test_station_with_many_small_files_is_written_by_multiple_tasks(spark, tmp_path):
    write_files(
        tmp_path,
        {
            f"raw/busy.{index}.gz": gzip.compress(b"2020,1,1.5,,,,,,\n" * 10)
            for index in range(400)
        },
    )
    zone = CleanZone(spark, f"{tmp_path}/clean")
    cleaning.clean_delivery(list_folder(spark, f"{tmp_path}/raw"), zone)
    assert len(list(tmp_path.rglob("station=busy/*.csv"))) in range(2, 17)
    assert zone.readings().count() == 4000


@pytest.mark.parametrize("waves", [1, 4])
def test_each_file_is_opened_once_regardless_of_batch_count(
    spark, tmp_path, monkeypatch, waves
):
    write_files(
        tmp_path,
        {
            f"raw/{index}.gz": gzip.compress(b"2020,1,1.5,,,,,,\n" * 500)
            for index in range(20)
        },
    )
    open_count = spark.sparkContext.accumulator(0)
    stored_chunks = archives.stored_chunks
    monkeypatch.setattr(
        archives, "stored_chunks", lambda path: open_count.add(1) or stored_chunks(path)
    )
    zone = CleanZone(spark, f"{tmp_path}/clean")
    with measured(spark) as metrics:
        assert list(
            cleaning.clean_in_waves(list_folder(spark, f"{tmp_path}/raw"), zone, waves)
        ) == list(range(waves))
    assert (
        open_count.value == 20 and metrics["read"] < zone.readings().count() == 10_000
    )


def test_cleaning_resumes_without_reprocessing_dropping_or_duplicating_stations(
    spark, odd_dir, tmp_path, monkeypatch
):
    def get_file_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns
            for path in tmp_path.rglob("*")
            if path.is_file()
        }

    lines = read_table(spark, odd_dir, "reading_lines")
    zone = CleanZone(spark, str(tmp_path))
    batches = cleaning.clean_in_waves(lines, zone, waves=2)
    next(batches)
    with stop_after(monkeypatch, cleaning, "write_clean_readings"), pytest.raises(
        SimulatedCrash
    ):
        next(batches)
    expected = run_plain_sql(odd_dir, "clean_readings")
    mtimes_before = get_file_mtimes()
    assert 0 < zone.readings().count() < expected.num_rows

    report = cleaning.resume_cleaning(lines, zone, waves=3)
    assert_same_rows(zone.readings(), expected)
    assert ("A", 2, 54) in collect_sorted_rows(report)
    mtimes_after = get_file_mtimes()
    assert mtimes_before.items() <= mtimes_after.items()

    cleaning.resume_cleaning(lines, zone, waves=3)
    assert get_file_mtimes() == mtimes_after


def test_cli_lists_and_runs_queries(spark, data_dir, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "weather_by_country_year" in capsys.readouterr().out
    assert (
        cli.main(
            ["query", "record_count", "--data", data_dir, "--output", f"{tmp_path}/out"]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), run_plain_sql(data_dir, "record_count")
    )


def test_export_of_unclustered_lines_writes_multiple_files_only_for_skewed_station(
    spark, tmp_path
):
    file_name_expr = (
        "if(id % 200 = 0, string(id div 200 % 10), 'busy') || '.gz' as file_name"
    )
    lines = spark.range(0, 200_000, 1, 16).selectExpr(
        file_name_expr, "id as line_no", "'2020,1,1.5,,,,,,' as line"
    )
    lines.write.parquet(f"{tmp_path}/reading_lines.parquet")
    *small_stations, (_, n_files, n_rows) = collect_sorted_rows(
        loading.clean_folder_sizes(spark, str(tmp_path))
    )
    assert small_stations == [(str(index), 1, 100) for index in range(10)]
    assert n_files in range(2, 17) and n_rows == 199_000
