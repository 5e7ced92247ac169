"""Tests for versioned folders, stored tables, the clean zone and the warehouse."""

import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr, lit, raise_error, udf, when

from stationlake.schemas import (
    CLEAN_READINGS_SCHEMA,
    CLEAN_STATIONS_SCHEMA,
    READING_COLUMNS,
)
from stationlake.sources import clean_zone
from stationlake.sources.paths import list_child_names
from stationlake.sources.stored_table import StoredTable, open_keyed_table
from stationlake.sources.versions import VersionedFolder
from stationlake.sources.warehouse import READINGS_TABLE, STATION_TABLE, Warehouse
from stationlake.workspace import rebind_to_session, clone_session
from tests.support import (
    SPARK_FAILURES,
    assert_same_rows,
    make_df,
    make_reading,
    collect_sorted_rows,
    settings,
    write_files,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_cloned_session_inherits_config_and_shares_python_workers(spark):
    daemon_pid_df = spark.range(1).select(udf(lambda _: os.getppid(), "int")("id"))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        sessions = [
            clone_session(spark, {"spark.sql.ansi.enabled": "false"}) for _ in range(2)
        ]
    assert [
        session.conf.get("spark.sql.ansi.enabled") for session in (spark, sessions[0])
    ] == ["true", "false"]
    assert sessions[0].conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        len({rebind_to_session(session, daemon_pid_df).first() for session in sessions})
        == 1
    )
    assert SparkSession.getActiveSession().conf.get("spark.sql.ansi.enabled") == "true"


def test_current_returns_latest_version(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    for version_number in range(20):
        assert folder.current().number == version_number
        folder.publish(folder.current(), [])


def test_publish_rejects_conflicting_write(spark, tmp_path):
    folder = VersionedFolder(spark, str(tmp_path))
    base_version = folder.current()
    folder.publish(base_version, [first_part := folder.new_part()])
    with pytest.raises(FileExistsError):
        folder.publish(base_version, [folder.new_part()])
    assert folder.current().parts == (first_part,)


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("old", 1)]))
    failing_df = spark.range(100).select(
        when(col("id") < 99, 1).otherwise(raise_error("stop")).alias("value")
    )
    for write in (table.replace, table.append):
        with pytest.raises(SPARK_FAILURES):
            write(failing_df)
    assert collect_sorted_rows(table.read()) == [("old", 1)]
    assert len(table.folder.unused_parts()) == 2


def test_append_is_idempotent_for_replayed_micro_batches(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, max_parts=2)
    for batch_id in (0, 0, 1, 2, 2):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
    assert collect_sorted_rows(table.read(), "value") == [(0,), (1,), (2,)]
    assert len(table.folder.current().parts) == 1


def test_auto_compaction_skips_large_base_part_and_keeps_latest_row_per_key(
    spark, tmp_path
):
    table = open_keyed_table(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    filler_df = spark.range(20_000).selectExpr("md5(string(id)) as key", "-1 as value")
    table.append(
        make_df(spark, KEY_VALUE_SCHEMA, [("first", 0), (None, 0)]).union(filler_df)
    )
    [base_part] = table.folder.current().parts
    for value in range(1, 18):
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [(None if value % 2 else "even", value)])
        )
    first_part, *later_parts = table.folder.current().parts
    assert first_part == base_part and len(later_parts) == 2
    assert collect_sorted_rows(table.read().filter("value >= 0")) == [
        (None, 17),
        ("even", 16),
        ("first", 0),
    ]
    table.compact()
    assert collect_sorted_rows(table.read().filter("value >= 0")) == [
        (None, 17),
        ("even", 16),
        ("first", 0),
    ]


def test_table_created_from_existing_files_does_not_modify_them(spark, tmp_path):
    make_df(spark, "key string", [("a",)]).write.parquet(f"{tmp_path}/earlier")
    table = StoredTable(spark, f"{tmp_path}/table", KEY_VALUE_SCHEMA)
    table.create(starting_from=f"{tmp_path}/earlier")
    table.create()
    assert collect_sorted_rows(table.read()) == [("a", None)]
    table.clear()
    assert table.read().isEmpty()
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/earlier")) == [("a",)]


def test_each_station_partition_has_at_most_sixteen_files(spark, tmp_path):
    readings = spark.range(0, 400, 1, 40).select(
        *(col("id").cast("int").alias(name) for name in READING_COLUMNS[:-1]),
        when(col("id") < 5, "00400").otherwise("busy").alias("station_id"),
    )
    clean_zone.write_clean_readings(readings, f"{tmp_path}/out")
    assert len(list(tmp_path.glob("out/station=busy/*.csv"))) in range(2, 17)
    [small_station_file] = tmp_path.glob("out/station=00400/*.csv")
    assert small_station_file.read_text().splitlines()[:2] == [
        ",".join(READING_COLUMNS),
        "0," * 9 + "00400",
    ]
    assert clean_zone.scan_clean_readings(spark, f"{tmp_path}/out").count() == 400


def test_stations_with_special_characters_round_trip_through_clean_zone(
    spark, tmp_path
):
    names = [
        'a"b',
        "a\\",
        '\\"',
        "a,\\",
        "a\r\nb",
        "a\rb",
        "#a",
        '""',
        "\x01a\x1f",
        "id",
        "null",
    ]
    stations = make_df(
        spark,
        CLEAN_STATIONS_SCHEMA,
        [(name, name, None, None, 1e-7, -0.0, -(2**63)) for name in names] + [{}],
    )
    clean_zone.write_clean_stations(stations.repartition(40), str(tmp_path))
    assert len(list(tmp_path.glob("station.csv/*.csv"))) <= 16
    assert_same_rows(
        clean_zone.scan_clean_stations(spark, str(tmp_path)), stations, tolerance=0
    )


def test_refresh_casts_to_table_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    floats = (12.3, -0.00005, float("nan"), float("inf"), 1e14, 1e-30)
    warehouse.refresh_table(
        READINGS_TABLE,
        make_df(spark, CLEAN_READINGS_SCHEMA, [(2020, 1, *floats, 5, " ")]),
    )
    decimals = (Decimal("12.3"), Decimal("-0.0001"), None, None, None, 0)
    assert collect_sorted_rows(warehouse.table(READINGS_TABLE).read()) == [
        (2020, 1, *decimals, 5, None)
    ]


def test_refresh_quarantines_rows_exceeding_varchar_length(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    stations = make_df(
        spark, CLEAN_STATIONS_SCHEMA, [("fits", "😀" * 256), ("too long", "x" * 257)]
    )
    warehouse.refresh_table(STATION_TABLE, stations)
    assert collect_sorted_rows(warehouse.table(STATION_TABLE).read(), "id") == [
        ("fits",)
    ]
    assert collect_sorted_rows(warehouse.set_aside(STATION_TABLE).read(), "id") == [
        ("too long",)
    ]
    warehouse.refresh_table(STATION_TABLE, stations.filter("id = 'fits'"))
    assert warehouse.set_aside(STATION_TABLE).read().isEmpty()


def test_refresh_rejects_unknown_table_before_writing(spark, tmp_path):
    with pytest.raises(ValueError, match="no table"):
        Warehouse(spark, str(tmp_path)).refresh_table(
            "staging_stations", make_df(spark, CLEAN_STATIONS_SCHEMA, [])
        )
    assert not any(tmp_path.iterdir())


def test_refresh_from_malformed_clean_file_preserves_existing_rows(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.refresh_table(
        READINGS_TABLE, make_df(spark, "readings", [make_reading("old", 2020, 1)])
    )
    # Intentionally malformed file: tavg is not numeric.
    write_files(tmp_path, {"clean/A/part.csv": b"header\n2020,1,warm,,,,,,,A\n"})
    with pytest.raises(SPARK_FAILURES):
        warehouse.refresh_table(
            READINGS_TABLE, clean_zone.scan_clean_readings(spark, f"{tmp_path}/clean")
        )
    assert collect_sorted_rows(
        warehouse.table(READINGS_TABLE).read(), "station_id"
    ) == [("old",)]


def test_registered_tables_reflect_warehouse_schema_and_data(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/it's here")
    warehouse.create_tables()
    warehouse.declare("weather")
    assert spark.table("weather.staging_readings").isEmpty()
    assert set(
        collect_sorted_rows(spark.sql("DESCRIBE weather.staging_station"), "data_type")
    ) == {("varchar(256)",)}

    warehouse.refresh_table(
        READINGS_TABLE,
        make_df(
            spark, "readings", [make_reading("A", 2020, month) for month in (1, 2)]
        ),
    )
    warehouse.table(READINGS_TABLE).append(
        make_df(spark, "readings", [make_reading("A", 2020, 2, 5)])
    )
    warehouse.declare("weather")
    assert collect_sorted_rows(
        spark.sql("SELECT month, tavg FROM weather.staging_readings")
    ) == [(1, None), (2, 5)]


def test_registering_tables_after_upserts_does_not_rewrite_base_part(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    fact_table = warehouse.table(READINGS_TABLE)
    years = [None, -5, 1999, 2020, 2021]
    warehouse.refresh_table(
        READINGS_TABLE,
        make_df(spark, "readings", [make_reading("A", year, 1, 0) for year in years]),
    )
    [base_part] = fact_table.folder.current().parts
    for tavg, year in enumerate([2020, None, 2020], 1):
        fact_table.append(
            make_df(spark, "readings", [make_reading("A", year, 1, tavg)])
        )
        warehouse.declare("changing")
    expected = list(zip(years, [2, 0, 0, 3, 0]))
    assert (
        collect_sorted_rows(spark.table("changing.staging_readings"), "year", "tavg")
        == expected
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_sorted_rows(fact_table.read(), "year", "tavg") == expected
    assert fact_table.folder.current().parts[0] == base_part
    assert set(list_child_names(spark, base_part)) == {
        "_SUCCESS",
        "decade=-1",
        "decade=1990",
        "decade=2020",
    }


def test_clean_partitions_match_spark_csv_writer_with_no_extra_files(spark, tmp_path):
    station_ids = [
        "plain",
        "",
        None,
        'a"b,c',
        "a/b",
        "50%",
        " x ",
        "..",
        "é😀",
        "[*]{?}^#:='\\",
        "a\nb",
    ]
    values = (12.3, -0.0, float("nan"), float("inf"), 1e14, None, 5)
    readings = make_df(
        spark,
        CLEAN_READINGS_SCHEMA,
        [
            (2020, month, *values, station_id)
            for station_id in station_ids
            for month in range(5)
        ],
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}):
        clean_zone.write_clean_readings(readings, f"{tmp_path}/ours", share=lit(0))
    writer = readings.withColumn("station", col("station_id")).write.options(
        **clean_zone.READINGS_CSV_OPTIONS
    )
    writer.partitionBy("station").csv(f"{tmp_path}/sparks")

    def read_csv_lines(folder: str) -> list[tuple]:
        files = [
            (file.parent.name, file.read_bytes().splitlines(True))
            for file in tmp_path.glob(f"{folder}/*/*.csv")
        ]
        return sorted(
            (partition, lines[0], line)
            for partition, lines in files
            for line in lines[1:]
        )

    assert read_csv_lines("ours") == read_csv_lines("sparks") != []
    assert {file.suffix for file in tmp_path.glob("ours/*/*")} == {".csv"}


def test_scan_packs_small_clean_files_into_few_partitions(spark, tmp_path):
    write_files(
        tmp_path,
        {f"{index}/part.csv": b"header\n2020,1,,,,,,,,A\n" for index in range(2000)},
    )
    readings = clean_zone.scan_clean_readings(spark, str(tmp_path))
    assert readings.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 2
    assert readings.count() == 2000


def make_station_readings(spark, n_stations: int):
    numeric_columns = (lit(1).alias(name) for name in READING_COLUMNS[:-1])
    return spark.range(n_stations).select(
        *numeric_columns, col("id").cast("string").alias("station_id")
    )


def test_warehouse_loads_from_one_file_per_small_station(spark, tmp_path):
    clean_zone.write_clean_readings(
        make_station_readings(spark, 100), f"{tmp_path}/clean"
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.refresh_table(
        READINGS_TABLE, clean_zone.scan_clean_readings(spark, f"{tmp_path}/clean")
    )
    assert (
        len(list(tmp_path.glob("clean/*/*")))
        == warehouse.table(READINGS_TABLE).read().count()
        == 100
    )


def test_export_is_atomic_and_does_not_overwrite(spark, tmp_path):
    readings = make_station_readings(spark, 20)
    folder = tmp_path / "export"
    with pytest.raises(SPARK_FAILURES):
        clean_zone.write_clean_readings(
            readings.withColumn("year", expr("1 div int(station_id)")), str(folder)
        )
    assert not folder.exists()
    clean_zone.write_clean_readings(readings, str(folder))
    with pytest.raises(SPARK_FAILURES, match="already exists"):
        clean_zone.write_clean_readings(readings.limit(1), str(folder))
    assert len(list(folder.glob("*/*"))) == 20 and (folder / "_SUCCESS").exists()


def test_scan_lists_and_reads_files_on_executors_and_matches_spark_csv_reader(
    spark, tmp_path
):
    station_ids = [
        "plain",
        "",
        None,
        'a"b,c',
        "a/b",
        "50%",
        " x ",
        "é😀",
        "[*]{?}^#:='\\",
        "NULL",
        "station_id",
    ]
    floats = [
        (12.3, -0.0, float("nan"), float("inf"), float("-inf"), None),
        (1e14, 1.4e-45, 3.4e38, 0.1, 1e-7, 1.0),
    ]
    rows = [
        (-(2**31), None, *values, 5, station_id)
        for station_id in station_ids
        for values in floats
    ]
    clean_zone.write_clean_readings(
        make_df(spark, CLEAN_READINGS_SCHEMA, rows), folder := f"{tmp_path}/50% clean"
    )
    extra_files = {
        "deep/er/a.csv": b"\nheader\r\n1,,,,,,,,,A\r\n \n2,,,,,,,,,A",
        "empty.csv": b"",
        "bare.csv": b"header\n",
    }
    write_files(
        tmp_path / "50% clean",
        extra_files | {"_hidden/a.csv": b"header\nx\n", "deep/.a.csv": b"header\nx\n"},
    )
    readings = clean_zone.scan_clean_readings(spark, folder)
    expected_df = spark.read.options(
        **clean_zone.READINGS_CSV_OPTIONS, recursiveFileLookup=True
    ).csv(folder, CLEAN_READINGS_SCHEMA)
    assert repr(collect_sorted_rows(readings)) == repr(
        collect_sorted_rows(expected_df.fillna("", "station_id"))
    )
    assert readings.count() == len(rows) + 2
    assert readings.inputFiles() == []


def test_large_clean_files_and_multiline_station_ids_round_trip(spark, tmp_path):
    multiline_id = when(col("station_id") == "0", "a\n\nb").otherwise('c"\r\nd')
    readings = make_station_readings(spark, 25_000).withColumn(
        "station_id", multiline_id
    )
    clean_zone.write_clean_readings(readings, f"{tmp_path}/clean", share=lit(0))
    grouped_readings = clean_zone.scan_clean_readings(
        spark, f"{tmp_path}/clean", with_file=True
    ).groupBy("station_id", "file")
    assert collect_sorted_rows(grouped_readings.count(), "station_id", "count") == [
        ("a\n\nb", 1),
        ('c"\r\nd', 24_999),
    ]


def test_scan_fails_on_unterminated_quote(spark, tmp_path):
    # Synthetic file, intentionally truncated inside a quoted field.
    write_files(
        tmp_path, {"A/part.csv": b'header\n2020,1,,,,,,,,"A\n2020,2,,,,,,,,A\n'}
    )
    with pytest.raises(SPARK_FAILURES, match="never closed"):
        clean_zone.scan_clean_readings(spark, str(tmp_path)).collect()


def test_publish_manifest_lists_station_partitions_on_executors(
    spark, tmp_path, monkeypatch
):
    zone = clean_zone.CleanZone(spark, str(tmp_path))
    readings = make_station_readings(spark, 30)
    zone.reading_parts.replace(
        lambda part: clean_zone.write_clean_readings(readings, f"{part}/by_station")
    )
    zone.station_parts.replace(
        lambda part: clean_zone.write_clean_stations(
            make_df(spark, CLEAN_STATIONS_SCHEMA, [{}]), part
        )
    )
    driver_listed_paths = []
    original_stored_names = clean_zone.stored_names
    monkeypatch.setattr(
        clean_zone,
        "stored_names",
        lambda path, **kwargs: driver_listed_paths.append(path)
        or original_stored_names(path, **kwargs),
    )
    zone.publish_manifest()
    manifest_paths = [
        json.loads(line)["path"]
        for line in (tmp_path / clean_zone.MANIFEST).read_text().splitlines()
    ]
    assert sorted(manifest_paths) == sorted(
        f"file:{file}" for file in tmp_path.rglob("*.csv") if file.is_file()
    )
    assert [os.path.basename(folder) for folder in driver_listed_paths] == [
        clean_zone.STATION_FOLDER
    ]
