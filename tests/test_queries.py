"""Tests that queries match their reference SQL and run on empty tables."""

from collections import Counter

import pytest

from stationlake.queries import has_plain_sql, discover_queries
from tests.support import assert_same_rows, collect_sorted_rows, run_plain_sql, settings

QUERIES = discover_queries()
SQL_QUERY_NAMES = [name for name in QUERIES if has_plain_sql(name)]

# A 32-bit float guarantees only six significant digits, so the two engines may differ in the seventh.
TOLERANCES = {"load_readings": {"tolerance": 1e-6}}

ROWS_FROM_EMPTY_TABLES = {
    "record_count": 1,
    "clean_station_folder_size": 1,
    "publish_clean_zone": 1,
    "check_populated": 1,
    "check_key_not_null": 1,
    "load_and_validate": 3,
    "readings_profile": 9,
    "cast_loss_report": 9,
}


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql_on_sample_tables(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_plain_sql(data_dir, name),
        **TOLERANCES.get(name, {})
    )


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_reference_sql_on_edge_cases_without_auto_broadcast(
    spark, odd_dir, name
):
    expected = run_plain_sql(odd_dir, name)
    assert expected.num_rows > 0
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            QUERIES[name](spark, odd_dir), expected, **TOLERANCES.get(name, {})
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == ROWS_FROM_EMPTY_TABLES.get(
        name, 0
    )


def test_clean_folders_contain_all_rows_with_bounded_file_count(spark, odd_dir):
    expected_counts = Counter(
        station
        for (station,) in collect_sorted_rows(
            run_plain_sql(odd_dir, "clean_readings"), "station_id"
        )
    )
    reading_folders = QUERIES["clean_folder_sizes"](spark, odd_dir).collect()
    station_folder = QUERIES["clean_station_folder_size"](spark, odd_dir).first()
    assert {
        folder.station_id: folder.n_rows for folder in reading_folders
    } == expected_counts
    assert (
        station_folder.n_rows == run_plain_sql(odd_dir, "clean_station_rows").num_rows
    )
    assert all(
        1 <= folder.n_files <= 16 for folder in [*reading_folders, station_folder]
    )
