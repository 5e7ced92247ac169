"""Query tests on small inputs with hand-computed results, covering ties, boundary values and year boundaries."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from stationlake.queries import discover_queries
from stationlake.sources.tables import table_path
from tests.support import catalog, make_df, make_reading, record, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query over the given readings, catalog records and catalog documents."""

    def run_query(query_name: str, readings=(), records=(), documents=()):
        tables = {
            "readings": make_df(spark, "readings", readings),
            "station_catalog": catalog(spark, records),
            "catalog_documents": make_df(spark, "catalog_documents", documents),
        }
        for table_name, df in tables.items():
            pq.write_table(df.toArrow(), table_path(tmp_path, table_name))
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def make_monthly_series(
    station_id: str, start_year: int, start_month: int, measure: str, values: list
) -> list[dict]:
    """Build one reading per value for consecutive months, starting at the given year and month."""
    indexed_values = enumerate(values, start_month - 1)
    return [
        make_reading(
            station_id, start_year + offset // 12, offset % 12 + 1, **{measure: value}
        )
        for offset, value in indexed_values
    ]


def test_station_country_comes_from_last_record_with_coverage(run):
    records = [
        record("A", country="XA"),
        record("A", country="XB"),
        record("A", country="XC", end=None),
    ]
    readings = [
        *[make_reading("A", 2000, 1, 1, tmin=-1, prcp=2)] * 2,
        make_reading("A", 2000, 13, 4),
        make_reading("a", 2000, 1, 9),
    ]
    assert collect_sorted_rows(run("weather_by_country_year", readings, records)) == [
        ("XB", 2000, 3, 1, 2.0, -1, None, 4)
    ]


def test_seasons_assign_december_to_next_year_and_equator_to_northern_hemisphere(run):
    readings = [
        *make_monthly_series("N", 2000, 11, "tavg", [9, 1, 3]),
        *make_monthly_series("S", 2000, 12, "tavg", [20]),
    ]
    assert collect_sorted_rows(
        run("seasonal_weather", readings, [record("N", 0.0), record("S", -0.1)])
    ) == [
        ("XA", 2000, None, None, None, 9.0, 1),
        ("XA", 2001, 2.0, None, 20.0, None, 3),
    ]


def test_wettest_stations_breaks_ties_by_id_and_excludes_incomplete_years(run):
    prcp_by_station = {"top": [2] * 12, "gap": [99] * 11 + [-1]} | dict.fromkeys(
        ["b", "a", "Z", "9", "10"], [1] * 12
    )
    readings = [
        row
        for station_id, values in prcp_by_station.items()
        for row in make_monthly_series(station_id, 2000, 1, "prcp", values)
    ]
    ranking = run(
        "wettest_stations",
        readings,
        [record(station_id) for station_id in prcp_by_station],
    )
    assert collect_sorted_rows(ranking, "rank", "station_id") == list(
        enumerate(["top", "10", "9", "Z", "a"], 1)
    )


def test_deduplication_prefers_most_complete_row_then_highest_values(run):
    variants = [
        {"tavg": 30},
        {"tavg": 1, "tsun": 0},
        {"tavg": 1, "tsun": 0},
        {"tmin": 5, "tmax": 6},
    ]
    readings = [make_reading("A", 2000, 1, **measures) for measures in variants]
    assert collect_sorted_rows(run("deduplicate_readings", readings)) == [
        ("A", 2000, 1, 1, *[None] * 5, 0, 4, 3)
    ]


def test_stuck_sensor_run_requires_four_consecutive_months(run):
    readings = make_monthly_series(
        "A", 2000, 11, "tavg", [5, 5, 5, 5, 6, 6, 6, None, 6]
    )
    assert collect_sorted_rows(run("stuck_sensor_runs", readings)) == [
        ("A", date(2000, 11, 1), date(2001, 2, 1), 4, 5)
    ]


def test_reading_with_all_null_measures_ends_gap(run):
    readings = [
        make_reading("A", 2000, 11, 1),
        make_reading("A", 2001, 2),
        make_reading("A", 2001, 3, 1),
        make_reading("A", 2001, 0, 1),
    ]
    assert collect_sorted_rows(run("reading_gaps", readings)) == [
        ("A", date(2000, 12, 1), date(2001, 1, 1), 2)
    ]


def test_interpolates_gaps_of_at_most_three_months(run):
    filled_rows = collect_sorted_rows(
        run(
            "fill_short_gaps",
            make_monthly_series(
                "A", 2000, 11, "tavg", [0, *[None] * 3, 8, *[None] * 4, 1]
            ),
        )
    )
    assert [row[3] for row in filled_rows] == [0, 2, 4, 6, 8, None, None, None, None, 1]
    assert "".join(row[4][0] for row in filled_rows) == "offfommmmo"


def test_station_records_breaks_ties_by_earliest_month(run):
    readings = [
        *make_monthly_series("A", 2000, 11, "tmax", [7, 9, 9]),
        make_reading("A", 2001, 1, tmax=9),
    ]
    assert collect_sorted_rows(run("station_records", readings)) == [
        ("A", "hottest", 9, 2000, 12, 2)
    ]


def test_month_at_exactly_half_of_baseline_precipitation_is_not_dry(run):
    readings = make_monthly_series(
        "A", 2000, 1, "prcp", [10] * 130 + [5, 4, 0, 1, 5, 0, 0]
    )
    assert collect_sorted_rows(run("dry_spells", readings)) == [
        ("A", date(2010, 12, 1), date(2011, 2, 1), 3, 25.0)
    ]


def test_missing_month_does_not_extend_rolling_year_window(run):
    readings = [
        *make_monthly_series("A", 2000, 7, "tavg", range(12)),
        make_reading("A", 2001, 8, 0),
    ]
    assert collect_sorted_rows(
        run("rolling_year_weather", readings), "year", "month", "n_tavg", "mean_tavg"
    )[-3:] == [
        (2001, 5, 11, None),
        (2001, 6, 12, 5.5),
        (2001, 8, 11, None),
    ]


def test_climate_normals_require_ten_years_in_reference_period_and_weight_years_equally(
    run,
):
    readings = [
        make_reading("A", year, 1, 10 * (year == 1991))
        for year in [1990, 1991, *range(1991, 2000), 2020]
    ]
    readings += [make_reading("A", year, 2, 0) for year in range(2012, 2022)]
    assert collect_sorted_rows(run("climate_normals", readings)) == [
        ("A", 1, "tavg", 10, 1.0, 3.16227766)
    ]


def test_plausibility_bounds_are_inclusive(run):
    boundary_reading = make_reading(
        "A", 9999, 12, 60, tmin=-90, tmax=60, prcp=0, wspd=200, pres=850, tsun=44640
    )
    readings = [
        boundary_reading,
        make_reading("B", 10000, 1, tmin=60.0001, tmax=60, tsun=44641),
    ]
    violations = collect_sorted_rows(
        run("implausible_readings", readings), "station_id", "rule"
    )
    assert violations == [
        ("B", rule) for rule in ("key", "order", "temperature", "tsun")
    ]


def test_grid_cells_round_down_clamp_at_pole_and_wrap_at_date_line(run):
    records = [
        record("A", 90.0, 180.0),
        record("B", 85.0, -175.1),
        record("C", -0.1, 5.0),
    ]
    readings = [
        *[make_reading("A", 2000, 1, 0)] * 3,
        make_reading("B", 2000, 1, 4),
        make_reading("C", 2000, 1),
    ]
    cells = collect_sorted_rows(
        run("grid_monthly_weather", readings, records),
        "cell_lat",
        "cell_lon",
        "n_stations",
        "mean_tavg",
    )
    assert cells == [(-5, 5, 1, None), (85, -180, 2, 2.0)]


def test_tie_does_not_count_as_broken_record(run):
    extremes = [(0, 9)] * 11 + [(-1, 10)]
    readings = [
        make_reading("A", year, 1, tmin=low, tmax=high)
        for year, (low, high) in enumerate(extremes, 2000)
    ]
    assert collect_sorted_rows(run("broken_records_by_year", readings)) == [
        (2010, 1, 0, 0),
        (2011, 1, 1, 1),
    ]


def test_coverage_includes_start_and_end_months(run):
    records = [
        record("A", start="2000-12-31", end="2001-01-01"),
        record("B", start="2001-02-29", end="2002-01-01"),
    ]
    readings = make_monthly_series("A", 2001, 1, "tavg", [None, 1])
    assert collect_sorted_rows(run("coverage_completeness", readings, records)) == [
        ("A", 2, 1, 1, 0.5)
    ]


def test_day_weighted_annual_mean_accounts_for_leap_years(run):
    readings = [
        *make_monthly_series("A", 1900, 1, "tavg", [0, 59]),
        *make_monthly_series("A", 2000, 1, "tavg", [0, 60]),
    ]
    assert collect_sorted_rows(
        run("station_year_summary", readings), "year", "mean_tavg"
    ) == [(1900, 28.0), (2000, 29.0)]
