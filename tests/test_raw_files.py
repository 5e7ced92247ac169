"""Tests for parsing, casting and decompressing raw files. The corrupt files and malformed text are synthetic."""

import gzip
from itertools import product

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col

from stationlake.functions.text import field_count, lenient_float, lenient_int
from stationlake.operators import archives
from stationlake.operators.cleaning import (
    cast_readings,
    clean_readings,
    name_columns,
    tag_station_id,
)
from stationlake.queries import raw_files
from stationlake.sources import raw
from stationlake.sources.landing import fetch_files
from stationlake.sources.tables import read_table
from tests import plain_python
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    settings,
    write_files,
)

LINE = b"2020,1,1.5,-2.5,4.5,30.25,11.0,1015.5,3000\n"


@pytest.mark.parametrize("ansi", [True, False])
def test_lenient_casts_match_python_reference(spark, ansi):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product("+-.e07 f", repeat=length)
    ]
    texts += [
        "2147483647.9",
        "2147483648",
        "-2147483648",
        "0" * 40 + "1",
        "9" * 50,
        "1e999",
        "\t5\r",
        "5\x00",
        "5\xa0",
    ]
    texts += ["NaN", "nan", "Infinity", "-Infinity", "inf", "0x1p3", "1_0", "٣", "−4.2"]
    expected = [
        (text, plain_python.to_int(text), plain_python.to_float(text)) for text in texts
    ]
    expected = make_df(spark, "text string, whole int, real float", expected)
    text = col("text")
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_same_rows(
            expected.withColumns(
                {"whole": lenient_int(text), "real": lenient_float(text)}
            ),
            expected,
        )


@hypothesis_settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('1 ,"é', max_size=4), min_size=2, max_size=12),
        min_size=30,
        max_size=30,
    )
)
def test_field_count_handles_quoted_commas_and_escaped_quotes(spark, lines):
    def quote_field(field: str) -> str:
        return '"' + field.replace('"', '""') + '"' if set(field) & set(',"') else field

    df = make_df(
        spark,
        "line string, width int",
        [(",".join(map(quote_field, line)), len(line)) for line in lines],
    )
    assert_same_rows(df.withColumn("width", field_count(col("line"))), df)


def test_field_count_handles_very_long_quoted_lines(spark):
    df = make_df(
        spark,
        "line string",
        [(",".join(['"a,b"'] * 50_000),), ('"' + "x," * 100_000 + '",1',)],
    )
    assert collect_sorted_rows(df.select(field_count(col("line")))) == [(2,), (50_000,)]


def test_corruption_report_classifies_gzip_files(spark, monkeypatch):
    monkeypatch.setattr(archives, "TEXT_BYTES_PER_BATCH", 1000)
    large_gzip = gzip.compress(
        b"".join(b"%d\r\n \n" % (i**3) for i in range(30_000)) + b"last"
    )
    small_gzip = gzip.compress(LINE)
    truncated_gzip = large_gzip[: len(large_gzip) // 2]
    cases = {
        "long.gz": (large_gzip, "ok", 30_001, None),
        "members.gz": (
            gzip.compress(b"")
            + small_gzip
            + gzip.compress(b"a")
            + gzip.compress(b"b\xff"),
            "ok",
            2,
            None,
        ),
        "nothing.gz": (gzip.compress(b""), "ok", 0, None),
        "empty.gz": (b"", "empty", 0, None),
        "page.gz": (b"<html>", "not_gzip", 0, None),
        "cut.gz": (
            truncated_gzip,
            "broken",
            None,
            len(plain_python.read_complete_lines(truncated_gzip)),
        ),
        "magic.gz": (small_gzip[:2], "broken", None, 0),
        "no trailer.gz": (small_gzip[:-4], "broken", None, 1),
        "junk after.gz": (small_gzip + b"junk", "broken", None, 1),
    }
    objects = [(key, content) for key, (content, *_) in cases.items()] + [
        ("upper.GZ", small_gzip)
    ]
    report = archives.corruption_report(
        make_df(spark, "object_key string, content binary", objects)
    )
    assert collect_sorted_rows(report) == sorted(
        (key, *expected) for key, (_, *expected) in cases.items()
    )


def test_corruption_report_counts_lines_of_every_stored_gzip_file(spark, any_dir):
    stored_files = collect_sorted_rows(
        read_table(spark, any_dir, "stored_files"), "object_key", "content"
    )
    report = raw_files.scan_damaged_files(spark, any_dir).select(
        "object_key", coalesce("n_lines", "n_salvaged")
    )
    assert collect_sorted_rows(report) == [
        (key, len(plain_python.read_complete_lines(data)))
        for key, data in stored_files
        if key[-3:] == ".gz"
    ]


def test_width_validation_reports_every_source_file(spark, any_dir):
    source_files = collect_sorted_rows(
        read_table(spark, any_dir, "source_files"), "file_name", "content"
    )
    report = raw_files.gate_file_width(spark, any_dir)
    expected = [
        (name, *plain_python.expected_file_verdict(name, content))
        for name, content in source_files
    ]
    assert collect_sorted_rows(report, "file_name", "verdict", "n_rows") == expected
    assert report.filter(
        "verdict in ('empty', 'not_gzip', 'no_lines') and (width != 0 or accepted)"
    ).isEmpty()


def test_scan_reads_only_top_level_gzip_files(spark, tmp_path):
    files = {
        "raw/01001.B.csv.gz": gzip.compress(
            LINE + b"2020,2\n" + LINE[:-1] + b",extra\n"
        ),
        "raw/page.csv.gz": b"<html>",
        "raw/notes.txt": LINE,
        "raw/attempt=2/X.csv.gz": gzip.compress(LINE),
        "raw_old/Y Z.csv.gz": gzip.compress(LINE),
        "other/Z.csv.gz": gzip.compress(LINE),
    }
    write_files(tmp_path, files)

    readings = tag_station_id(
        cast_readings(name_columns(raw.scan_readings(spark, f"{tmp_path}/raw/")))
    )
    assert collect_sorted_rows(readings, "station_id", "month", "tsun") == [
        *[("01001", 1, 3000)] * 2,
        ("01001", 2, None),
    ]
    expected_files = [
        (name, name.split("/")[-1], len(content))
        for name, content in files.items()
        if name.startswith("raw")
    ]
    assert collect_sorted_rows(raw.list_files(spark, str(tmp_path), "raw")) == sorted(
        expected_files
    )
    assert raw.scan_raw_lines(spark, f"{tmp_path}/absent").isEmpty()
