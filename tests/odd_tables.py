"""Small synthetic test tables that cover as many edge cases as possible.

Values are sampled from short lists, so ties, duplicates and boundary values are common.
"""

import gzip
import json
import random
from itertools import product

from pyspark.sql import SparkSession

from stationlake.sources.tables import table_path
from tests.support import (
    feed_timestamp,
    make_df,
    make_reading,
    record,
    settings,
    update,
)

IDS = [
    "007",
    "7",
    "A",
    "a",
    " A",
    "",
    "Ä",
    "😀",
    "�",
    "_B",
    "C D+E",
    "F",
    "G",
    "H",
    "I",
    "J",
    "K",
    "L",
]
POSITIONS = [
    *[(10.0, 20.0)] * 7,
    *[
        (10.01, 20.0),
        (9.99, 20.0),
        (10.3, 20.3),
        (0.0, 180.0),
        (0.0, -180.0),
        (-0.01, 179.99),
        (-35.0, -5.0),
    ],
    *[(90.0, 45.0), (90.0, -100.0), (91.0, 0.0), (-20.0, None)],
]
NAMES = [
    "Plain",
    "",
    "  padded\t",
    'Comma, "quote" \\',
    "two\r\nlines",
    "😀" * 256,
    "x" * 257,
    " " + "y" * 256,
    None,
]
DATES = [
    "1995-03-31",
    "2010-02-01",
    "2011-02-29",
    "",
    " 2001-01-01",
    "2001-1-1",
    "0000-01-01",
    "2001-01-01\n",
    None,
]
FIELDS = [
    "12",
    "-12.7",
    " 5 ",
    "+7",
    ".5",
    "-.5",
    "5.",
    "1e3",
    "NaN",
    "-Infinity",
    "2147483648",
    "-2147483648",
]
BAD_FIELDS = [
    "",
    " ",
    '""',
    '"3,5"',
    '" 8 "',
    "abc",
    "12.x",
    "1f",
    "0x10",
    "inf",
    ".",
    "−4",
    "٣",
    "1e20",
    "0.00005",
]
KEYS = [
    (None, 2000, 1),
    ("A", None, 1),
    ("A", 2000, None),
    ("A", 0, 1),
    ("A", 2000, 13),
    (None, None, None),
]


def write_edge_case_tables(spark: SparkSession, data_dir: str) -> None:
    """Write all input tables to ``data_dir``, each as a directory of two Parquet files with rows in random order."""
    rng = random.Random(1)
    source_files, stored_files = _make_files()
    tables = {
        "station_catalog": [
            {"record_no": 3 * index, **entry}
            for index, entry in enumerate(_records(rng))
        ],
        "catalog_documents": _make_documents(rng),
        "source_files": source_files,
        "stored_files": stored_files,
        "reading_lines": _make_lines(rng),
        "readings": _readings(rng),
        "reading_updates": _make_updates(rng),
        "places": [
            (index, None, *position, None)
            for index, position in enumerate([*POSITIONS[6:], (-70.0, 3.0)])
        ],
        "terrain_points": [
            (index, *position, -32768 * (index % 2))
            for index, position in enumerate(POSITIONS)
        ],
    }
    with settings(spark, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}):
        for name, rows in tables.items():
            rng.shuffle(rows)
            make_df(spark, name, rows).repartition(2).write.parquet(
                table_path(data_dir, name)
            )


def _records(rng: random.Random) -> list[dict]:
    superseded = [
        record(
            rng.choice([*IDS, None, "M"]),
            name=name,
            country=rng.choice(["XA", "XAB", "XA\n"]),
            start=start,
        )
        for name in NAMES
        for start in rng.sample(DATES, 3)
    ]
    current = [
        record(
            station,
            *position,
            name=rng.choice(NAMES),
            country=rng.choice(["XA", "XA", "XA", "xa", None]),
            region=rng.choice(["N", None]),
            start=rng.choice(DATES[:4]),
            end=rng.choice(DATES[:2]),
        )
        for station, position in zip(IDS, POSITIONS, strict=True)
    ]
    return [
        *superseded,
        *current,
        record("A", end=None),
        record("uncovered", start=None),
        {"id": "bare"},
        {},
    ]


def _make_documents(rng: random.Random) -> list[tuple]:
    def make_random_record() -> dict:
        station = rng.choice(["A", "A", "F", "new", None])
        start = rng.choice(["", "", None])
        return record(
            station, elevation=rng.choice([1, None]), name='Ä "b"', start=start
        ) | {"extra": [1]}

    bodies = [
        json.dumps([make_random_record() for _ in range(3)], indent=1)
        for _ in range(12)
    ]
    bodies += [
        " \n" + json.dumps(make_random_record()),
        "[]",
        "{}",
        '[{"id": "G", "name": null, "inventory": {}}]',
    ]
    bodies += [
        "",
        "null",
        "7",
        "[1]",
        "[null]",
        "[[]]",
        "[] []",
        "[],[]",
        "{'id': 'A'}",
        "<html>",
        bodies[0][:-9],
    ]
    bodies += ['{"id":"A"},{"id":"B"}', '[{"id":"A"}]],"x":[1']
    mistyped_records = [
        {"id": {"a": 1}},
        {"name": "x"},
        {"country": True},
        record("H", "1.5"),
        record("H", elevation=1.5),
    ]
    bodies += [
        json.dumps([record("I"), mistyped_record])
        for mistyped_record in mistyped_records
    ]
    days = [10, 10, 10.001, 40, 200]
    return [
        (f"{index}.json", feed_timestamp(rng.choice(days)), body)
        for index, body in enumerate(bodies)
    ]


def _make_files() -> tuple[list[tuple], list[tuple]]:
    text = "".join(
        f"{2000 + month // 12},{month % 12 + 1},{month / 7:.3f},,,,,,\n"
        for month in range(400)
    ).encode()
    compressed = gzip.compress(text)
    line = b"2000,1,1.5,,,,,,"
    source_files = {
        "007.csv.gz": compressed,
        "7.csv.gz": compressed[: len(compressed) // 2],
        "A.csv.gz": gzip.compress(b"\r\n \r\n" + line + b"\r\n2000,")
        + gzip.compress(b"2\r\nx,y\r\n" + line),
        " A.csv.gz": gzip.compress(line),
        ".csv.gz": gzip.compress(line),
        "_B.csv.gz": gzip.compress(line),
        "C D+E.csv.gz": gzip.compress(line),
        "😀.csv.gz": gzip.compress(line),
        "F.csv.gz": b"",
        "G.csv.gz": b"<html>1,2,3,4,5,6,7,8,9</html>",
        "H.csv.gz": gzip.compress(b""),
        "I.csv.gz": gzip.compress(b"1,2,3\n" + line),
        "J.CSV.GZ": compressed,
        "A.%41:[x].gz": gzip.compress(line),
    }
    stored_files = {
        "raw_readings_data/007.csv.gz": compressed,
        "raw_readings_data/A.csv.gz": compressed,
        "raw_readings_data/F.csv.gz": b"",
        "raw_readings_data/K.csv.gz": gzip.compress(line),
        "raw_readings_data/orphan%5F.1.gz": gzip.compress(line),
        "raw_readings_data/notes.txt": line,
        "raw_readings_data/attempt=2/L.csv.gz": compressed,
        "raw_readings_data_old/L.csv.gz": compressed[:-3],
        "backup/raw_readings_data/L.csv.gz": b"\x1f",
        "raw_station_data/0.json": b"",
        "raw_station_data/1.JSON": b"[]",
    }
    return tuple(
        [(name, feed_timestamp(0), content) for name, content in files.items()]
        for files in (source_files, stored_files)
    )


def _make_lines(rng: random.Random) -> list[tuple]:
    def make_line(width: int) -> str:
        period = [
            rng.choice(["2000", '"2001"', "1989.9", "x"]),
            rng.choice(["1", " 2", "13"]),
        ]
        return ",".join([*period, *rng.choices(FIELDS + BAD_FIELDS, k=width)][:width])

    first_lines_by_file = {
        "A.csv.gz": [make_line(9)],
        "A.2.csv.gz": ["", " \t\x0b", "year,month,tavg,tmin,tmax,prcp,wspd,pres,tsun"],
        "007.gz": [",,,,,,,,"],
        " A.csv.gz": ['"2000","1","3,5",",","","","","",""'],
        ".gz": [make_line(9)],
        '_a,"b"=%.gz': [make_line(9)],
        "narrow.csv.gz": [make_line(8)],
        "wide.csv.gz": [make_line(9) + ","],
        "F.CSV.GZ": [make_line(9)],
    }
    files = {
        name: [
            *first_lines,
            "",
            "2000,1,1,1,1,1,1,1,1",
            *(make_line(rng.choice([1, 9, 9, 9, 900])) for _ in range(25)),
        ]
        for name, first_lines in first_lines_by_file.items()
    }
    files["blank.csv.gz"] = ["", "  "]
    return [
        (name, 2 * index + 1, text)
        for name, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _make_measures(rng: random.Random) -> dict:
    return {
        "tavg": rng.choices(
            [10.1, 10.3, 15.1, -5, 60, 60.0001, -999, None], [40, 20, 20, 5, 1, 1, 1, 1]
        )[0],
        "tmin": rng.choice([rng.randint(-12, 11), rng.randint(-12, 11), None]),
        "tmax": rng.randint(14, 30),
        "prcp": rng.choices(
            [0, 0.1, 30.1, 60.2, 90.3, -1, None], [15, 15, 10, 40, 30, 1, 1]
        )[0],
        "wspd": rng.choice([0, 200, 201, None]),
        "pres": rng.choice([849, 850, None]),
        "tsun": rng.choice([0, 44640, 2**31 - 1, None]),
    }


def _readings(rng: random.Random) -> list[dict]:
    rows = [
        make_reading(station, year, month, **_make_measures(rng))
        for station in [*IDS[:-2], "uncovered", "unlisted"]
        for year in range(rng.choice([1985, 1985, 2009]), 2024)
        if rng.random() > 0.05
        for month in range(1, 13)
        for _ in range(8 if station == "007" else rng.choices([0, 1, 2], [1, 70, 5])[0])
    ]
    rows += [
        make_reading(*key, **_make_measures(rng))
        for key in [*KEYS, *KEYS, ("A", 2**31 - 1, 1), ("early", 1, 1)]
    ]
    rows += [make_reading("late", 9999, month, 1) for month in (1, 5, 10, 12)] + [
        make_reading("nulls", 2000, 1)
    ]
    rows += [
        make_reading(*key, tavg=key[-1])
        for key in product("KL", range(1990, 2004), range(1, 13))
    ]
    rows += [
        make_reading(station, 1900, month, 4)
        for station in "KL"
        for month in range(1, 13)
    ]
    return rows + rng.sample(rows, 200)


def _make_updates(rng: random.Random) -> list[dict]:
    keys = [
        *KEYS,
        *[("007", 2023, 12)] * 12,
        *((station, 2023, 1) for station in IDS),
        ("nulls", 2000, 1),
    ]
    keys += [("A", 2024, 2), ("F", 2024, 2), ("K", 1990, 3), ("unknown", 2024, 1)]
    rows = []
    for update_id in rng.sample(range(10_000), 300):
        issued_day = rng.choice(
            [0, 0.4, 10, 10.0005, 10.001, 45.4, 90.4, 90.99999, 200, 245.00001]
        )
        received_day = issued_day + rng.choice([-0.00001, 0.001, 2, 2.00001, 100])
        measures = rng.choice(
            [
                {},
                {"tavg": 3},
                _make_measures(rng),
                {"tmax": 31, "tmin": -13, "prcp": 90.3},
            ]
        )
        rows.append(
            update(update_id, issued_day, received_day, *rng.choice(keys), **measures)
        )
    return rows + rng.sample(rows, 40)
