"""Test helpers for building small inputs and comparing results."""

import math
import uuid
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationlake.queries import load_plain_sql
from stationlake.schemas import MEASURES
from stationlake.sources.tables import TABLE_SCHEMAS, table_path

START_OF_FEED = datetime(2024, 1, 1, tzinfo=UTC)
SPARK_FAILURES = (Py4JJavaError, PySparkException)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from dicts or tuples; ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_reading(
    station_id: str | None, year: int | None, month: int | None, tavg=None, **measures
) -> dict:
    """Build a fact table row; unspecified measures are null."""
    values = dict.fromkeys(MEASURES) | measures | {"tavg": tavg}
    typed_values = {
        name: value if value is None or name == "tsun" else Decimal(f"{value:.4f}")
        for name, value in values.items()
    }
    return {"station_id": station_id, "year": year, "month": month, **typed_values}


def update(
    update_id: int, issued_day: float, received_day: float, *key_and_tavg, **measures
) -> dict:
    """Build an update feed row, with timestamps given as days since the start of the feed."""
    timestamps = {
        "issued_at": feed_timestamp(issued_day),
        "received_at": feed_timestamp(received_day),
    }
    return {
        "update_id": update_id,
        **timestamps,
        **make_reading(*key_and_tavg, **measures),
    }


def feed_timestamp(days: float) -> datetime:
    """Return the timestamp at an offset of ``days`` from the start of the feed."""
    return START_OF_FEED + timedelta(days=days)


def record(
    station_id,
    latitude=0.0,
    longitude=0.0,
    elevation=0,
    name="Somewhere",
    country="XA",
    **overrides,
) -> dict:
    """Build a nested catalogue record, with daily coverage unless ``start`` or ``end`` is set to ``None``."""
    return {
        "id": station_id,
        "name": {"en": name},
        "country": country,
        "region": overrides.get("region"),
        "location": {
            "latitude": latitude,
            "longitude": longitude,
            "elevation": elevation,
        },
        "timezone": "UTC",
        "inventory": {
            "daily": {
                "start": overrides.get("start", "1990-01-01"),
                "end": overrides.get("end", "2023-12-31"),
            }
        },
    }


def catalog(spark: SparkSession, records: list[dict]) -> DataFrame:
    """Build the catalogue DataFrame from ``records``, assigning sequential record numbers."""
    return make_df(
        spark,
        "station_catalog",
        [{"record_no": index, **entry} for index, entry in enumerate(records)],
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns``; the sort ignores small float differences."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))

    def sort_key(value: object) -> tuple:
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, round(value, 6))
        return (0,) if value is None else (1, value)

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 2e-9,
) -> None:
    """Assert that columns and rows match, ignoring row order; floats may differ by ``tolerance``."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run ``statement`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(statement))


def run_plain_sql(data_dir: str, name: str) -> pa.Table:
    """Run the library's plain SQL query ``name`` in DuckDB."""
    return run_sql(data_dir, load_plain_sql(name))


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Override Spark session configuration for the duration of a ``with`` block."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def measured(spark: SparkSession):
    """Yield a counter that is populated on exit with metrics for the Spark jobs run in the ``with`` block.

    It holds the ``read`` and ``shuffled`` record counts, ``shuffled_bytes``, and ``scan_tasks`` (the number of
    tasks in stages that read input records).
    """
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        # In a long-running session Spark evicts skipped stages immediately. They have no records to count.
        with suppress(Py4JJavaError):
            stage_data = context._jsc.sc().statusStore().lastStageAttempt(stage)
            metrics.update(
                read=stage_data.inputRecords(),
                shuffled=stage_data.shuffleWriteRecords(),
            )
            metrics.update(shuffled_bytes=stage_data.shuffleWriteBytes())
            metrics.update(
                scan_tasks=stage_data.numTasks() if stage_data.inputRecords() else 0
            )


@contextmanager
def stop_after(monkeypatch, owner: object, step: str):
    """Temporarily patch the function ``step`` of ``owner`` to run and then raise :class:`SimulatedCrash`."""
    original_func = getattr(owner, step)

    def call_then_crash(*args, **kwargs):
        original_func(*args, **kwargs)
        raise SimulatedCrash

    with monkeypatch.context() as patch:
        patch.setattr(owner, step, call_then_crash)
        yield


def write_files(base_dir: Path, files: dict[str, bytes]) -> None:
    """Write ``files``, a mapping of relative path to content, under ``base_dir``."""
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float | Decimal) and isinstance(b, float | Decimal):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
