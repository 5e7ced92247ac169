"""Warehouse storage for the readings fact table and the station dimension table."""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, length, max_by

from stationlake.functions.common import some
from stationlake.functions.periods import has_valid_year
from stationlake.functions.text import strip_to_null
from stationlake.operators.merging import merge_batches
from stationlake.schemas import (
    INTEGER_FIELDS,
    MAX_TEXT_LENGTH,
    MEASURE_TYPE,
    RAW_FIELDS,
    READING_KEY,
    STATION_COLUMNS,
    STORAGE_SORT_ORDER,
)
from stationlake.sources.stored_table import PART_NO, StoredTable
from stationlake.sources.versions import VersionedFolder
from stationlake.workspace import checkpoint

READINGS_TABLE = "staging_readings"
STATION_TABLE = "staging_station"

_VARCHAR_TYPE = f"varchar({MAX_TEXT_LENGTH})"
TABLE_COLUMNS = {
    READINGS_TABLE: {
        name: "int" if name in INTEGER_FIELDS else MEASURE_TYPE for name in RAW_FIELDS
    }
    | {"station_id": _VARCHAR_TYPE},
    STATION_TABLE: dict.fromkeys(STATION_COLUMNS, _VARCHAR_TYPE),
}
TABLE_KEYS = {READINGS_TABLE: READING_KEY, STATION_TABLE: ("id",)}

LOAD_LOG_SCHEMA = "finished_at timestamp, status string, check_name string, table_name string, observed bigint, passed boolean"
FILE_LEDGER_SCHEMA = (
    "file_name string, download string, verdict string, n_rows bigint, error string"
)


class Warehouse:
    """The warehouse tables under ``root``. Methods reject unknown table names before making any changes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> StoredTable:
        """Return the table ``name``. Appends are upserts that replace all stored rows with the same key."""
        schema = _get_storage_schema(name)
        resolve = partial(merge_batches, sequence=PART_NO, key=TABLE_KEYS[name])
        order = STORAGE_SORT_ORDER if name == READINGS_TABLE else ()
        return StoredTable(
            self.spark, f"{self.root}/{name}", schema, resolve, order=order
        )

    def set_aside(self, name: str) -> StoredTable:
        """Return the quarantine table of rows rejected by the last refresh of the table ``name``."""
        return StoredTable(
            self.spark, f"{self.root}/{name}_set_aside", _get_storage_schema(name)
        )

    def load_log(self) -> StoredTable:
        """Return the audit table of every load's check results and ``status`` (``succeeded`` or ``failed``)."""
        return StoredTable(self.spark, f"{self.root}/load_log", LOAD_LOG_SCHEMA)

    def file_ledger(self) -> StoredTable:
        """Return the audit table of files requested or found by the last cleaning run, with their outcomes."""
        return StoredTable(self.spark, f"{self.root}/file_ledger", FILE_LEDGER_SCHEMA)

    def failed_downloads(self) -> StoredTable:
        """Return the table of files that the last daily run failed to download."""
        return StoredTable(
            self.spark,
            f"{self.root}/failed_downloads",
            "file_name string, error string",
        )

    def stored_tables(self) -> list[StoredTable]:
        """Return the fact and dimension tables along with their quarantine and audit tables."""
        audit_tables = [self.load_log(), self.file_ledger(), self.failed_downloads()]
        return [
            *map(self.table, TABLE_COLUMNS),
            *map(self.set_aside, TABLE_COLUMNS),
            *audit_tables,
        ]

    def is_checked(self) -> bool:
        """Return whether the last load, if any, completed and passed its checks."""
        last_status = (
            self.load_log().read().agg(max_by("status", "finished_at")).first()[0]
        )
        return last_status != "failed" and not self._open_load().current().parts

    @contextmanager
    def loading(self) -> Iterator[None]:
        """Mark the tables as unchecked until the ``with`` block exits without an error."""
        load_marker = self._open_load()
        load_marker.publish(load_marker.current(), [load_marker.new_part()])
        yield
        load_marker.publish(load_marker.current(), [])

    def create_tables(self) -> None:
        """Create empty fact and dimension tables if they do not exist."""
        for name in TABLE_COLUMNS:
            self.table(name).create()

    def refresh_table(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, cast to the table's types. On failure, the existing data is preserved.

        Strings are trimmed, empty strings become null, and rows with a string over the length limit are quarantined.
        """
        text_cols = {
            column: col(column)
            for column, dtype in _get_table_columns(name).items()
            if dtype == _VARCHAR_TYPE
        }
        trimmed_cols = {
            column: strip_to_null(text) for column, text in text_cols.items()
        }
        typed_df = cast_to_table_types(name, df).withColumns(trimmed_cols)
        if name == STATION_TABLE:
            # Nearly every catalogue has a rejected row, so checkpoint it to avoid a second read. Readings skip this
            # because their station IDs come from file names, which never exceed the length limit.
            typed_df = checkpoint(typed_df)
        too_long = some(
            text.isNotNull() & (length(text) > MAX_TEXT_LENGTH)
            for text in text_cols.values()
        )

        reject_metrics = Observation()
        valid_df = typed_df.observe(
            reject_metrics, count_if(too_long).alias("n")
        ).filter(~too_long)
        self.table(name).replace(valid_df)
        # Spark drops the observation of a plan that turns out to have no rows.
        if self.table(name).read().isEmpty() or reject_metrics.get["n"]:
            self.set_aside(name).replace(typed_df.filter(too_long))
        else:
            self.set_aside(name).clear()

    def declare(self, database: str) -> None:
        """Register the current snapshot of each table as ``database.<table>`` in the session catalog.

        The fact table is a view over the last load and later changes, so publishing a change rewrites no history.
        """
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION {_quote_sql_string(self.root)}",
            [database],
        )
        prefix = "`{}`.".format(database.replace("`", "``"))
        stations = self.table(STATION_TABLE)
        facts = self.table(READINGS_TABLE)
        if len(stations.folder.current().parts) != 1:
            stations.compact()
        if len(facts.folder.current().parts) not in (1, 2):
            facts.compact(keep=1)
        self._point_at(
            prefix + STATION_TABLE, STATION_TABLE, stations.folder.current().parts[0]
        )
        base_table, changes_table = (
            f"{prefix}{READINGS_TABLE}_{suffix}" for suffix in ("loaded", "changes")
        )
        parts = facts.folder.current().parts
        for name, part in zip((base_table, changes_table), parts):
            self._point_at(name, READINGS_TABLE, part)
        view_sql = (
            self._merged(base_table, changes_table)
            if len(parts) == 2
            else f"SELECT * FROM {base_table}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {prefix}{READINGS_TABLE} AS {view_sql}")

    def _point_at(self, name: str, source_table: str, part: str) -> None:
        if self.spark.catalog.tableExists(name):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(part)}")
        else:
            columns = ", ".join(
                f"`{column}` {dtype}"
                for column, dtype in TABLE_COLUMNS[source_table].items()
            )
            using_clause = f"USING parquet OPTIONS (recursiveFileLookup true) LOCATION {_quote_sql_string(part)}"
            self.spark.sql(f"CREATE TABLE {name} ({columns}) {using_clause}")

    def _merged(self, base_table: str, changes_table: str) -> str:
        """Build the SQL for the current readings, joining only the years in ``changes_table`` and invalid years."""
        years = (
            self.spark.table(changes_table)
            .filter(has_valid_year())
            .agg(collect_set("year"))
            .first()[0]
        )
        is_unchanged = f"year BETWEEN 1 AND 9999 AND year NOT IN ({', '.join(map(str, [0, *sorted(years)]))})"
        join_condition = " AND ".join(
            f"old.{name} <=> new.{name}" for name in READING_KEY
        )
        return f"""
            SELECT * FROM {base_table} WHERE {is_unchanged}
            UNION ALL
            SELECT * FROM {base_table} old ANTI JOIN {changes_table} new ON {join_condition} WHERE year IS NULL OR NOT ({is_unchanged})
            UNION ALL
            SELECT * FROM {changes_table}
        """

    def _open_load(self) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.root}/open_load")


def cast_to_table_types(name: str, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the column types of the table ``name``. Out-of-range numbers become null.

    Floats are cast via string, because the float 12.3 would otherwise widen to 12.300000190734863.
    """

    def cast_column(column: Column, dtype: str) -> Column:
        if dtype == MEASURE_TYPE:
            return column.cast("string").try_cast(dtype)
        return column.try_cast("string" if dtype == _VARCHAR_TYPE else dtype)

    return df.select(
        *(
            cast_column(col(column), dtype).alias(column)
            for column, dtype in _get_table_columns(name).items()
        )
    )


def _get_table_columns(name: str) -> dict[str, str]:
    if name not in TABLE_COLUMNS:
        raise ValueError(
            f"The warehouse has no table {name!r}, only {', '.join(TABLE_COLUMNS)}."
        )
    return TABLE_COLUMNS[name]


def _get_storage_schema(name: str) -> str:
    return ", ".join(
        f"`{column}` {'string' if dtype == _VARCHAR_TYPE else dtype}"
        for column, dtype in _get_table_columns(name).items()
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
