"""Live weather views, maintained incrementally from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count
from pyspark.sql.streaming import DataStreamWriter

from stationlake.functions.common import rounded
from stationlake.functions.periods import has_valid_key
from stationlake.operators.extremes import (
    CALENDAR_RECORDS,
    calendar_records,
    record_alerts,
)
from stationlake.operators.merging import get_latest_versions, semi_join_on_key
from stationlake.operators.skew import latest_per_key
from stationlake.operators.star import TOTAL_TYPE
from stationlake.operators.stations import station_dimension
from stationlake.schemas import (
    KEY_SCHEMA,
    MEASURE_TYPE,
    MEASURES_SCHEMA,
    READING_KEY,
    VERSION_ORDER,
)
from stationlake.sources.layout import build_month_filter
from stationlake.sources.stored_table import StoredTable, open_keyed_table
from stationlake.streaming.job import StreamJob, create_upsert_writer
from stationlake.workspace import checkpoint

_MONTH_COLUMNS = ("year", "month")


class LatestConditions(StreamJob):
    """Maintains the latest version of each station's most recent month. The state is one row per station."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        schema = f"{KEY_SCHEMA}, update_id bigint, {MEASURES_SCHEMA}"
        self._latest = open_keyed_table(spark, f"{root}/latest", schema, ["station_id"])

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        updates = stream.filter(has_valid_key()).drop("received_at")
        latest = latest_per_key(
            updates, ["station_id"], ["year", "month", *VERSION_ORDER]
        )
        return create_upsert_writer(latest, self._latest)

    def result(self) -> DataFrame:
        return self._latest.read()


class CountryWeather(StreamJob):
    """Maintains a monthly summary per country in which corrections replace the original values.

    A streaming aggregation cannot retract a value, so the current versions are stored and each batch reads and
    re-aggregates only the affected countries and months. The station-to-country mapping is persisted on the
    first run, so a correction always falls in the same group as the original value.
    """

    _GROUP = ("country", "year", "month")

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame):
        super().__init__(spark, root)
        self._catalog = catalog
        self._countries = StoredTable(
            spark, f"{root}/countries", "station_id string, country string"
        )
        version_schema = f"{KEY_SCHEMA}, issued_at timestamp, update_id bigint, tavg {MEASURE_TYPE}, prcp {MEASURE_TYPE}"
        summary_schema = f"country string, year int, month int, n_stations bigint, mean_tavg double, total_prcp {TOTAL_TYPE}"
        self._versions = open_keyed_table(
            spark,
            f"{root}/versions",
            f"country string, {version_schema}",
            READING_KEY,
            VERSION_ORDER,
            _MONTH_COLUMNS,
        )
        self._summary = open_keyed_table(
            spark, f"{root}/summary", summary_schema, self._GROUP
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._countries.exists():
            self._countries.replace(station_dimension(self._catalog, "country"))
        updates = stream.filter(has_valid_key()).select(
            *READING_KEY, *VERSION_ORDER, "tavg", "prcp"
        )
        return updates.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._summary.read()

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        changes = self._versions.append(
            get_latest_versions(updates).join(self._countries.read(), "station_id"),
            batch_id,
        )
        month_filter = build_month_filter(changes)
        versions = self._versions.read(
            lambda df: semi_join_on_key(df.filter(month_filter), changes, self._GROUP)
        )
        summary = versions.groupBy(*self._GROUP).agg(
            count("*").alias("n_stations"),
            rounded(avg(col("tavg").cast("double"))).alias("mean_tavg"),
            F.sum("prcp").alias("total_prcp"),
        )
        self._summary.append(summary, batch_id)


class RecordAlerts(StreamJob):
    """Appends a deduplicated alert for each update that breaks its station's record for that calendar month.

    The baseline records are computed from ``readings`` and persisted on the first run, so every batch and restart
    uses the same baseline without rescanning the history. A redelivered update has the same month as the original,
    so deduplication reads only the existing alerts for those months.
    """

    def __init__(self, spark: SparkSession, root: str, readings: DataFrame):
        super().__init__(spark, root)
        self._readings = readings
        record_schema = ", ".join(f"{kind} {MEASURE_TYPE}" for kind in CALENDAR_RECORDS)
        alert_schema = f"update_id bigint, kind string, {KEY_SCHEMA}, new_value {MEASURE_TYPE}, old_record {MEASURE_TYPE}"
        self._records = StoredTable(
            spark, f"{root}/records", f"station_id string, month int, {record_schema}"
        )
        self._alerts = StoredTable(
            spark, f"{root}/alerts", alert_schema, order=_MONTH_COLUMNS
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if not self._records.exists():
            self._records.replace(calendar_records(self._readings))
        return stream.writeStream.foreachBatch(self._apply)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, updates: DataFrame, batch_id: int) -> None:
        alerts = checkpoint(record_alerts(updates, self._records.read()))
        month_filter = build_month_filter(alerts)
        existing_alerts = self._alerts.read(lambda df: df.filter(month_filter))
        self._alerts.append(
            alerts.join(existing_alerts, ["update_id", "kind"], "anti"), batch_id
        )
