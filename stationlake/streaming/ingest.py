"""Streaming ingestion of incoming station files and the feed of new and corrected readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import when
from pyspark.sql.streaming import DataStreamWriter

from stationlake.functions.periods import has_valid_key
from stationlake.operators.archives import clean_compressed_files
from stationlake.operators.merging import get_latest_versions
from stationlake.schemas import (
    MEASURES,
    READING_KEY,
    READING_UPDATES_SCHEMA,
    VERSION_ORDER,
)
from stationlake.sources.clean_zone import READINGS_CSV_OPTIONS, scan_clean_readings
from stationlake.sources.stored_table import open_keyed_table
from stationlake.streaming.job import StreamJob, with_rocksdb_state_store


class CleanFiles(StreamJob):
    """Cleans a stream of ``file_name`` and gzipped ``content`` and appends the readings to a CSV folder.

    Files are validated independently, so the job is stateless, and Spark's file sink writes each batch exactly once.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        writer = clean_compressed_files(stream).writeStream.format("csv")
        return writer.options(**READINGS_CSV_OPTIONS, path=f"{self.root}/readings")

    def result(self) -> DataFrame:
        return scan_clean_readings(self.spark, f"{self.root}/readings")


class DeduplicateUpdates(StreamJob):
    """Deduplicates updates and writes them to ``route=accepted``, or ``route=quarantined`` if the key is invalid.

    A single sink commits both partitions atomically. Duplicates can arrive arbitrarily late, so every update ID
    stays in the state store.
    """

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        route = when(has_valid_key(), "accepted").otherwise("quarantined")
        updates = (
            with_rocksdb_state_store(stream)
            .dropDuplicates(["update_id"])
            .withColumn("route", route)
        )
        return (
            updates.writeStream.format("parquet")
            .partitionBy("route")
            .option("path", f"{self.root}/updates")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(
            f"{READING_UPDATES_SCHEMA}, route string"
        ).parquet(f"{self.root}/updates")


class UpsertReadings(StreamJob):
    """Maintains the latest version of every station-month. The table holds the state, so the query is stateless."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = open_keyed_table(
            spark,
            f"{root}/readings",
            READING_UPDATES_SCHEMA,
            READING_KEY,
            VERSION_ORDER,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.upsert)

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch. Replayed batches and late-arriving older versions do not change the table."""
        self.table.append(get_latest_versions(updates), batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *READING_KEY, *MEASURES, "update_id", "issued_at"
        )
