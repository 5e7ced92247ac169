"""Base class and helpers for streaming jobs, with one folder for output and checkpoints and two trigger modes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stationlake.sources.stored_table import StoredTable
from stationlake.workspace import rebind_to_session, clone_session

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def with_rocksdb_state_store(stream: DataFrame) -> DataFrame:
    """Return ``stream`` configured with the RocksDB state store, to keep unbounded state off the JVM heap.

    A state store provider explicitly set on the session takes precedence.
    """
    spark = stream.sparkSession
    return (
        stream
        if STATE_STORE_PROVIDER_KEY in spark.conf.getAll
        else rebind_to_session(
            clone_session(spark, {STATE_STORE_PROVIDER_KEY: ROCKSDB_PROVIDER}), stream
        )
    )


def create_upsert_writer(aggregate: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Create a writer that upserts the changed rows of a streaming ``aggregate`` into a keyed ``table``.

    A replayed batch is written again, which is idempotent. Skipping it would leave Spark's state store out of date.
    """
    return aggregate.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.append(batch_df)
    )


class StreamJob(ABC):
    """A streaming job that stores its output and checkpoint under ``root`` and resumes from there on restart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the job's writer for ``stream`` without starting the query."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream: DataFrame, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background, triggering every ``interval``."""
        return self._resuming(stream).trigger(processingTime=interval).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        query = self._resuming(stream).trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _resuming(self, stream: DataFrame) -> DataStreamWriter:
        return self.writer(stream).option(
            "checkpointLocation", f"{self.root}/checkpoint"
        )
