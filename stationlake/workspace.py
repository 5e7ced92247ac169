"""Shared storage for intermediate results, so that jobs survive the loss of an executor."""

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession

BYTES_PER_TASK = 32 << 20
STORED_BYTES_PER_PORTION = 4 << 20


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="stationlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialise_to_parquet(df: DataFrame, **parquet_options: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use instead of :func:`checkpoint` for large data or join inputs.

    A checkpoint keeps its plan's size estimate, which joins inflate until it is useless within a few loop
    iterations. A Parquet table has accurate size statistics and supports column pruning.
    """
    folder = new_scratch_path(df.sparkSession, "table")
    df.write.options(**parquet_options).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with config ``overrides``, leaving the config of the caller and other threads unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime, and already apply to the new session.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    # An isolated session would start its own Python workers and compile its own code, leaking both on the executors.
    for key, value in {
        "spark.sql.artifact.isolation.enabled": "false",
        **overrides,
    }.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to another ``session`` of the same application without evaluating it."""
    view = f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        ).select("*")
    finally:
        session.catalog.dropGlobalTempView(view)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate that Spark's planner uses to decide whether to broadcast ``df``."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(df: DataFrame, *key: Column | str) -> DataFrame:
    """Repartition ``df`` by ``key`` for work that is expensive for its data size, such as creating a file per row.

    AQE would coalesce such small partitions, but it respects an explicit partition count. The count is at least
    one per core and grows with the size of ``df``, up to the session's initial number of shuffle partitions.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    if not df.isStreaming:
        num_partitions = min(num_partitions, estimate_size_bytes(df) // BYTES_PER_TASK)
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )


def repartition_by_input_size(df: DataFrame, *key: Column | str) -> DataFrame:
    """Spread ``rows`` by ``key`` over one task for each ``STORED_BYTES_PER_PORTION`` of the tables behind them.

    Adaptive execution sizes a task by the compressed bytes that it reads, which say little about the memory that it
    needs to sort or group every month. Here that memory stays the same as the tables grow. Tables of unknown size get
    the number of tasks that any other shuffle starts with.
    """
    spark = df.sparkSession
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    is_size_known = (
        input_bytes < spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    num_partitions = (
        input_bytes // STORED_BYTES_PER_PORTION
        if is_size_known
        else get_shuffle_partitions(spark)
    )
    return df.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *key
    )


def clone_session_for_input_size(spark: SparkSession, input_bytes: int) -> SparkSession:
    """Clone ``spark`` with scan and shuffle partitions sized for source tables totalling ``input_bytes`` on disk.

    Each task gets at most ``STORED_BYTES_PER_PORTION`` of the input. This is for aggregations that buffer nearly
    every row, where calling :func:`repartition_by_input_size` first would send a skewed key to one task without
    partial aggregation. Stricter settings on ``spark`` are preserved, and a scan cannot split a Parquet row group.
    """
    conf = spark._jsparkSession.sessionState().conf()
    advisory_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    advisory_bytes = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            spark.conf.get(advisory_key)
        )
    )
    scan_bytes = min(conf.filesMaxPartitionBytes(), STORED_BYTES_PER_PORTION)
    num_partitions = max(
        input_bytes // STORED_BYTES_PER_PORTION, get_shuffle_partitions(spark)
    )
    overrides = {
        "spark.sql.files.maxPartitionBytes": scan_bytes,
        # Scale the open cost down proportionally, or every small file would get its own task.
        "spark.sql.files.openCostInBytes": conf.filesOpenCostInBytes()
        * scan_bytes
        // conf.filesMaxPartitionBytes(),
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        advisory_key: min(advisory_bytes, STORED_BYTES_PER_PORTION),
    }
    return clone_session(spark, {key: str(value) for key, value in overrides.items()})
