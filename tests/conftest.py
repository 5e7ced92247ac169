"""Shared fixtures for the Spark session and the test tables."""

import os

import pytest
from pyspark.sql import SparkSession

from stationlake.sources.tables import TABLE_SCHEMAS, table_path
from tests.odd_tables import write_edge_case_tables
from tests.support import make_df


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone far from UTC, to catch results that depend on the time zone."""
    folder = tmp_path_factory.mktemp("spark")
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(folder / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(folder / "catalog"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory of sample tables covering 160 stations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory of small edge-case tables with nulls, duplicates, ties and boundary values."""
    folder = str(tmp_path_factory.mktemp("odd"))
    write_edge_case_tables(spark, folder)
    return folder


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Return a directory in which every input table is empty."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        make_df(spark, name, []).write.parquet(table_path(folder, name))
    return folder


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)
