"""Fixtures for the sample corpus and for disabling automatic broadcast joins."""

import pytest

from stationlake.llm.queries import read_corpus_table


@pytest.fixture(scope="session")
def sample(spark, data_dir):
    """Return the sample documents as a list of rows."""
    return read_corpus_table(spark, data_dir).collect()


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so small test tables get the same join plans as large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
