"""Shared fixtures: a local SparkSession and the sample tables extended with edge-case rows."""

import os
from pathlib import Path

import pytest

from crawlweave import build_session
from tests import by_hand, odd_rows
from tests.support import read_rows, sample_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Test runs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.defaultJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Provide the smallest sample plus the edge-case rows, or the unmodified sample named by TEST_TABLES."""
    if sample_name := os.environ.get("TEST_TABLES"):
        return str(sample_dir(sample_name))
    tables = {
        name: read_rows(sample_dir(), name) + rows
        for name, rows in odd_rows.TABLES.items()
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Provide a data directory containing only the edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.TABLES)


@pytest.fixture(scope="session")
def model(data_dir) -> by_hand.ReferenceModel:
    return by_hand.ReferenceModel(Path(data_dir))


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
