"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from farelake.session import build_session
from tests.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session. It deliberately uses a time zone with DST, as results must be time zone independent."""
    session = build_session(
        "local[*]",
        {
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset directory: about 40,000 trips over seven years, with typical data quality issues."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset and return its directory."""
    return write_edge_case_tables(sample_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset with empty trip and footer tables and return its directory."""
    return write_empty_tables(sample_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
