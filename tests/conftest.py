"""Shared fixtures: a Spark session and directories of sample, edge-case and empty source tables."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.plans.snapshot import Snapshot
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.session import build_session, session_settings
from tallyhouse.sources.layer import Layer
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_source_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # This zone has had DST transitions at midnight, which exposes any dependence on the time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dirs() -> dict[str, str]:
    """Return the sample data directories for three scale factors."""
    root = Path(os.environ["TEST_DATA_DIR"])
    return {
        "small": str(root / "sf0.001"),
        "medium": str(root / "sf0.01"),
        "large": str(root / "sf0.1"),
    }


@pytest.fixture(scope="session")
def sample_dir(sample_dirs) -> str:
    return sample_dirs["small"]


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def odd(spark, odd_dir) -> Snapshot:
    return Snapshot(spark, odd_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), catalog_prefix=None)


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Make small tables behave like large ones by disabling automatic broadcast joins and partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        # Use Spark's default to verify that the plans also hold in externally created sessions.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session_settings(spark, settings):
        yield
