"""Fixtures for a shared SparkSession, a per-test warehouse, and sample data directories."""

import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables
from tillhouse.session import build_session
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Jobs on tables this small finish too quickly to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
            # Local file creation is slow, so avoid splitting tiny datasets into one file per core.
            "spark.sql.leafNodeDefaultParallelism": "3",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # Use a zone with daylight saving time; results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def samples():
    """Finds a folder of sample tables by name. Tests that need one are skipped unless TEST_DATA_DIR is set."""

    def get_sample_dir(name):
        if "TEST_DATA_DIR" not in os.environ:
            pytest.skip("TEST_DATA_DIR doesn't name the folder of sample tables")
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)

    return get_sample_dir


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )
