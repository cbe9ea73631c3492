"""Shared fixtures for the Spark session and source folders."""

from __future__ import annotations

import pytest

from rollbook.session import build_session
from tests.awkward import make_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.getbasetemp()
    java_options = [
        f"-Dderby.stream.error.file={temp_dir}/derby.log",
        # The optimizing JIT compiler costs more than it saves on thousands of tiny queries.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseParallelGC",
    ]
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": " ".join(java_options),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("empty"), {})
