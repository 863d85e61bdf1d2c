"""Shared fixtures: one local Spark session and the folder of input tables.

The folder that holds sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tollworks.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tollworks-tests-")
    session = build_session(
        master="local[4]", shuffle_partitions=8,
        extra={"spark.tollworks.outputDir": scratch + "/out", "spark.driver.memory": "4g",
               "spark.sql.warehouse.dir": scratch + "/warehouse"})
    session.sparkContext.setCheckpointDir(scratch + "/ckpt")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
