"""Shared fixtures: one local Spark session and the landing-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from claimflow.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="claimflow-tests-")
    session = build_session(
        "local[8]",
        spark_sql_shuffle_partitions="8",
        spark_checkpoint_dir=checkpoints,
        spark_driver_memory="6g",
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd() -> str:
    """A small copy of the tables with NULLs, repeated rows and repeated keys."""
    return f"{data_root()}/odd"
