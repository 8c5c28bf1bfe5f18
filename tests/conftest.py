"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from streamwright.session import build_session


def _data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return Path(root)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return _data_root()


@pytest.fixture(scope="session")
def small_tables(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(data_root) -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    odd = data_root.parent / "odd" if (data_root.parent / "odd").is_dir() else data_root / "odd"
    if not odd.is_dir():
        pytest.skip("no odd-rows tables next to the test data")
    return str(odd)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = build_session("local[4]", "streamwright-tests", {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    s.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield s
    s.stop()
