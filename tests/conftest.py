"""Shared fixtures: one local Spark session and the test data folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` data sets (and
the ``odd`` set with NULLs, repeated rows and repeated keys) is taken from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


def _data_dir() -> Path:
    value = os.environ.get("TEST_DATA_DIR")
    if not value:
        pytest.exit("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return Path(value)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return _data_dir()


@pytest.fixture(scope="session")
def small_root(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def odd_root(data_dir: Path) -> str:
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def spark():
    from quarry.session import build_session

    ckpt = tempfile.mkdtemp(prefix="quarry-test-ckpt-")
    session = build_session(
        "quarry-tests",
        master="local[4]",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ckpt)
    yield session
    session.stop()


@pytest.fixture()
def scratch(tmp_path: Path) -> Path:
    return tmp_path
