"""Shared fixtures: one local Spark session and the test-data folders.

``TEST_DATA_DIR`` names the folder holding the ``sf0.001``, ``sf0.01`` and
``sf0.1`` table folders (and ``odd``, a small copy with nulls and repeats).
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from murmur.session import build_session

    scratch = tempfile.mkdtemp(prefix="run-")
    session = build_session(
        "local[4]",
        app_name="murmur-tests",
        shuffle_partitions=4,
        conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    root = data_root()
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if not os.path.isdir(odd):
        odd = os.path.join(root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows tables next to the test data")
    return odd


@pytest.fixture()
def scratch_dir(tmp_path) -> str:
    return str(tmp_path)
