"""Shared fixtures: one local Spark session and the test table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import sys
import tempfile
import time

import pytest

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
os.environ["TZ"] = "UTC"
time.tzset()
# Python workers start from this environment; let them import the package.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in [REPO, os.environ.get("PYTHONPATH", "")] if p)
if REPO not in sys.path:
    sys.path.insert(0, REPO)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from swellkit.session import build_session, fresh_work_dir

    session = build_session("local[8]", shuffle_partitions=8, app_name="swellkit-tests",
        conf={"spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="swellkit-warehouse-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    fresh_work_dir(session, "swellkit-tests")
    yield session


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf_tiny() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
