"""Shared fixtures: one local Spark session and the test table folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from farebox.session import build_session

    session = build_session("local[4]", 4, str(tmp_path_factory.mktemp("checkpoints")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    if not os.path.isdir(path):
        path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no folder of odd rows next to the test data")
    return path


@pytest.fixture(scope="session")
def data_dir_01() -> str:
    return os.path.join(data_root(), "sf0.01")
