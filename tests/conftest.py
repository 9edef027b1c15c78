"""Shared fixtures: a local Spark session and the test-data folders."""

from __future__ import annotations

import os

import pytest

from comptoir.session import local_session


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="comptoir-tests")


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")
