"""Shared fixtures: one Spark session and the test-data folders."""

from __future__ import annotations

import pytest

from frames import sf_dir
from storefold.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4, app="storefold-tests")
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return sf_dir("odd")
