from __future__ import annotations

import os

import pytest

from martkit.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]
