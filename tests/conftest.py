"""Test session: a local Spark with a scratch checkpoint folder of its own."""

from __future__ import annotations

import tempfile

import pytest

from sparkbooks.session import local_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sparkbooks-tests-")
    session = local_session(cores=8, shuffle_partitions=8, app="sparkbooks-tests", checkpoint=scratch)
    session.sparkContext.setLogLevel("ERROR")
    yield session
