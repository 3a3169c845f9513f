"""Shared fixtures: one local Spark session and the test-data folder.

``TEST_DATA_DIR`` names the folder holding ``sf0.001``, ``sf0.01`` and
``sf0.1``; it has no default.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from rarebird.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rarebird-tests-")
    session = build_session(master="local[8]", shuffle_partitions=8, checkpoint_dir=os.path.join(scratch, "ckpt"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    for name in ("account_applications", "application_landing", "model_scores", "tuning_trials"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    yield con
    con.close()
