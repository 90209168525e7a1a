"""Shared fixtures: one local Spark session, the export folders, DuckDB views over them."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import pytest

from shoplens.session import build_session
from shoplens.sources.tables import TABLE_NAMES, table_path


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8,
                            extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplens-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root() / "odd"
    if not path.exists():
        pytest.skip("no odd-row copy of the tables next to the scale folders")
    return str(path)


def duck_views(base_dir: str):
    import duckdb
    con = duckdb.connect()
    for name in (*TABLE_NAMES, "shop_order_updates", "shop_payment_updates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
    return con
