from __future__ import annotations

import os
import tempfile

import pytest

from lotledger.session import build_session

TABLES = ("inv_skus", "inv_lots", "inv_boh_snapshot", "inv_order_lines", "inv_cycle_counts")


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="lotledger-test-")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        **{"spark.checkpoint.dir": f"{scratch}/ckpt", "spark.lotledger.output.dir": f"{scratch}/out"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_over(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con
