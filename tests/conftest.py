"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tribo.session import build_session

TABLES = [
    "machines", "machine_readings", "acc_lines", "temp_lines", "unit_manifest", "milling_cuts", "daily_plant",
    "manual_docs", "diagnosis_requests", "report_attempts", "model_trials", "audio_chunks", "benchmark",
    "embeddings", "conversations",
]


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", conf={"spark.sql.shuffle.partitions": "8"})
    yield session
    session.stop()


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``root`` as a view (UTC session)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con
