"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(__file__))


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="scanhouse-test-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("scanhouse-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_dir(), "odd")
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir().rstrip("/")), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows tables next to the test data")
    return path


def write_exports(folder: str, users=(), brands=(), receipts=(), requests=()) -> str:
    """Write small export tables (lists of lines, in order) into ``folder`` and return it."""
    import datetime

    landed = datetime.datetime(2020, 6, 1, tzinfo=datetime.timezone.utc)
    for name, lines in (("users", users), ("brands", brands), ("receipts", receipts)):
        table = pa.table(
            {
                "line_no": pa.array(list(range(len(lines))), pa.int64()),
                "file_name": pa.array([f"{name}/x.json"] * len(lines), pa.string()),
                "landed_at": pa.array([landed] * len(lines), pa.timestamp("us", tz="UTC")),
                "line": pa.array(list(lines), pa.string()),
            }
        )
        pq.write_table(table, os.path.join(folder, f"{name}_export.parquet"))
    req = pa.table(
        {
            "request_id": pa.array([r[0] for r in requests], pa.int64()),
            "requested_at": pa.array([landed] * len(requests), pa.timestamp("us", tz="UTC")),
            "entity": pa.array([r[1] for r in requests], pa.string()),
            "object_id": pa.array([r[2] for r in requests], pa.string()),
            "reason": pa.array([None] * len(requests), pa.string()),
        }
    )
    pq.write_table(req, os.path.join(folder, "deletion_requests.parquet"))
    return folder


def read_lines(folder: str, export: str):
    t = pq.read_table(os.path.join(folder, f"{export}_export.parquet"), columns=["line_no", "line"]).to_pydict()
    return list(zip(t["line_no"], t["line"]))
