"""Storage of the warehouse: Parquet tables under one root folder.

Writes are append-only and keyed: ``insert_if_absent`` anti-joins a batch against
the stored keys before appending, so a rerun or a restart after a stop adds
nothing twice. There is no update in place; changed tables go to a new location.
"""

from __future__ import annotations

import datetime
import hashlib
import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scanhouse import schemas
from scanhouse.session import work_dir


#: Codec of stored tables. Most of their bytes are ids in hexadecimal digits, which Snappy can't shorten.
COMPRESSION = "zstd"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("x string").parquet(path)
        return True
    except AnalysisException:
        return False


def _rebalanced(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Group rows by the output partition columns before a partitioned write.

    Without it every task writes one file per partition value it holds. The
    rebalance hint shuffles by those columns and lets AQE split a value that holds
    a large share of the rows over several tasks and merge small ones.
    """
    return df.hint("rebalance", *partition_by)


def _files_version(spark: SparkSession, paths: list[str]) -> str:
    """A tag of the files under ``paths``, by name, size and time; their contents aren't read."""
    paths = [p for p in paths if _exists(spark, p)]
    if not paths:
        return "empty"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(repr(tuple(found)).encode()).hexdigest()[:12]


def location_for(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder for the exports now under ``source_dir``, inside the shared work folder.

    Exports that have grown or changed since get a folder of their own, so jobs never
    answer from an earlier state of the files.
    """
    src = source_dir if "://" in source_dir else os.path.abspath(source_dir)
    tag = hashlib.sha1(src.encode()).hexdigest()[:12]
    name = os.path.basename(src.rstrip("/")) or "exports"
    version = _files_version(spark, [f"{src.rstrip('/')}/{export}_export.parquet" for export in ("users", "brands", "receipts")])
    return f"{work_dir(spark)}/scanhouse/warehouse-{name}-{tag}/{version}"


# Latest completed build per warehouse root, as seen by this process.
_latest_runs: dict[str, str] = {}


class Warehouse:
    """A handle on a warehouse root: five tables, rejects, quarantine and staging."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return _exists(self.spark, self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """A stored table; an empty one with ``schema`` when nothing is stored yet."""
        if schema is None:
            schema = schemas.TABLE_DDL[name]
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if self.has(name):
            return self.spark.read.schema(schema).parquet(self.path(name))
        return self.spark.createDataFrame([], schema)

    def table(self, name: str) -> DataFrame:
        return self.read(name)

    def rejects(self) -> DataFrame:
        return self.read("rejects", schemas.REJECTS_DDL)

    def insert_if_absent(
        self, name: str, batch: DataFrame, keys: list[str], schema: str | None = None,
        partition_by: list[str] | None = None,
    ) -> None:
        """Append the rows of ``batch`` whose key is not stored yet (keys compare null-safely)."""
        schema = schema or schemas.TABLE_DDL[name]
        cols = [f.name for f in StructType.fromDDL(schema).fields]
        batch = batch.select(*cols)
        if self.has(name):
            stored = self.read(name, schema).select(*keys).alias("s")
            b = batch.alias("b")
            cond = None
            for k in keys:
                c = F.col(f"b.{k}").eqNullSafe(F.col(f"s.{k}"))
                cond = c if cond is None else cond & c
            batch = b.join(stored, cond, "left_anti")
        if partition_by:
            batch = _rebalanced(batch, partition_by)
        w = batch.write.mode("append").option("compression", COMPRESSION)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))

    def write_new(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` to a location that must not exist yet, and read it back."""
        if partition_by:
            df = _rebalanced(df, partition_by)
        w = df.write.mode("errorifexists").option("compression", COMPRESSION)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.spark.read.parquet(self.path(name))

    @staticmethod
    def new_run_id() -> str:
        stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:8]}"

    def run_path(self, run_id: str, name: str) -> str:
        return f"runs/{run_id}/{name}"

    def mark_complete(self, run_id: str) -> None:
        """Record a finished build; its staging is what later reports read."""
        self.spark.createDataFrame(
            [(run_id, datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None))],
            "run_id string, finished_at timestamp_ntz",
        ).write.mode("append").parquet(self.path("_runs"))
        _latest_runs[self.root] = run_id

    def latest_run(self) -> str | None:
        """The id of the latest completed build, or None."""
        if self.root in _latest_runs:
            return _latest_runs[self.root]
        if not self.has("_runs"):
            return None
        row = self.read("_runs", "run_id string, finished_at timestamp_ntz").orderBy(
            F.desc("finished_at"), F.desc("run_id")
        ).first()
        if row is None:
            return None
        _latest_runs[self.root] = row["run_id"]
        return row["run_id"]

    def is_complete(self) -> bool:
        return self.latest_run() is not None
