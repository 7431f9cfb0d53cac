"""A standing warehouse: tables that grow by loads, each of which appears at once or not at all.

A load writes its rows to folders of its own and then publishes a snapshot: a small file
that names the folders of every table. Snapshots are numbered, and a number can be taken
only once, so of two applications that load at the same time one has to start over from
what the other has published. Readers see the latest snapshot; folders of a load that
stopped halfway are in none. Rows lie in buckets by a hash of their key, and a load reads
only the buckets that its own keys fall into.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from scanhouse.sources.warehouse import COMPRESSION

#: Buckets of every keyed table. A warehouse keeps the number it began with.
BUCKETS = 16


def bucket_of(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Snapshot:
    """The folders of every table after a number of loads."""

    number: int = 0
    buckets: int = BUCKETS
    folders: dict[str, list[str]] = field(default_factory=dict)

    def after(self, added: dict[str, list[str]], replaced: dict[str, list[str]] | None = None) -> Snapshot:
        folders = self.folders | (replaced or {})
        return Snapshot(self.number + 1, self.buckets, folders | {t: [*folders.get(t, []), *f] for t, f in added.items()})


class StandingWarehouse:
    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self._hadoop = spark._jvm.org.apache.hadoop
        self._log = self._hadoop.fs.Path(f"{self.root}/snapshots")
        self._files = self._log.getFileSystem(spark._jsc.hadoopConfiguration())

    def latest(self) -> Snapshot:
        """The newest snapshot; an empty one before the first load."""
        if not self._files.exists(self._log):
            return Snapshot(buckets=self.buckets)
        names = [s.getPath().getName() for s in self._files.listStatus(self._log)]
        numbers = [int(n.removesuffix(".json")) for n in names if n.endswith(".json") and n[0].isdigit()]
        if not numbers:
            return Snapshot(buckets=self.buckets)
        stream = self._files.open(self._path(max(numbers)))
        try:
            return Snapshot(**json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def publish(self, snapshot: Snapshot) -> bool:
        """Make a snapshot the latest one; False if another load has taken its number.

        The file is written under another name and renamed, which storage like HDFS
        refuses if the number's file exists.
        """
        written = self._hadoop.fs.Path(self._log, f"new-{uuid.uuid4()}")
        stream = self._files.create(written, False)
        stream.write(bytearray(json.dumps(vars(snapshot)).encode()))
        stream.close()
        context = self._hadoop.fs.FileContext.getFileContext(self._log.toUri(), self.spark._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(self._hadoop.fs.Options.Rename, 0)
        try:
            context.rename(written, self._path(snapshot.number), options)
        except Py4JJavaError as error:
            self._files.delete(written, False)
            if "FileAlreadyExists" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def _path(self, number: int):
        return self._hadoop.fs.Path(self._log, f"{number:08d}.json")

    def write(self, snapshot: Snapshot, name: str, rows: DataFrame, key: str | None = None) -> str:
        """Write rows of a table to a folder of their own, in buckets if the table has a key."""
        folder = f"{self.root}/tables/{name}/load=l{uuid.uuid4().hex}"
        if key:
            rows = rows.withColumn("bucket", bucket_of(F.col(key), snapshot.buckets)).hint("rebalance", "bucket")
            rows.write.partitionBy("bucket").parquet(folder, compression=COMPRESSION)
        else:
            rows.write.parquet(folder, compression=COMPRESSION)
        return folder

    def read(self, snapshot: Snapshot, name: str, schema: StructType | str, keys: DataFrame | None = None) -> DataFrame:
        """A table's rows, or those in the buckets that ``keys``, a table of one column, fall into."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        folders = snapshot.folders.get(name)
        if not folders:
            return self.spark.createDataFrame([], schema)
        with_bucket = StructType([*schema.fields, StructField("bucket", IntegerType())])
        rows = self.spark.read.schema(with_bucket).option("basePath", f"{self.root}/tables/{name}").parquet(*folders)
        if keys is not None:
            touched = keys.select(bucket_of(F.col(keys.columns[0]), snapshot.buckets).alias("bucket")).distinct()
            rows = rows.filter(F.col("bucket").isin([r.bucket for r in touched.collect()]))  # at most one per bucket
        return rows.select(*schema.names)
