"""Where the library keeps what it writes, and how it cuts lineage.

Warehouse tables, staging and checkpoints go under the cluster's shared
checkpoint folder, ``spark.checkpoint.dir``. When a session has none, the library
uses a folder under the session's ``spark.sql.warehouse.dir`` (itself shared
storage on a cluster) and registers it as the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SUBDIR = "_scanhouse_checkpoints"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and derived tables of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        path = configured.rstrip("/")
    else:
        path = spark.sparkContext.getCheckpointDir()
        if not path:
            path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + DEFAULT_SUBDIR
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage."""
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)
