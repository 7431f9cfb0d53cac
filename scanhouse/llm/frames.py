"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanhouse.session import work_dir

#: Words are runs of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def place_in_file(df: DataFrame) -> Column:
    """Key of every row of a table just read from Parquet files: a hash of the file's path, and the row's number in it."""
    file = df.metadataColumn("_metadata")
    return F.struct(F.xxhash64(file["file_path"]).alias("file"), file["row_index"].alias("row"))


def keyed_rows(df: DataFrame, key: Column | None = None) -> DataFrame:
    """(key, row) of every row of ``df``, with a key of its own even if ids are NULL or shared.

    ``key`` must tell all rows apart and stay the same whenever ``df`` is read, as
    ``place_in_file`` does. Without it, the rows are written to the session's shared
    folder with new keys.
    """
    if key is not None:
        return df.select(key.alias("key"), F.struct("*").alias("row"))
    path = f"{work_dir(df.sparkSession)}/rows/{uuid.uuid4()}"
    df.select(F.monotonically_increasing_id().alias("key"), F.struct("*").alias("row")).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def word_count(text: Column) -> Column:
    """Number of words of ``text``; 0 for NULL."""
    return F.coalesce(F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))), F.lit(0)).cast("long")


def broadcast_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast of a materialised table if it holds at most ``max_rows`` rows.

    A larger table comes back without a hint, so Spark joins it by shuffling.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
