"""Shuffle a corpus into shards with a permutation that can be computed per row.

Every row gets a global row number, a Feistel network permutes the numbers, and
the permuted number gives shard and slot by division. The same rows, seed and
shard count give the same shards on any cluster, shards differ by at most one
row, and the place of row ``r`` is known without reading the other rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanhouse.llm.frames import read_table
from scanhouse.session import checkpoint

#: Groups of rows, by id and text, within which rows are numbered; their sizes are a table of this many rows.
BUCKETS = 16_384
ROUNDS = 6
#: Longest walk back into range. The domain exceeds the row count by less than its
#: square root, so a longer walk has a probability under 1e-18; it would fail the job.
MAX_WALK = 17


def permuted(number: Column, rows: int, seed: int = 0) -> Column:
    """Map each of 0 .. rows-1 to another of them, one to one.

    A number is split into two digits of bases a and b, with a*b just over ``rows``.
    Each round adds a hash of one digit to the other. Results of ``rows`` or more
    are permuted again until they fall into range (cycle walking).
    """
    a = math.isqrt(max(rows, 1) - 1) + 1
    b = -(-max(rows, 1) // a)

    def mix(digits: Column, i: Column) -> Column:
        base = F.when(i % 2 == 0, F.lit(a)).otherwise(F.lit(b)).cast("long")
        shifted = digits["l"] + F.pmod(F.xxhash64(digits["r"], i, F.lit(seed)), base)
        return F.struct(digits["r"].alias("l"), F.pmod(shifted, base).alias("r"))

    def once(x: Column) -> Column:
        width = F.lit(b).cast("long")
        digits = F.struct(F.call_function("div", x, width).alias("l"), F.pmod(x, width).alias("r"))
        rounds = F.array(*[F.lit(i) for i in range(ROUNDS)])
        return F.aggregate(rounds, digits, mix, lambda d: d["l"] * width + d["r"])

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MAX_WALK)),
        once(number.cast("long")),
        lambda x, _: F.when(x < rows, x).otherwise(once(x)),
    )
    return F.when(walked < rows, walked).otherwise(F.raise_error(F.lit("a row number left its range")).cast("long"))


def assign_shards(
    df: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 .. shards-1) and ``slot`` (gapless from 0 in each shard).

    Global row numbers follow the order (hash bucket of id and text, id, text hash), so
    they don't depend on files or partitions. NULL ids and texts are numbered like
    any value; equal rows take neighbouring numbers, in any order. Columns of ``df``
    named ``shard`` or ``slot``, in any case, are replaced. An empty table stays empty.
    """
    bucket = F.pmod(F.xxhash64(id_col, text_col), F.lit(BUCKETS))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = checkpoint(df.groupBy(bucket.alias("bucket")).count())
    rows = sizes.agg(F.sum("count")).first()[0] or 0
    offsets = sizes.select(F.col("bucket"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))

    within = Window.partitionBy("bucket").orderBy(F.col(f"row.{id_col}"), F.xxhash64(f"row.{text_col}"))
    placed = (
        df.select(F.struct("*").alias("row"), bucket.alias("bucket"))
        .withColumn("nth", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "bucket")  # at most BUCKETS rows
        .select("row", permuted(F.col("offset") + F.col("nth"), rows, seed).alias("place"))
    )
    kept = [F.col("row")[c].alias(c) for c in df.columns if c.lower() not in ("shard", "slot")]
    return placed.select(
        *kept,
        F.pmod("place", F.lit(shards)).cast("int").alias("shard"),
        F.call_function("div", F.col("place"), F.lit(shards).cast("long")).alias("slot"),
    )


def document_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and the CRC-32 of its text.

    ``size`` is the UTF-8 length of the text plus 16 bytes of record overhead.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).cast("long").alias("text_crc32"),
    )
    return assign_shards(docs, shards, text_col="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
