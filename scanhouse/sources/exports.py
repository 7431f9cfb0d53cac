"""Readers for the raw exports of the receipt-scanning app.

An export is a table of text lines (``line_no``, ``file_name``, ``landed_at``,
``line``) in export order: ascending ``line_no``. Each line should hold one JSON
object. The readers here split lines into well-formed ones, parsed by a fixed
schema, and malformed ones, which go to quarantine. Parsing is per row and needs
no shuffle, so it scales with the number of input partitions.
"""

from __future__ import annotations

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanhouse.functions import json_text as J
from scanhouse.session import checkpoint, work_dir

EXPORTS = ("users", "brands", "receipts")

# Warehouse table each export feeds; its quarantined lines are reported against it.
EXPORT_TABLE = {"users": "dim_users", "brands": "dim_brands", "receipts": "fact_receipts"}

LINE_COLUMNS = ("line_no", "file_name", "landed_at", "line")

DATE_WRAPPER = "struct<`$date`:bigint>"
OID_WRAPPER = "struct<`$oid`:variant>"

USER_SCHEMA = (
    f"`_id` {OID_WRAPPER}, active boolean, createdDate {DATE_WRAPPER}, lastLogin {DATE_WRAPPER}, "
    "role variant, signUpSource variant, state variant"
)
BRAND_SCHEMA = (
    f"`_id` {OID_WRAPPER}, barcode variant, brandCode variant, category variant, categoryCode variant, "
    f"cpg struct<`$id`:{OID_WRAPPER}, `$ref`:variant>, name variant, topBrand boolean"
)
RECEIPT_DATES = ("purchaseDate", "dateScanned", "createDate", "modifyDate", "finishedDate", "pointsAwardedDate")
RECEIPT_MEASURES = ("pointsEarned", "bonusPointsEarned", "purchasedItemCount", "totalSpent")
RECEIPT_SCHEMA = ", ".join(
    [f"`_id` {OID_WRAPPER}", "userId variant", "rewardsReceiptStatus variant", "bonusPointsEarnedReason variant"]
    + [f"{d} {DATE_WRAPPER}" for d in RECEIPT_DATES]
)
#: Fields of receipt items that hold text; the others are numbers or flags, written as such or as text.
ITEM_TEXTS = (
    "barcode", "brandCode", "category", "description", "rewardsGroup", "rewardsProductPartnerId", "userFlaggedBarcode",
)


def export_path(source_dir: str, export: str) -> str:
    return f"{source_dir.rstrip('/')}/{export}_export.parquet"


def read_export_lines(spark: SparkSession, source_dir: str, export: str) -> DataFrame:
    """The raw lines of one export table under ``source_dir``."""
    return spark.read.parquet(export_path(source_dir, export)).select(*LINE_COLUMNS)


#: The part of a file's address before its path; a host stays.
SCHEME = "^[a-zA-Z0-9]+:/+"

#: Line numbers that each raw file has to itself: more than the lines of any one file.
LINES_PER_FILE = 2**40

#: The line counts of up to so many input splits are broadcast, about 100 MB.
BROADCAST_SPLITS = 500_000


def read_ndjson_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw NDJSON export files in or below ``path`` as export lines, numbered in file and line order.

    ``line_no`` is ``file_rank * LINES_PER_FILE`` plus the line's position in its file, from 0;
    files rank in byte order of their names. A file may be read in several splits, and how it
    is split may change from one read to the next. So the lines are written once, with their
    order within the split, and a small table of the splits' line counts numbers them.
    """
    text = spark.read.option("recursiveFileLookup", "true").text(path)
    files = sorted({unquote(f) for f in text.inputFiles()}, key=str.encode)
    ranks = spark.createDataFrame([(without_scheme(f), i) for i, f in enumerate(files)], "file_name string, rank bigint")
    folder = f"{work_dir(spark)}/scanhouse/lines/{uuid.uuid4()}"
    text.select(
        F.col("value").alias("line"),
        F.regexp_replace(F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))), SCHEME, "/").alias("file_name"),
        F.col("_metadata.file_modification_time").cast("timestamp").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    ).write.parquet(folder)
    lines = spark.read.parquet(folder)

    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = checkpoint(
        lines.groupBy("file_name", "split").agg(F.count("*").alias("lines"), F.min("row").alias("first"))
        .withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
        .join(ranks, "file_name")
        .select("file_name", "split", (F.col("rank") * LINES_PER_FILE + F.col("before") - F.col("first")).alias("shift")))
    if splits.count() <= BROADCAST_SPLITS:
        splits = F.broadcast(splits)
    return lines.join(splits, ["file_name", "split"]).withColumn("line_no", F.col("row") + F.col("shift")).select(*LINE_COLUMNS)


def without_scheme(uri: str) -> str:
    return re.sub(SCHEME, "/", uri)


def framed(lines: DataFrame) -> DataFrame:
    """Add ``_text`` (trimmed line), ``_frame`` (top-level key map) and ``well_formed``."""
    text = J.trimmed(F.col("line"))
    frame = J.object_frame(text)
    return (
        lines.withColumn("_text", text)
        .withColumn("_frame", frame)
        .withColumn("well_formed", J.is_one_object(F.col("_text"), F.col("_frame")))
    )


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not exactly one JSON object: the quarantine of an export.

    The parse is evaluated once per line and the flag filtered afterwards.
    """
    return framed(lines).filter(~F.col("well_formed")).select(*LINE_COLUMNS)


def line_digest(line: Column) -> Column:
    """SHA-256 of a line's trimmed text: lines differing only in surrounding blanks share it."""
    return F.sha2(J.trimmed(line), 256)


def for_staging(parsed: DataFrame) -> DataFrame:
    """Parsed lines as they are staged: raw text only for malformed lines, a digest for the rest.

    Well-formed lines live on in their parsed columns, and the only later use of
    their text is to tell whether two lines are equal, which the digest answers.
    Staging so copies raw text only for the lines that go to quarantine, not the
    whole export.
    """
    wf = F.col("well_formed")
    return parsed.withColumn("line_sha256", F.when(wf, line_digest(F.col("line")))).withColumn(
        "line", F.when(~wf, F.col("line"))
    )


def _key_columns() -> list[Column]:
    """Top-level key names, and those holding JSON null, for presence profiles."""
    frame = F.col("_frame")
    return [
        F.map_keys(frame).alias("keys"),
        F.map_keys(F.map_filter(frame, lambda k, v: v.isNull())).alias("null_keys"),
    ]


def _has(key: str) -> Column:
    return J.has_key(F.col("_frame"), key)


#: Epoch milliseconds of the years 1 to 9999, the dates that the warehouse can hold.
DATE_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def _date_columns(t: Column, name: str, out: str) -> list[Column]:
    """Presence, milliseconds and failure of a date. Only numbers that aren't written as a bigint are read again, as variants."""
    other = J.typed(F.col("_text"), f"{name} struct<`$date`:variant>")[name]["$date"]
    number = F.coalesce(t[name]["$date"], F.when(_has(name), J.whole_number_of(other)))
    ms = F.when(number.between(*DATE_RANGE), number)
    return [
        _has(name).alias(f"has_{out}"),
        ms.alias(f"{out}_ms"),
        (_has(name) & ms.isNull()).alias(f"{out}_bad"),
    ]


def parse_users(lines: DataFrame) -> DataFrame:
    """Every user line with ``well_formed``; well-formed ones typed, with key-presence flags."""
    f = framed(lines).withColumn("_typed", J.typed(F.col("_text"), USER_SCHEMA))
    t = F.col("_typed")
    return f.select(
        "line_no",
        "file_name",
        "landed_at",
        "line",
        "well_formed",
        J.text_of(t["_id"]["$oid"]).alias("oid"),
        *_date_columns(t, "createdDate", "created"),
        *_date_columns(t, "lastLogin", "last_login"),
        J.text_of(t["role"]).alias("role"),
        _has("role").alias("has_role"),
        J.text_of(t["state"]).alias("state"),
        J.text_of(t["signUpSource"]).alias("sign_up_source"),
        t["active"].alias("active"),
        _has("active").alias("has_active"),
        *_key_columns(),
    )


def parse_brands(lines: DataFrame) -> DataFrame:
    """Every brand line with ``well_formed``; well-formed ones typed, the manufacturer id lifted out of ``cpg``."""
    f = framed(lines).withColumn("_typed", J.typed(F.col("_text"), BRAND_SCHEMA))
    t = F.col("_typed")
    return f.select(
        "line_no",
        "file_name",
        "landed_at",
        "line",
        "well_formed",
        J.text_of(t["_id"]["$oid"]).alias("oid"),
        J.text_of(t["barcode"]).alias("barcode"),
        _has("barcode").alias("has_barcode"),
        J.text_of(t["brandCode"]).alias("brand_code"),
        J.text_of(t["category"]).alias("category"),
        J.text_of(t["categoryCode"]).alias("category_code"),
        J.text_of(t["name"]).alias("name"),
        J.text_of(t["cpg"]["$id"]["$oid"]).alias("cpg_oid"),
        J.text_of(t["cpg"]["$ref"]).alias("cpg_ref"),
        t["topBrand"].alias("top_brand"),
        _has("topBrand").alias("has_top_brand"),
        *_key_columns(),
    )


def _snake(name: str) -> str:
    return "".join("_" + c.lower() if c.isupper() else c for c in name)


def parse_receipts(lines: DataFrame) -> DataFrame:
    """Every receipt line with ``well_formed``: typed top-level fields, raw measures and the item list.

    ``items`` holds one key-to-text map per list element (NULL for non-object
    elements); it is NULL when the list is absent, null or not an array.
    """
    f = framed(lines).withColumn("_typed", J.typed(F.col("_text"), RECEIPT_SCHEMA))
    t = F.col("_typed")
    items = J.item_maps(F.col("_frame")["rewardsReceiptItemList"], ITEM_TEXTS)
    cols: list[Column] = [
        F.col("line_no"),
        F.col("file_name"),
        F.col("landed_at"),
        F.col("line"),
        F.col("well_formed"),
        J.text_of(t["_id"]["$oid"]).alias("oid"),
        J.text_of(t["userId"]).alias("user_oid"),
        _has("userId").alias("has_user"),
        J.text_of(t["rewardsReceiptStatus"]).alias("status"),
        J.text_of(t["bonusPointsEarnedReason"]).alias("bonus_reason"),
    ]
    for d in RECEIPT_DATES:
        cols += _date_columns(t, d, _snake(d))
    for m in RECEIPT_MEASURES:
        cols += [_has(m).alias(f"has_{_snake(m)}"), F.col("_frame")[m].alias(f"{_snake(m)}_raw")]
    cols += [
        _has("rewardsReceiptItemList").alias("has_items"),
        items.alias("items"),
        *_key_columns(),
    ]
    return f.select(*cols)
