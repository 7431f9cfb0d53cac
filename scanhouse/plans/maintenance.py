"""Jobs that change or re-lay the warehouse: deletions, month partitioning, user merges,
stored summaries and brand backfills.

Stored tables are never rewritten in place. A job that changes rows writes the
result to a new location; a job that adds rows appends with insert-if-absent,
so running it again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanhouse import schemas
from scanhouse.functions import json_text as J
from scanhouse.functions import values as V
from scanhouse.functions.ids import object_id_to_uuid
from scanhouse.plans import loads as L
from scanhouse.plans.questions import brand_month_summary
from scanhouse.sources.warehouse import Warehouse

ENTITIES = ("user", "receipt", "brand")


def normalize_requests(requests: DataFrame) -> DataFrame:
    """Deletion requests with trimmed, lower-cased entity and id, and whether they are usable."""
    entity = F.lower(J.trimmed(F.col("entity")))
    oid = F.lower(J.trimmed(F.col("object_id")))
    return requests.select(
        "request_id", "requested_at", "entity", "object_id",
        entity.alias("_entity"), object_id_to_uuid(oid).alias("_target"), oid.alias("_oid"),
    ).withColumn(
        "usable", F.col("_entity").isin(list(ENTITIES)) & F.col("_target").isNotNull()
    )


def apply_deletions(wh: Warehouse, requests: DataFrame, run_id: str) -> DataFrame:
    """Apply deletion requests with the declared cascades; write the five tables anew.

    A deleted user takes their receipts, a deleted receipt its lines; a deleted
    brand only clears ``brand_id`` on its items. Unknown ids and repeated
    requests change nothing. Ignored requests are written beside the tables.
    """
    reqs = normalize_requests(requests)
    base = f"deletions/{run_id}"
    wh.write_new(f"{base}/ignored_requests", reqs.filter(~F.col("usable")).select(
        "request_id", "requested_at", "entity", "object_id",
        F.when(~F.col("_entity").isin(list(ENTITIES)), F.lit("unknown entity"))
        .otherwise(F.lit("object_id not 24 hex digits")).alias("reason"),
    ))
    targets = reqs.filter("usable").select("_entity", F.col("_target").alias("_id")).distinct()

    def ids(entity: str) -> DataFrame:
        return targets.filter(F.col("_entity") == entity).select("_id")

    t = {name: wh.table(name) for name in schemas.TABLES}
    users_after = t["dim_users"].join(ids("user"), "_id", "left_anti")
    gone_users = ids("user").withColumnRenamed("_id", "user_id")
    receipts_after = (
        t["fact_receipts"].join(ids("receipt"), "_id", "left_anti").join(gone_users, "user_id", "left_anti")
    )
    kept_receipts = receipts_after.select(F.col("_id").alias("receipt_id"))
    lines_after = t["fact_receipt_items"].join(kept_receipts, "receipt_id", "left_semi")
    brands_after = t["dim_brands"].join(ids("brand"), "_id", "left_anti")
    gone_brands = ids("brand").select(F.col("_id").alias("brand_id"), F.lit(True).alias("_gone"))
    items_marked = t["dim_items"].join(gone_brands, "brand_id", "left")
    items_after = items_marked.withColumn(
        "brand_id", F.when(F.col("_gone"), F.lit(None).cast("string")).otherwise(F.col("brand_id"))
    )
    after = {
        "dim_users": users_after,
        "dim_brands": brands_after,
        "fact_receipts": receipts_after,
        "dim_items": items_after,
        "fact_receipt_items": lines_after,
    }
    written = {}
    for name in schemas.TABLES:
        df = after[name]
        if name == "dim_items":
            df = df.withColumn("_nulled", F.coalesce(F.col("_gone"), F.lit(False)))
        cols = schemas.column_names(name) + (["_nulled"] if name == "dim_items" else [])
        written[name] = wh.write_new(f"{base}/{name}", df.select(*cols))
    parts = []
    for name in schemas.TABLES:
        nulled = F.count_if(F.col("_nulled")) if name == "dim_items" else F.lit(0)
        parts.append(
            written[name].agg(F.count(F.lit(1)).alias("rows_after"), nulled.cast("bigint").alias("rows_nulled"))
            .select(
                F.lit(name).alias("table_name"),
                t[name].agg(F.count(F.lit(1))).scalar().cast("bigint").alias("rows_before"),
                F.col("rows_after").cast("bigint"),
                "rows_nulled",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_scan_month(fact_receipts: DataFrame, fact_receipt_items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both fact tables with the receipt's scan month (a line takes its receipt's month)."""
    receipts = fact_receipts.withColumn("scan_month", V.month_start_date(F.col("date_scanned")))
    months = receipts.select(F.col("_id").alias("receipt_id"), "scan_month")
    lines = fact_receipt_items.join(months, "receipt_id", "left")
    return receipts, lines


def partition_receipts_by_month(wh: Warehouse) -> DataFrame:
    """Lay both fact tables out by scan month and report rows per (table, month)."""
    receipts, lines = with_scan_month(wh.table("fact_receipts"), wh.table("fact_receipt_items"))
    out = []
    for name, df in (("fact_receipts", receipts), ("fact_receipt_items", lines)):
        target = f"by_scan_month/{name}"
        ddl = schemas.TABLE_DDL[name] + ", scan_month date"
        wh.insert_if_absent(target, df, ["_id"], ddl, partition_by=["scan_month"])
        out.append(
            wh.read(target, ddl).groupBy("scan_month").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "scan_month", "rows")
        )
    return out[0].unionByName(out[1])


# Rows per scan month of both fact tables, a line taking its receipt's month, over the stored tables.
PARTITION_RECEIPTS_BY_MONTH_SQL = """
WITH months AS (SELECT _id, CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month FROM fact_receipts)
SELECT 'fact_receipts' AS table_name, scan_month, count(*) AS rows FROM months GROUP BY scan_month
UNION ALL
SELECT 'fact_receipt_items', m.scan_month, count(*)
FROM fact_receipt_items i LEFT JOIN months m ON i.receipt_id = m._id GROUP BY m.scan_month
"""


SUMMARY_DDL = (
    "scan_month date, brand_id string, name string, line_count bigint, receipt_count bigint, "
    "user_count bigint, total_final_price decimal(20,2), total_quantity bigint"
)


def store_brand_month_summary(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Store the brand-by-month aggregate partitioned by scan month, and return it."""
    wh.insert_if_absent("brand_month_summary", brand_month_summary(lines), ["scan_month", "brand_id"], SUMMARY_DDL,
                        partition_by=["scan_month"])
    cols = [f.split()[0] for f in SUMMARY_DDL.split(", ")]
    return wh.read("brand_month_summary", SUMMARY_DDL).select(*cols)


def merge_users(wh: Warehouse, users: DataFrame, cutoff: str) -> DataFrame:
    """Merge users landed after ``cutoff`` into the dim_users built from those landed before.

    Each side is loaded by the users rules on its own; batch users whose id the
    target holds are skipped, so stored users are never updated.
    """
    at = F.lit(cutoff).cast("timestamp")
    target = L.build_users(users.filter(F.col("landed_at") <= at)).filter("disposition = 'stored'")
    batch = L.build_users(users.filter(F.col("landed_at") > at)).filter("disposition = 'stored'")
    name = "merged_users/cutoff_" + "".join(ch for ch in cutoff if ch.isalnum())
    wh.insert_if_absent(name, target, ["_id"], schemas.TABLE_DDL["dim_users"])
    wh.insert_if_absent(name, batch, ["_id"], schemas.TABLE_DDL["dim_users"])
    return wh.read(name, schemas.TABLE_DDL["dim_users"])


def backfill_item_brands(dim_items: DataFrame, dim_brands: DataFrame, receipts: DataFrame) -> DataFrame:
    """Fill missing item brands from the brand codes of a barcode's later sightings.

    The items load keeps only the first sighting's brand code, so an item whose
    first sighting had none stays unbranded even when later receipts name a code.
    Those later codes form a second barcode-to-code mapping: the earliest sighting
    whose code belongs to a stored brand decides. Returns every item with its
    original and filled brand and where the fill came from.
    """
    owner = L.brand_code_owner(dim_brands)
    item = F.col("item")
    coded = (
        receipts.filter("well_formed")
        .select("line_no", F.posexplode("items").alias("position", "item"))
        .filter(item.isNotNull() & L.usable_barcode(item) & item["brandCode"].isNotNull())
        .select("line_no", "position", item["barcode"].alias("barcode"), item["brandCode"].alias("brand_code"))
        .join(owner, "brand_code")
    )
    unbranded = dim_items.filter(F.col("brand_id").isNull()).select("barcode")
    candidates = coded.join(unbranded, "barcode", "left_semi")
    fills = candidates.groupBy("barcode").agg(
        F.min_by(F.struct("brand_id", "brand_code"), F.struct("line_no", "position")).alias("_fill")
    )
    return dim_items.join(fills, "barcode", "left").select(
        "_id", "barcode", "description", "category",
        F.col("brand_id").alias("original_brand_id"),
        F.coalesce(F.col("brand_id"), F.col("_fill.brand_id")).alias("brand_id"),
        F.when(F.col("brand_id").isNotNull(), F.lit("first_sighting"))
        .when(F.col("_fill").isNotNull(), F.lit("later_sighting"))
        .alias("brand_source"),
        F.col("_fill.brand_code").alias("backfill_brand_code"),
    )


def item_brands_by_barcode(dim_items: DataFrame, dim_brands: DataFrame) -> DataFrame:
    """Items whose barcode is also a stored brand's barcode, beside their brand-code link.

    Brands carry barcodes of their own, so a brand whose barcode equals an item's
    barcode is a second, independent candidate link for that item: ``link`` says
    whether it ``agrees`` with the brand-code link, ``differs`` from it, or
    ``fills`` an item that has none. When several stored brands share a barcode,
    the one loaded first (smallest ``line_no``) is the candidate, so every item
    meets at most one brand. Both sides are catalogues; the per-barcode
    aggregation combines map-side and AQE picks the join from measured sizes.
    """
    by_barcode = (
        dim_brands.filter(F.col("barcode").isNotNull())
        .groupBy("barcode")
        .agg(F.min_by(F.struct(F.col("_id").alias("id"), F.col("name").alias("name")), "line_no").alias("_b"))
    )
    return dim_items.join(by_barcode, "barcode").select(
        F.col("_id").alias("item_id"),
        "barcode",
        "description",
        F.col("brand_id").alias("code_brand_id"),
        F.col("_b.id").alias("barcode_brand_id"),
        F.col("_b.name").alias("barcode_brand_name"),
        F.when(F.col("brand_id").isNull(), F.lit("fills"))
        .when(F.col("brand_id") == F.col("_b.id"), F.lit("agrees"))
        .otherwise(F.lit("differs"))
        .alias("link"),
    )


# Items linked by barcode to the first stored brand with that barcode, over the stored tables.
ITEM_BRANDS_BY_BARCODE_SQL = """
WITH b AS (SELECT barcode, arg_min(_id, line_no) AS barcode_brand_id, arg_min(name, line_no) AS barcode_brand_name
           FROM dim_brands WHERE barcode IS NOT NULL GROUP BY barcode)
SELECT i._id AS item_id, i.barcode, i.description, i.brand_id AS code_brand_id, b.barcode_brand_id, b.barcode_brand_name,
       CASE WHEN i.brand_id IS NULL THEN 'fills' WHEN i.brand_id = b.barcode_brand_id THEN 'agrees' ELSE 'differs' END AS link
FROM dim_items i JOIN b ON i.barcode = b.barcode
"""
