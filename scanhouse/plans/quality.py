"""Data-quality checks and integrity reports over the warehouse.

Each check is one aggregation over one scan of a stored table (ratios use
``try_divide`` so an empty table gives NULL instead of failing). Integrity jobs
stand in for the keys and references a relational database would enforce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse import schemas
from scanhouse.functions import values as V
from scanhouse.functions.ids import object_id_to_uuid
from scanhouse.plans.loads import RECEIPT_FIRST_LINES_SQL, USERS_LOAD_SQL, WAREHOUSE_USERS_RECEIPTS_SQL


def null_share(df: DataFrame, column: str, name: str) -> DataFrame:
    """One row: the share of rows whose ``column`` is NULL, as a double; NULL for an empty table."""
    return df.agg(
        F.try_divide(F.count_if(F.col(column).isNull()), F.count(F.lit(1))).cast("double").alias(name)
    )


def dq_missing_last_login(dim_users: DataFrame) -> DataFrame:
    return null_share(dim_users, "last_login", "proportion_null_lastlogin")


def dq_missing_brand_code(dim_brands: DataFrame) -> DataFrame:
    return null_share(dim_brands, "brand_code", "proportion_null_brand_code")


def dq_unbranded_items(dim_items: DataFrame) -> DataFrame:
    return null_share(dim_items, "brand_id", "proportion_of_brand_id_null")


def late_gap(fact_receipts: DataFrame) -> DataFrame:
    return fact_receipts.withColumn("day_gap", V.day_gap(F.col("date_scanned"), F.col("purchase_date")))


def dq_late_scans(fact_receipts: DataFrame, days: int = 100) -> DataFrame:
    """One row: receipts scanned more than ``days`` calendar days after purchase."""
    return late_gap(fact_receipts).agg(F.count_if(F.col("day_gap") > days).cast("bigint").alias("late_scan_count"))


def late_scanned_receipts(fact_receipts: DataFrame, days: int = 100) -> DataFrame:
    """The receipts ``dq_late_scans`` counts, with their gap in days."""
    return late_gap(fact_receipts).filter(F.col("day_gap") > days).select(
        F.col("_id").alias("receipt_id"), "user_id", "purchase_date", "date_scanned",
        "rewards_receipt_status", F.col("day_gap").cast("int"),
    )


# Upper bounds, in calendar days, of the gap buckets of scan_delay_distribution; longer
# gaps fall in a last, open bucket.
SCAN_DELAY_BOUNDS = (0, 7, 30, 100, 150, 365, 1000)


def _delay_bucket(gap: Column, bounds: tuple[int, ...]) -> tuple[Column, Column, Column, Column]:
    """Order, label, lower and upper bound (NULL when open) of the bucket holding ``gap``."""
    order = F.when(gap.isNull(), F.lit(len(bounds) + 2)).when(gap < 0, F.lit(0))
    lower = F.when(gap.isNull(), F.lit(None)).when(gap < 0, F.lit(None))
    upper = F.when(gap.isNull(), F.lit(None)).when(gap < 0, F.lit(-1))
    label = F.when(gap.isNull(), F.lit("unknown")).when(gap < 0, F.lit("negative"))
    low = 0
    for i, b in enumerate(bounds):
        order = order.when(gap <= b, F.lit(i + 1))
        lower, upper = lower.when(gap <= b, F.lit(low)), upper.when(gap <= b, F.lit(b))
        label = label.when(gap <= b, F.lit(str(b) if low == b else f"{low}-{b}"))
        low = b + 1
    order = order.otherwise(F.lit(len(bounds) + 1))
    lower, upper = lower.otherwise(F.lit(low)), upper.otherwise(F.lit(None))
    label = label.otherwise(F.lit(f"over {bounds[-1]}"))
    return order, label, lower.cast("int"), upper.cast("int")


def scan_delay_distribution(fact_receipts: DataFrame, bounds: tuple[int, ...] = SCAN_DELAY_BOUNDS) -> DataFrame:
    """Stored receipts per bucket of the calendar-day gap between purchase and scan.

    Shows how the gap is spread, so a late-scan threshold can be set from the data
    rather than fixed. Buckets: ``negative`` (scanned before the purchase day), one
    per bound (from the previous bound + 1 up to it; ``0`` is same-day), ``over N``
    and ``unknown`` (either date missing). Only buckets holding a receipt appear.
    ``share`` is the bucket's part of all stored receipts. One aggregation over one
    scan; tasks combine their counts before the shuffle.
    """
    order, label, lower, upper = _delay_bucket(V.day_gap(F.col("date_scanned"), F.col("purchase_date")), bounds)
    total = fact_receipts.select(F.count(F.lit(1))).scalar()
    return (
        fact_receipts.groupBy(
            order.alias("bucket_order"), label.alias("bucket"), lower.alias("min_days"), upper.alias("max_days")
        )
        .agg(F.count(F.lit(1)).alias("receipts"))
        .select("bucket_order", "bucket", "min_days", "max_days", "receipts",
                F.try_divide(F.col("receipts"), total).cast("double").alias("share"))
    )


def dq_report(dim_users: DataFrame, dim_brands: DataFrame, fact_receipts: DataFrame, dim_items: DataFrame,
              days: int = 100) -> DataFrame:
    """The four stored-table checks in one row, each a scalar subquery over its own table."""
    checks = [
        ("proportion_null_lastlogin", dq_missing_last_login(dim_users)),
        ("proportion_null_brand_code", dq_missing_brand_code(dim_brands)),
        ("late_scan_count", dq_late_scans(fact_receipts, days)),
        ("proportion_of_brand_id_null", dq_unbranded_items(dim_items)),
    ]
    return dim_users.sparkSession.range(1).select(*[df.scalar().alias(name) for name, df in checks])


def orphan_receipts(flagged_first_lines: DataFrame) -> DataFrame:
    """Receipts the load drops as orphans: first line per id, unknown non-empty userId."""
    return flagged_first_lines.filter("orphan").select(
        "line_no", F.col("oid").alias("receipt_oid"), "user_oid",
        V.epoch_millis_to_ts(F.col("date_scanned_ms")).alias("date_scanned"),
    )


def dq_orphan_receipts(flagged_first_lines: DataFrame) -> DataFrame:
    """One row: orphan receipts, the distinct unknown users they name, and their share of receipt ids."""
    return flagged_first_lines.agg(
        F.count_if(F.col("orphan")).cast("bigint").alias("orphan_receipts"),
        F.count_distinct(F.when(F.col("orphan"), object_id_to_uuid(F.col("user_oid")))).cast("bigint").alias("unknown_users"),
        F.try_divide(F.count_if(F.col("orphan")), F.count_distinct("oid")).cast("double").alias("orphan_share"),
    )


def null_ratio_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared column of every table: rows, NULL count and NULL share.

    One aggregation per table counts the NULLs of all its columns in a single
    scan; ``stack`` then turns the one wide row into one row per column.
    """
    parts = []
    for name in schemas.TABLES:
        cols = schemas.column_names(name)
        agg = tables[name].agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        )
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        parts.append(
            agg.selectExpr("_rows", f"stack({len(cols)}, {stack}) as (column_name, null_count)").select(
                F.lit(name).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
                F.col("null_count").cast("bigint").alias("null_count"),
                F.try_divide(F.col("null_count"), F.col("_rows")).cast("double").alias("null_ratio"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_rate_alerts(profile: DataFrame, threshold: float = 0.05) -> DataFrame:
    """Columns whose NULL share is strictly above ``threshold``; empty tables raise nothing."""
    return profile.filter(F.col("null_ratio") > threshold).select(
        "table_name", "column_name", "null_ratio", F.lit(float(threshold)).alias("threshold")
    )


def key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Values held by more than one row in a primary-key or unique column (NULLs never violate)."""
    parts = [
        tables[t].filter(F.col(c).isNotNull()).groupBy(F.col(c).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
        .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "rows")
        for t, c in schemas.UNIQUE_COLUMNS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-NULL references with no parent row, with how many child rows hold each."""
    parts = []
    for child, col, parent, pcol in schemas.FOREIGN_KEYS:
        refs = tables[child].filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        keys = tables[parent].select(F.col(pcol).alias("value"))
        parts.append(
            refs.join(keys, "value", "left_anti").select(
                F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# SQL statements of the stored-table checks, used to check the plans above from a second engine.

DQ_MISSING_LAST_LOGIN_SQL = """
SELECT CAST(count(*) FILTER (WHERE last_login IS NULL) AS DOUBLE) / nullif(count(*), 0) AS proportion_null_lastlogin
FROM dim_users
"""

DQ_MISSING_BRAND_CODE_SQL = """
SELECT CAST(count(*) FILTER (WHERE brand_code IS NULL) AS DOUBLE) / nullif(count(*), 0) AS proportion_null_brand_code
FROM dim_brands
"""

DQ_LATE_SCANS_SQL = """
SELECT count(*) AS late_scan_count
FROM fact_receipts
WHERE CAST(date_scanned AS DATE) - CAST(purchase_date AS DATE) > 100
"""

DQ_UNBRANDED_ITEMS_SQL = """
SELECT CAST(count(*) FILTER (WHERE brand_id IS NULL) AS DOUBLE) / nullif(count(*), 0) AS proportion_of_brand_id_null
FROM dim_items
"""

LATE_SCANNED_RECEIPTS_SQL = """
SELECT _id AS receipt_id, user_id, purchase_date, date_scanned, rewards_receipt_status,
       CAST(CAST(date_scanned AS DATE) - CAST(purchase_date AS DATE) AS INTEGER) AS day_gap
FROM fact_receipts
WHERE CAST(date_scanned AS DATE) - CAST(purchase_date AS DATE) > 100
"""


_SCAN_DELAY_CTES = """gaps AS (SELECT CAST(date_scanned AS DATE) - CAST(purchase_date AS DATE) AS gap FROM fact_receipts),
buckets AS (
  SELECT CASE WHEN gap IS NULL THEN 9 WHEN gap < 0 THEN 0 WHEN gap = 0 THEN 1 WHEN gap <= 7 THEN 2
              WHEN gap <= 30 THEN 3 WHEN gap <= 100 THEN 4 WHEN gap <= 150 THEN 5 WHEN gap <= 365 THEN 6
              WHEN gap <= 1000 THEN 7 ELSE 8 END AS bucket_order
  FROM gaps
)"""

_SCAN_DELAY_SELECT = """
SELECT bucket_order,
       ['negative', '0', '1-7', '8-30', '31-100', '101-150', '151-365', '366-1000', 'over 1000', 'unknown'][bucket_order + 1] AS bucket,
       CAST([NULL, 0, 1, 8, 31, 101, 151, 366, 1001, NULL][bucket_order + 1] AS INTEGER) AS min_days,
       CAST([-1, 0, 7, 30, 100, 150, 365, 1000, NULL, NULL][bucket_order + 1] AS INTEGER) AS max_days,
       count(*) AS receipts,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM fact_receipts) AS share
FROM buckets GROUP BY bucket_order
"""

# Receipts per purchase-to-scan gap bucket, for the default bounds.
SCAN_DELAY_DISTRIBUTION_SQL = f"WITH {_SCAN_DELAY_CTES} {_SCAN_DELAY_SELECT}"

# The same checks stated over the raw export tables: the users and receipts loads
# in SQL, then the check.


DQ_MISSING_LAST_LOGIN_FROM_EXPORTS_SQL = f"WITH dim_users AS ({USERS_LOAD_SQL}) {DQ_MISSING_LAST_LOGIN_SQL}"
DQ_LATE_SCANS_FROM_EXPORTS_SQL = f"WITH {WAREHOUSE_USERS_RECEIPTS_SQL} {DQ_LATE_SCANS_SQL}"
LATE_SCANNED_RECEIPTS_FROM_EXPORTS_SQL = f"WITH {WAREHOUSE_USERS_RECEIPTS_SQL} {LATE_SCANNED_RECEIPTS_SQL}"

ORPHAN_RECEIPTS_FROM_EXPORTS_SQL = f"""
WITH dim_users AS ({USERS_LOAD_SQL}), flagged AS ({RECEIPT_FIRST_LINES_SQL})
SELECT line_no, oid AS receipt_oid, user_oid,
       CASE WHEN date_scanned_ms <> 0 THEN epoch_ms(date_scanned_ms) END AS date_scanned
FROM flagged WHERE orphan
"""

DQ_ORPHAN_RECEIPTS_FROM_EXPORTS_SQL = f"""
WITH dim_users AS ({USERS_LOAD_SQL}), flagged AS ({RECEIPT_FIRST_LINES_SQL})
SELECT count(*) FILTER (WHERE orphan) AS orphan_receipts,
       count(DISTINCT CASE WHEN orphan AND regexp_full_match(user_oid, '[0-9a-fA-F]{{24}}') THEN lower(substr(user_oid, 1, 16)) END)
         AS unknown_users,
       CAST(count(*) FILTER (WHERE orphan) AS DOUBLE) / nullif(count(DISTINCT oid), 0) AS orphan_share
FROM flagged
"""

SCAN_DELAY_DISTRIBUTION_FROM_EXPORTS_SQL = f"WITH {WAREHOUSE_USERS_RECEIPTS_SQL}, {_SCAN_DELAY_CTES} {_SCAN_DELAY_SELECT}"
