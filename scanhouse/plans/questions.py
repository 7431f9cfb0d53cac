"""Business questions over the warehouse: brand rankings, spend by status, new-user cohorts.

Every function takes the stored tables as DataFrames and returns a lazy plan;
Catalyst turns the month anchor into a scalar subquery, prunes columns down to
the Parquet scans and plans top-k as TakeOrderedAndProject.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scanhouse.functions import values as V
from scanhouse.operators.ranking import rank_within, top_k
from scanhouse.plans.loads import USERS_LOAD_SQL, WAREHOUSE_USERS_RECEIPTS_SQL

ACCEPTED_STATUSES = ("FINISHED", "REJECTED")


def branded_lines(
    fact_receipt_items: DataFrame, fact_receipts: DataFrame, dim_items: DataFrame, dim_brands: DataFrame
) -> DataFrame:
    """Receipt lines whose item links to a brand, with their receipt, user and brand.

    Items are joined to brands first: both are catalogues, so the branded-item
    table is small and AQE can broadcast it into the join with the lines; the
    join to receipts then only sees branded lines.
    """
    branded_items = dim_items.filter(F.col("brand_id").isNotNull()).join(
        dim_brands.select(F.col("_id").alias("brand_id"), F.col("name").alias("brand_name")), "brand_id"
    ).select(F.col("_id").alias("item_id"), "barcode", "brand_id", "brand_name")
    lines = fact_receipt_items.select(
        F.col("_id").alias("line_id"), "receipt_id", "item_id", "final_price", "quantity_purchased"
    ).join(branded_items, "item_id")
    receipts = fact_receipts.select(F.col("_id").alias("receipt_id"), "user_id", "date_scanned")
    return lines.join(receipts, "receipt_id").select(
        "line_id", "receipt_id", "user_id", "date_scanned", "barcode", "final_price",
        "quantity_purchased", "brand_id", "brand_name",
    )


def latest_month(counts: DataFrame) -> Column:
    """The latest scan month with a branded line, as a scalar subquery over :func:`brand_month_counts`."""
    return counts.select(F.max("scan_month")).scalar()


def _month_top(counts: DataFrame, month: Column, k: int) -> DataFrame:
    in_month = counts.filter(F.col("scan_month") == month)
    return top_k(in_month, "line_count", k, ["brand_id"]).select("brand_id", "name", "last_scanned", "line_count")


def top_brands_latest_month(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top brands by branded lines scanned in the latest month that has a branded line.

    ``counts`` is :func:`brand_month_counts` of the branded lines. It is read twice,
    for the anchor month and for the ranking, so callers materialise it once: it
    holds one row per month and brand, however many lines there are.
    """
    return _month_top(counts, latest_month(counts), k)


def top_brands_previous_month(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top brands by branded lines scanned in the month before the latest branded month."""
    return _month_top(counts, F.add_months(latest_month(counts), -1), k)


def _status_filter(fact_receipts: DataFrame, statuses) -> DataFrame:
    return fact_receipts.filter(F.col("rewards_receipt_status").isin(list(statuses)))


def avg_spend_by_status(fact_receipts: DataFrame, statuses=ACCEPTED_STATUSES) -> DataFrame:
    """Mean total spent per receipt for each listed status (exact sum over count, as a double)."""
    return _status_filter(fact_receipts, statuses).groupBy("rewards_receipt_status").agg(
        (F.sum("total_spent").cast("double") / F.count(F.lit(1))).alias("average_spent")
    )


def items_by_status(fact_receipts: DataFrame, statuses=ACCEPTED_STATUSES) -> DataFrame:
    """Sum of the receipts' own purchased item counts for each listed status."""
    return _status_filter(fact_receipts, statuses).groupBy("rewards_receipt_status").agg(
        F.sum("purchased_item_count").cast("bigint").alias("total_items_purchased")
    )


def new_user_cohort(dim_users: DataFrame, months: int = 6) -> DataFrame:
    """Users created at or after the newest creation minus ``months`` calendar months."""
    newest = dim_users.select(F.max("created_date")).scalar()
    cutoff = V.shift_months(newest, -months)
    return dim_users.filter(F.col("created_date") >= cutoff).select(
        F.col("_id").alias("user_id"), "created_date"
    )


def cohort_lines(lines: DataFrame, dim_users: DataFrame, months: int = 6) -> DataFrame:
    """Branded lines with a brand name on receipts of cohort users."""
    cohort = new_user_cohort(dim_users, months)
    return lines.filter(F.col("brand_name").isNotNull()).join(cohort.select("user_id"), "user_id", "left_semi")


def top_brands_by_new_user_spend(lines: DataFrame, dim_users: DataFrame, months: int = 6, k: int = 5) -> DataFrame:
    """Top brand names by summed final price of cohort branded lines (names merge)."""
    spend = cohort_lines(lines, dim_users, months).groupBy("brand_name").agg(
        F.sum("final_price").alias("total_spend")
    )
    return top_k(spend, "total_spend", k, ["brand_name"])


def top_brands_by_new_user_receipts(lines: DataFrame, dim_users: DataFrame, months: int = 6, k: int = 5) -> DataFrame:
    """Top brand names by distinct receipts among cohort branded lines (names merge)."""
    n = cohort_lines(lines, dim_users, months).groupBy("brand_name").agg(
        F.count_distinct("receipt_id").alias("num_transactions")
    )
    return top_k(n, "num_transactions", k, ["brand_name"])


def approx_new_user_brand_receipts(lines: DataFrame, dim_users: DataFrame, months: int = 6) -> DataFrame:
    """Estimated distinct cohort receipts per brand name."""
    return approx_brand_receipts(cohort_lines(lines, dim_users, months))


def approx_brand_receipts(cohort: DataFrame, lg_entries: int = 13) -> DataFrame:
    """Distinct ``receipt_id`` per ``brand_name`` of the given lines, by theta sketches.

    A sketch keeps up to 2^lg_entries hashes. Until it is full it counts exactly;
    beyond that its relative standard error is about 1.1% with the default size.
    """
    sketch = F.theta_sketch_agg("receipt_id", lg_entries)
    return cohort.groupBy("brand_name").agg(
        F.theta_sketch_estimate(sketch).cast("double").alias("approx_transactions")
    )


def brand_month_counts(lines: DataFrame) -> DataFrame:
    """Branded lines per (scan month, brand): count and latest scan; NULL scan dates left out."""
    return (
        lines.filter(F.col("date_scanned").isNotNull())
        .withColumn("scan_month", V.month_start_date(F.col("date_scanned")))
        .groupBy("scan_month", "brand_id", F.col("brand_name").alias("name"))
        .agg(F.count(F.lit(1)).alias("line_count"), F.max("date_scanned").alias("last_scanned"))
    )


def top_brands_every_month(lines: DataFrame, k: int = 5) -> DataFrame:
    """For every scan month, its top ``k`` brands by branded lines, ranked 1..k."""
    ranked = rank_within(brand_month_counts(lines), ["scan_month"], "line_count", ["brand_id"], "brand_rank", k)
    return ranked.select(
        "scan_month", "brand_id", "name", "line_count", "last_scanned", F.col("brand_rank").cast("int")
    )


def brand_rank_change(counts: DataFrame, k: int = 5) -> DataFrame:
    """Ranks of the leading brands in the latest branded month and the month before.

    Brands are ranked within each of the two months over ``counts``
    (:func:`brand_month_counts`, one row per brand and month), then the brands in
    either top ``k`` are paired across the months.
    """
    anchor = latest_month(counts)
    two = counts.filter(
        (F.col("scan_month") == anchor) | (F.col("scan_month") == F.add_months(anchor, -1))
    ).select(
        F.when(F.col("scan_month") == anchor, F.lit("latest")).otherwise(F.lit("previous")).alias("which"),
        "brand_id", "name", F.col("line_count").alias("cnt"),
    )
    ranked = rank_within(two, ["which"], "cnt", ["brand_id"], "rnk")
    pivot = ranked.groupBy("brand_id", "name").agg(
        F.max(F.when(F.col("which") == "latest", F.col("rnk"))).cast("int").alias("latest_rank"),
        F.max(F.when(F.col("which") == "previous", F.col("rnk"))).cast("int").alias("previous_rank"),
        F.coalesce(F.max(F.when(F.col("which") == "latest", F.col("cnt"))), F.lit(0)).cast("bigint").alias("latest_count"),
        F.coalesce(F.max(F.when(F.col("which") == "previous", F.col("cnt"))), F.lit(0)).cast("bigint").alias("previous_count"),
    )
    return pivot.filter((F.col("latest_rank") <= k) | (F.col("previous_rank") <= k)).select(
        "brand_id", "name", "latest_rank", "previous_rank", "latest_count", "previous_count",
        (F.col("previous_rank") - F.col("latest_rank")).cast("int").alias("rank_change"),
    )


def brand_month_summary(lines: DataFrame) -> DataFrame:
    """Brand-by-scan-month aggregate of branded lines, for fast reporting."""
    return (
        lines.filter(F.col("date_scanned").isNotNull())
        .withColumn("scan_month", V.month_start_date(F.col("date_scanned")))
        .groupBy("scan_month", "brand_id", F.col("brand_name").alias("name"))
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("receipt_id").alias("receipt_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum("final_price").cast("decimal(20,2)").alias("total_final_price"),
            F.sum("quantity_purchased").cast("bigint").alias("total_quantity"),
        )
    )


# SQL statements of the questions over the five warehouse tables, used to check the
# DataFrame plans above from a second engine.

BRANDED_LINES_SQL = """
SELECT li._id AS line_id, li.receipt_id, r.user_id, r.date_scanned, i.barcode, li.final_price,
       li.quantity_purchased, b._id AS brand_id, b.name AS brand_name
FROM fact_receipt_items li
JOIN fact_receipts r ON r._id = li.receipt_id
JOIN dim_items i ON i._id = li.item_id
JOIN dim_brands b ON b._id = i.brand_id
"""

TOP_BRANDS_LATEST_MONTH_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL}),
anchor AS (SELECT date_trunc('month', max(date_scanned)) AS a FROM branded)
SELECT brand_id, brand_name AS name, max(date_scanned) AS last_scanned, count(*) AS line_count
FROM branded
WHERE date_scanned >= (SELECT a FROM anchor) AND date_scanned < (SELECT a + INTERVAL 1 MONTH FROM anchor)
GROUP BY brand_id, brand_name
ORDER BY line_count DESC, brand_id ASC
LIMIT 5
"""

TOP_BRANDS_PREVIOUS_MONTH_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL}),
anchor AS (SELECT date_trunc('month', max(date_scanned)) AS a FROM branded)
SELECT brand_id, brand_name AS name, max(date_scanned) AS last_scanned, count(*) AS line_count
FROM branded
WHERE date_scanned >= (SELECT a - INTERVAL 1 MONTH FROM anchor) AND date_scanned < (SELECT a FROM anchor)
GROUP BY brand_id, brand_name
ORDER BY line_count DESC, brand_id ASC
LIMIT 5
"""

AVG_SPEND_BY_STATUS_SQL = """
SELECT rewards_receipt_status, CAST(sum(total_spent) AS DOUBLE) / count(*) AS average_spent
FROM fact_receipts
WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED')
GROUP BY rewards_receipt_status
"""

ITEMS_BY_STATUS_SQL = """
SELECT rewards_receipt_status, CAST(sum(purchased_item_count) AS BIGINT) AS total_items_purchased
FROM fact_receipts
WHERE rewards_receipt_status IN ('FINISHED', 'REJECTED')
GROUP BY rewards_receipt_status
"""

NEW_USER_COHORT_SQL = """
SELECT _id AS user_id, created_date
FROM dim_users
WHERE created_date >= (SELECT max(created_date) - INTERVAL 6 MONTH FROM dim_users)
"""

TOP_BRANDS_BY_NEW_USER_SPEND_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL}), cohort AS ({NEW_USER_COHORT_SQL})
SELECT brand_name, sum(final_price) AS total_spend
FROM branded
WHERE brand_name IS NOT NULL AND user_id IN (SELECT user_id FROM cohort)
GROUP BY brand_name
ORDER BY total_spend DESC, brand_name ASC
LIMIT 5
"""

TOP_BRANDS_BY_NEW_USER_RECEIPTS_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL}), cohort AS ({NEW_USER_COHORT_SQL})
SELECT brand_name, count(DISTINCT receipt_id) AS num_transactions
FROM branded
WHERE brand_name IS NOT NULL AND user_id IN (SELECT user_id FROM cohort)
GROUP BY brand_name
ORDER BY num_transactions DESC, brand_name ASC
LIMIT 5
"""

NEW_USER_BRAND_RECEIPTS_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL}), cohort AS ({NEW_USER_COHORT_SQL})
SELECT brand_name, CAST(count(DISTINCT receipt_id) AS DOUBLE) AS approx_transactions
FROM branded
WHERE brand_name IS NOT NULL AND user_id IN (SELECT user_id FROM cohort)
GROUP BY brand_name
"""

TOP_BRANDS_EVERY_MONTH_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL}),
counts AS (
  SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month, brand_id, brand_name AS name,
         count(*) AS line_count, max(date_scanned) AS last_scanned
  FROM branded WHERE date_scanned IS NOT NULL
  GROUP BY 1, 2, 3
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY scan_month ORDER BY line_count DESC, brand_id) AS INTEGER) AS brand_rank
  FROM counts
)
SELECT scan_month, brand_id, name, line_count, last_scanned, brand_rank FROM ranked WHERE brand_rank <= 5
"""

BRAND_RANK_CHANGE_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL}),
anchor AS (SELECT date_trunc('month', max(date_scanned)) AS a FROM branded),
months AS (
  SELECT brand_id, brand_name AS name,
         CASE WHEN date_scanned >= (SELECT a FROM anchor) THEN 'latest' ELSE 'previous' END AS which
  FROM branded
  WHERE date_scanned >= (SELECT a - INTERVAL 1 MONTH FROM anchor) AND date_scanned < (SELECT a + INTERVAL 1 MONTH FROM anchor)
),
counts AS (SELECT which, brand_id, name, count(*) AS cnt FROM months GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY which ORDER BY cnt DESC, brand_id) AS rnk FROM counts),
paired AS (
  SELECT brand_id, name,
         CAST(max(CASE WHEN which = 'latest' THEN rnk END) AS INTEGER) AS latest_rank,
         CAST(max(CASE WHEN which = 'previous' THEN rnk END) AS INTEGER) AS previous_rank,
         coalesce(max(CASE WHEN which = 'latest' THEN cnt END), 0) AS latest_count,
         coalesce(max(CASE WHEN which = 'previous' THEN cnt END), 0) AS previous_count
  FROM ranked GROUP BY brand_id, name
)
SELECT *, previous_rank - latest_rank AS rank_change FROM paired WHERE latest_rank <= 5 OR previous_rank <= 5
"""

BRAND_MONTH_SUMMARY_SQL = f"""
WITH branded AS ({BRANDED_LINES_SQL})
SELECT CAST(date_trunc('month', date_scanned) AS DATE) AS scan_month, brand_id, brand_name AS name,
       count(*) AS line_count, count(DISTINCT receipt_id) AS receipt_count, count(DISTINCT user_id) AS user_count,
       sum(final_price) AS total_final_price, CAST(sum(quantity_purchased) AS BIGINT) AS total_quantity
FROM branded WHERE date_scanned IS NOT NULL
GROUP BY 1, 2, 3
"""


# The same questions stated over the raw export tables: the users and receipts loads
# in SQL, then the question.


AVG_SPEND_BY_STATUS_FROM_EXPORTS_SQL = f"WITH {WAREHOUSE_USERS_RECEIPTS_SQL} {AVG_SPEND_BY_STATUS_SQL}"
ITEMS_BY_STATUS_FROM_EXPORTS_SQL = f"WITH {WAREHOUSE_USERS_RECEIPTS_SQL} {ITEMS_BY_STATUS_SQL}"
NEW_USER_COHORT_FROM_EXPORTS_SQL = f"WITH dim_users AS ({USERS_LOAD_SQL}) {NEW_USER_COHORT_SQL}"
