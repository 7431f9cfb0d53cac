"""Tables kept per month, so that long periods are answered without reading the facts again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scanhouse.functions import values as V
from scanhouse.plans.warehouse import latest_staging
from scanhouse.sources.warehouse import Warehouse

#: Hashes that a sketch of users keeps, as a power of two: exact up to 8,192 users, then about 1.1% standard error.
LG_USERS = 13


def quality_by_landing_month(wh: Warehouse, limit: float = 0.05, days: int = 100) -> DataFrame:
    """Store and return the four data-quality checks per month in which the checked rows landed.

    One row per check and month with rows: (check_name, landed_month, rows, failing, share,
    total_share, crossed). ``total_share`` covers all months so far; ``crossed`` marks
    months whose share is above ``limit`` when that of the check's month before was not.
    """
    late = F.coalesce(V.day_gap(F.col("date_scanned"), F.col("purchase_date")) > days, F.lit(False))
    checks = {
        "missing_last_login": ("dim_users", "users", F.col("last_login").isNull()),
        "missing_brand_code": ("dim_brands", "brands", F.col("brand_code").isNull()),
        "late_scans": ("fact_receipts", "receipts", late),
        "unbranded_items": ("dim_items", "receipts", F.col("brand_id").isNull()),
    }
    run = wh.latest_run()
    parts = []
    for name, (table, export, fails) in checks.items():
        decided = wh.spark.read.parquet(wh.path(wh.run_path(run, f"work/{table}"))).filter("disposition = 'stored'")
        landed = latest_staging(wh, export).select("line_no", V.month_start_date(V.epoch_millis_to_ts(F.unix_millis("landed_at"))).alias("landed_month"))
        parts.append(decided.select("line_no", fails.alias("fails")).join(landed, "line_no").groupBy("landed_month").agg(
            F.count("*").alias("rows"), F.count_if("fails").alias("failing")).select(F.lit(name).alias("check_name"), "*"))
    in_order = Window.partitionBy("check_name").orderBy("landed_month")
    share = F.col("failing") / F.col("rows")
    history = reduce(DataFrame.unionByName, parts).withColumns({
        "share": share, "total_share": F.sum("failing").over(in_order) / F.sum("rows").over(in_order),
    }).withColumn("crossed", (F.col("share") > limit) & (F.coalesce(F.lag("share").over(in_order), F.lit(0.0)) <= limit))
    return wh.write_new(f"quality_history/{Warehouse.new_run_id()}", history)


def user_sketches(lines: DataFrame) -> DataFrame:
    """Per brand and calendar month of scans, a sketch of the users with a branded line."""
    return (
        lines.filter("date_scanned IS NOT NULL AND user_id IS NOT NULL")
        .groupBy(V.month_start_date(F.col("date_scanned")).alias("month"), "brand_id", F.col("brand_name").alias("name"))
        .agg(F.theta_sketch_agg("user_id", LG_USERS).alias("users"))
    )


def reach_by_period(sketches: DataFrame, months: int = 3) -> DataFrame:
    """(end_month, brand_id, name, approx_users) of every period of ``months`` months, from monthly sketches.

    Periods end in every month from the first to the last that has a sketch. A user
    seen in several of a period's months counts once.
    """
    last = sketches.select(F.max("month")).scalar()
    ends = F.explode(F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.add_months("month", i)))
    return (
        sketches.withColumn("end_month", ends).filter(F.col("end_month") <= last)
        .groupBy("end_month", "brand_id", "name")
        .agg(F.theta_sketch_estimate(F.theta_union_agg("users", LG_USERS)).cast("double").alias("approx_users"))
    )


def brand_reach_by_period(wh: Warehouse, lines: DataFrame, months: int = 3) -> DataFrame:
    """Store a sketch of users per brand and month, and answer every period from these alone."""
    return reach_by_period(wh.write_new(f"brand_month_users/{Warehouse.new_run_id()}", user_sketches(lines)), months)


BRAND_REACH_BY_PERIOD_SQL = """
WITH lines AS (
  SELECT CAST(date_trunc('month', r.date_scanned) AS DATE) AS month, b._id AS brand_id, b.name, r.user_id
  FROM fact_receipt_items l JOIN fact_receipts r ON l.receipt_id = r._id JOIN dim_items i ON l.item_id = i._id
  JOIN dim_brands b ON i.brand_id = b._id
  WHERE r.date_scanned IS NOT NULL AND r.user_id IS NOT NULL),
ends AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS end_month FROM lines)
SELECT end_month, brand_id, name, CAST(count(DISTINCT user_id) AS DOUBLE) AS approx_users
FROM ends JOIN lines ON month <= end_month AND month > end_month - INTERVAL 3 MONTH
GROUP BY ALL
"""
